"""License scanning with ordered signature rules.

Each rule is a regular expression with keywords, one of which every match holds. A
text is searched with the rules that have a keyword in it, and overlapping
detections are settled by priority: a detection that lies within one of a
higher or equal priority is dropped, so "GNU General Public License, version 3"
is not reported as an unversioned license too.
"""

from __future__ import annotations

import re
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.text import documents, utf8_values

#: Phrases counted in every text, with their labels.
PHRASES = {b"cc by": "cc-by", b"general public license": "gpl", b"all rights reserved": "reserved"}

#: A-Z become a-z, every other ASCII character that is no letter or digit a blank.
NORMAL_FORM = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

#: License families: label (an SPDX identifier where there is one), keywords parted by "|", and the name as it is written in
#: running text once punctuation has become blanks.
FAMILIES = [
    ("0BSD", "bsd", r"zero clause bsd|0bsd|bsd zero clause"),
    ("AFL-3.0", "academic", r"academic free license(?: version | v| )3 0"),
    ("AGPL-3.0", "affero", r"(?:gnu )?affero general public license(?: version | v| )3(?: 0)?"),
    ("Apache-1.1", "apache", r"apache(?: software)? license(?: version | v| )1 1"),
    ("Apache-2.0", "apache", r"apache(?: software)? license(?: version | v| )2(?: 0)?|apache(?: version | v| )2 0"),
    ("APSL-2.0", "apple public", r"apple public source license(?: version | v| )2(?: 0)?"),
    ("Artistic-1.0", "artistic", r"artistic license(?: version | v| )1(?: 0)?"),
    ("Artistic-2.0", "artistic", r"artistic license(?: version | v| )2(?: 0)?"),
    ("BSD-2-Clause", "bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd license)"),
    ("BSD-3-Clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd licen[cs]e)"),
    ("BSD-4-Clause", "bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("BSL-1.0", "boost software", r"boost software license(?:(?: version | v| )1 0)?"),
    ("BUSL-1.1", "business source", r"business source license(?:(?: version | v| )1 1)?"),
    ("CC0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("CDDL-1.0", "distribution license", r"common development and distribution license(?:(?: version | v| )1 0)?"),
    ("CECILL-2.1", "cecill", r"cecill(?: free software license)?(?:(?: version | v| )2 1)?"),
    ("CPL-1.0", "common public", r"common public license(?:(?: version | v| )1 0)?"),
    ("ECL-2.0", "educational community", r"educational community license(?:(?: version | v| )2 0)?"),
    ("EPL-1.0", "eclipse", r"eclipse public license(?: version | v| )1(?: 0)?"),
    ("EPL-2.0", "eclipse", r"eclipse public license(?: version | v| )2(?: 0)?"),
    ("EUPL-1.2", "union public", r"european union public licen[cs]e(?:(?: version | v| )1 2)?"),
    ("FTL", "freetype", r"freetype(?: project)? license"),
    ("GFDL-1.3", "documentation license", r"(?:gnu )?free documentation license(?:(?: version | v| )1 3)?"),
    ("GPL-1.0", "general public", r"(?:gnu )?general public license(?: version | v| )1(?: 0)?"),
    ("GPL-2.0", "general public", r"(?:gnu )?general public license(?: version | v| )2(?: 0)?"),
    ("GPL-3.0", "general public", r"(?:gnu )?general public license(?: version | v| )3(?: 0)?"),
    ("ISC", "isc license", r"isc license"),
    ("LGPL-2.1", "lesser general", r"(?:gnu )?lesser general public license(?: version | v| )2(?: 1)?"),
    ("LGPL-3.0", "lesser general", r"(?:gnu )?lesser general public license(?: version | v| )3(?: 0)?"),
    ("LPPL-1.3c", "latex", r"latex project public license(?:(?: version | v| )1 3c?)?"),
    ("MIT", "mit licen", r"mit licen[cs]e"),
    ("MIT-0", "mit no", r"mit no attribution"),
    ("MPL-1.1", "mozilla", r"mozilla public license(?: version | v| )1 1"),
    ("MPL-2.0", "mozilla", r"mozilla public license(?: version | v| )2(?: 0)?"),
    ("MS-PL", "microsoft public", r"microsoft public license"),
    ("MS-RL", "microsoft reciprocal", r"microsoft reciprocal license"),
    ("MulanPSL-2.0", "mulan", r"mulan permissive software license(?:(?: version | v| )2)?"),
    ("NCSA", "ncsa", r"(?:university of illinois )?ncsa open source license"),
    ("ODbL-1.0", "database license", r"open database license(?:(?: version | v| )1 0)?"),
    ("OFL-1.1", "font license", r"(?:sil )?open font license(?:(?: version | v| )1 1)?"),
    ("OSL-3.0", "open software", r"open software license(?:(?: version | v| )3 0)?"),
    ("PHP-3.01", "php license", r"php license(?:(?: version | v| )3 01)?"),
    ("PostgreSQL", "postgresql", r"postgresql license"),
    ("PSF-2.0", "python software", r"python software foundation license(?:(?: version | v| )2)?"),
    ("QPL-1.0", "q public", r"q public license(?:(?: version | v| )1 0)?"),
    ("Ruby", "ruby license", r"ruby license"),
    ("SSPL-1.0", "server side", r"server side public license(?:(?: version | v| )1)?"),
    ("Unlicense", "unlicense", r"the unlicense"),
    ("UPL-1.0", "universal permissive", r"universal permissive license(?:(?: version | v| )1 0)?"),
    ("Vim", "vim license", r"vim license"),
    ("W3C", "w3c", r"w3c software(?: notice and)? license"),
    ("WTFPL", "wtfpl", r"wtfpl"),
    ("Zlib", "zlib", r"zlib(?: libpng)? license"),
    ("ZPL-2.1", "zope", r"zope public license(?:(?: version | v| )2 1)?"),
]

#: What a Creative Commons license adds to the duty to name the author: part of the label, short and long name.
CC_TERMS = [("", "", ""), ("-NC", " nc", " non ?commercial"), ("-ND", " nd", " no ?deriv(?:ative)?s(?: works)?"),
            ("-SA", " sa", " share ?alike"), ("-NC-ND", " nc nd", " non ?commercial no ?deriv(?:ative)?s(?: works)?"),
            ("-NC-SA", " nc sa", " non ?commercial share ?alike")]
FAMILIES += [(f"CC-BY{label}-{version}.0", "cc by|creative commons",
              rf"(?:cc by{short}|creative commons attribution{long})(?: {scope})?(?: license)? {version} 0(?: {scope})?")
             for label, short, long in CC_TERMS for version, scope in ((3, "unported"), (4, "international"))]


#: Short forms with a version, which name a license anywhere: label, keyword, pattern.
SHORT_FORMS = [
    ("AGPL-3.0", "agpl", r"(?:gnu )?agpl(?: version | ?v ?| )?3(?: 0)?"),
    ("CDDL-1.0", "cddl", r"cddl(?: version | ?v ?| )?1(?: 0)?"),
    ("EUPL-1.2", "eupl", r"eupl(?: version | ?v ?| )?1 2"),
    ("GFDL-1.3", "fdl", r"(?:gfdl|gnu fdl)(?: version | ?v ?| )?1 3"),
    ("GPL-1.0", "gpl", r"(?:gnu )?gpl(?: version | ?v ?| )?1(?: 0)?"),
    ("GPL-2.0", "gpl", r"(?:gnu )?gpl(?: version | ?v ?| )?2(?: 0)?"),
    ("GPL-3.0", "gpl", r"(?:gnu )?gpl(?: version | ?v ?| )?3(?: 0)?"),
    ("LGPL-2.1", "lgpl", r"(?:gnu )?lgpl(?: version | ?v ?| )?2(?: 1)?"),
    ("LGPL-3.0", "lgpl", r"(?:gnu )?lgpl(?: version | ?v ?| )?3(?: 0)?"),
    ("LPPL-1.3c", "lppl", r"lppl(?: version | ?v ?| )?1 3c?"),
    ("MPL-1.1", "mpl", r"mpl(?: version | ?v ?| )?1 1"),
    ("MPL-2.0", "mpl", r"mpl(?: version | ?v ?| )?2(?: 0)?"),
    ("MS-PL", "ms pl", r"ms pl"),
    ("ODbL-1.0", "odbl", r"odbl(?:(?: version | ?v ?| )?1(?: 0)?)?"),
    ("SSPL-1.0", "sspl", r"sspl(?:(?: version | ?v ?| )?1(?: 0)?)?"),
]

#: Short forms that mean other things too, so they only count where something is said to be under them.
STATED_SHORT_FORMS = [
    ("0BSD", "0bsd", r"0bsd"),
    ("AFL-3.0", "afl", r"afl(?: version | ?v ?| )?3(?: 0)?"),
    ("Apache-2.0", "apache|asl", r"apache(?: version | ?v ?| )?2(?: 0)?|asl(?: version | ?v ?| )?2(?: 0)?"),
    ("APSL-2.0", "apsl", r"apsl(?: version | ?v ?| )?2(?: 0)?"),
    ("BSL-1.0", "bsl", r"bsl(?: version | ?v ?| )?1 0"),
    ("BUSL-1.1", "busl|bsl", r"(?:busl|bsl)(?: version | ?v ?| )?1 1"),
    ("CPL-1.0", "cpl", r"cpl(?: version | ?v ?| )?1(?: 0)?"),
    ("ECL-2.0", "ecl", r"ecl(?: version | ?v ?| )?2(?: 0)?"),
    ("EPL-1.0", "epl", r"epl(?: version | ?v ?| )?1(?: 0)?"),
    ("EPL-2.0", "epl", r"epl(?: version | ?v ?| )?2(?: 0)?"),
    ("ISC", "isc", r"isc"),
    ("MIT", "mit|expat", r"mit|expat(?: license)?"),
    ("OFL-1.1", "ofl", r"(?:sil )?ofl(?:(?: version | ?v ?| )?1 1)?"),
    ("OSL-3.0", "osl", r"osl(?: version | ?v ?| )?3(?: 0)?"),
    ("QPL-1.0", "qpl", r"qpl(?:(?: version | ?v ?| )?1(?: 0)?)?"),
    ("UPL-1.0", "upl", r"upl(?:(?: version | ?v ?| )?1(?: 0)?)?"),
    ("Zlib", "zlib", r"zlib"),
    ("ZPL-2.1", "zpl", r"zpl(?: version | ?v ?| )?2 1"),
]

PUBLISHED = "general public license as published by the free software foundation"
MIT_GRANT = "permission is hereby granted free of charge to any person obtaining a copy of this software and "
ISC_GRANT = ("permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is "
             "hereby granted")
BSD_GRANT = "redistribution and use in source and binary forms"

#: Sentences of the license texts and of the notices they ask for: label, keyword, pattern. Texts that state their own
#: name and version are found by it. ``.`` stands for the words between two telling places of one text.
SENTENCES = [
    ("0BSD", "without fee is", rf"{ISC_GRANT} the software is provided"),
    ("ISC", "without fee is", rf"{ISC_GRANT} provided that the above copyright notice"),
    ("AGPL-3.0", PUBLISHED, rf"(?:gnu )?affero {PUBLISHED} (?:either )?version 3"),
    ("GPL-1.0", PUBLISHED, rf"(?:gnu )?{PUBLISHED} (?:either )?version 1"),
    ("GPL-2.0", PUBLISHED, rf"(?:gnu )?{PUBLISHED} (?:either )?version 2"),
    ("GPL-3.0", PUBLISHED, rf"(?:gnu )?{PUBLISHED} (?:either )?version 3"),
    ("LGPL-2.1", PUBLISHED, rf"(?:gnu )?(?:lesser|library) {PUBLISHED} (?:either )?version 2(?: 1)?"),
    ("LGPL-3.0", PUBLISHED, rf"(?:gnu )?lesser {PUBLISHED} (?:either )?version 3"),
    ("Artistic-1.0", "state the conditions under which a package",
     "the intent of this document is to state the conditions under which a package may be copied"),
    ("BSD-2-Clause", BSD_GRANT, rf"{BSD_GRANT}.{{1,700}}? provided with the distribution this software is provided"),
    ("BSD-3-Clause", BSD_GRANT, rf"{BSD_GRANT}.{{1,700}}? provided with the distribution (?:3 |c )?neither the name"),
    ("BSD-4-Clause", BSD_GRANT, rf"{BSD_GRANT}.{{1,700}}? provided with the distribution (?:3 |c )?all advertising materials"),
    ("BSL-1.0", "accompanying documentation covered by",
     "obtaining a copy of the software and accompanying documentation covered by this license"),
    ("CC0-1.0", "related or neighboring rights", "waived all copyright and related or neighboring rights"),
    ("EPL-1.0", "eclipse public", "eclipse public license v 1 0"),
    ("EPL-2.0", "eclipse public", "eclipse public license v 2 0"),
    ("MIT", MIT_GRANT, rf"{MIT_GRANT}associated documentation files"),
    ("MIT-0", MIT_GRANT, rf"{MIT_GRANT}associated documentation files.{{1,400}}? furnished to do so the software is provided"),
    ("NCSA", MIT_GRANT, rf"{MIT_GRANT}associated documentation files (?:the software )?to deal with the software"),
    ("PostgreSQL", "without a written agreement",
     "for any purpose without fee and without a written agreement is hereby granted"),
    ("Ruby", "source form of the software without", "verbatim copies of the source form of the software without restriction"),
    ("Unlicense", "free and unencumbered", "this is free and unencumbered software released into the public domain"),
    ("Vim", "unmodified copies of vim", "there are no restrictions on distributing unmodified copies of vim"),
    ("WTFPL", "what the fuck you want", "do what the fuck you want to public license"),
    ("Zlib", "authors be held liable for any damages arising",
     "in no event will the authors be held liable for any damages arising from the use of this software"),
]


class Rule(NamedTuple):
    """``priority`` settles overlaps, ``confidence`` is how surely a match states the text's license."""

    label: str
    keywords: tuple[bytes, ...]
    pattern: re.Pattern[bytes]
    priority: int
    confidence: float


#: How a license is stated, from the surest wording to a bare mention: pattern, priority, confidence. The first gives
#: the identifier and need not hold a keyword of the name.
STATEMENTS = [
    (r"spdx license identifier {identifier}", 5, 0.99),
    (r"(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?(?:{name})", 4, 0.95),
    (r"(?:see|read|accept|under) (?:the )?(?:{name})", 3, 0.8),
    (r"(?:{name})", 2, 0.6),
]

#: Wordings that name no single license.
GENERAL = [
    ("BSD", BSD_GRANT, BSD_GRANT, 1, 0.5),
    ("CC-BY", "cc by", r"(?:licensed under )?cc by", 1, 0.5),
    ("CC-BY-NC", "cc by", r"(?:licensed under )?cc by nc", 1, 0.5),
    ("GPL", "general public", r"(?:gnu )?general public license", 1, 0.5),
    ("LGPL", "lesser general", r"(?:gnu )?lesser general public license", 1, 0.5),
    ("public-domain", "public domain", r"(?:dedicated to|released into|in) the public domain", 1, 0.5),
    ("reserved", "rights reserved", r"(?:c |copyright )?all rights reserved", 1, 0.5),
]


def make_rule(label: str, keywords: str, pattern: str, priority: int, confidence: float) -> Rule:
    return Rule(label, tuple(keywords.encode().split(b"|")), re.compile(rf" (?:{pattern}) ".encode()), priority, confidence)


@cache
def rules() -> list[Rule]:
    """Every family in every wording, highest priority first."""
    found = [make_rule(label, "spdx" if "{identifier}" in statement else keywords,
                       statement.format(name=name, identifier=re.sub(r"\W+", " ", label.lower())), priority, confidence)
             for statement, priority, confidence in STATEMENTS for label, keywords, name in FAMILIES]
    found += [make_rule(label, keywords, statement.format(name=name), priority, confidence)
              for statement, priority, confidence in STATEMENTS[1:] for label, keywords, name in SHORT_FORMS]
    found += [make_rule(label, keywords, STATEMENTS[1][0].format(name=name), *STATEMENTS[1][1:])
              for label, keywords, name in STATED_SHORT_FORMS]
    found += [make_rule(label, keywords, sentence, 4, 0.95) for label, keywords, sentence in SENTENCES]
    found += [make_rule(*general) for general in GENERAL]
    return sorted(found, key=lambda rule: -rule.priority)


@cache
def rules_by_keyword() -> dict[bytes, list[int]]:
    """Places in :func:`rules` of the rules with each keyword."""
    found: dict[bytes, list[int]] = {}
    for place, rule in enumerate(rules()):
        for keyword in rule.keywords:
            found.setdefault(keyword, []).append(place)
    return found


def detect(normal: bytes) -> list[tuple[int, int, Rule]]:
    """Detections in a text in normal form that no longer or equal one of at least its priority contains."""
    worth_trying = {place for keyword, places in rules_by_keyword().items() if keyword in normal for place in places}
    found = [(*match.span(), rules()[place]) for place in sorted(worth_trying)
             for match in rules()[place].pattern.finditer(normal)]
    # By priority, then by length, whatever may contain a detection comes before it.
    found.sort(key=lambda d: (-d[2].priority, d[0] - d[1], d[0]))
    kept: list[tuple[int, int, Rule]] = []
    longest = max((end - start for start, end, _ in found), default=0)
    reach: dict[int, int] = {}  # furthest end of the detections kept so far, by start
    for start, end, rule in found:
        if not any(reach.get(s, 0) >= end for s in range(end - longest, start + 1)):
            kept.append((start, end, rule))
            reach[start] = max(end, reach.get(start, 0))
    return kept


def places(normal: bytes, phrase: bytes) -> list[int]:
    """Word numbers at which ``phrase`` stands in a text whose words are parted and surrounded by single blanks."""
    found, at, words, counted = [], normal.find(b" " + phrase + b" "), 0, 0
    while at >= 0:
        words += normal.count(b" ", counted, at)
        counted = at
        found.append(words)
        at = normal.find(b" " + phrase + b" ", at + 1)
    return found


def scan(text: bytes) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels and score of a UTF-8 text."""
    words = text.translate(NORMAL_FORM).split()
    normal = b" " + b" ".join(words) + b" "
    base = {phrase: found for phrase in PHRASES if phrase in normal and (found := places(normal, phrase))}
    starts = [start for found in base.values() for start in found]
    detections = detect(normal)
    labels = {PHRASES[phrase] for phrase in base}
    doubt = 1.0
    for _, _, rule in detections:
        doubt *= 1 - rule.confidence
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)),
            ",".join(sorted(labels | {rule.label for _, _, rule in detections})), 1 - doubt)


SCAN_FIELDS = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
               "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}


def licenses(text: Column) -> Column:
    """Struct of the license statements of a text; null and empty texts have none and score zero.

    Texts are scanned whole, however long, and repeated rows each get their own result.
    """
    def run(texts: pa.Array) -> pa.Array:
        columns = list(zip(*map(scan, utf8_values(texts)))) or [()] * len(SCAN_FIELDS)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, SCAN_FIELDS.values())],
                                          list(SCAN_FIELDS))

    return F.arrow_udf(run, "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
                            "labels string, score double")(text)


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document says about its license."""
    found = documents(spark, data_dir).select("doc_id", licenses(F.col("text")).alias("found"))
    return found.select("doc_id", "found.*")
