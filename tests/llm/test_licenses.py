import re
from itertools import product

from pyspark.sql import functions as F

from larder.llm.licenses import FAMILIES, licenses, rules, scan

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def brute(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in found})))


def test_places_match_brute_force(spark, corpus, odd_documents):
    made_up = ["CC-BY cc by, Cc/By", "all rights reserved all rights reserved", "accc by", "General\nPublic é License",
               "GNU general public license general public-license."]
    texts = (corpus.select("text").unionByName(odd_documents.select("text"))
             .unionByName(spark.createDataFrame([(t,) for t in made_up], "text string")))
    for row in texts.select("text", licenses(F.col("text")).alias("f")).collect():
        assert tuple(row.f)[:5] == brute(row.text)


def labels(text):
    return scan(text.encode())[5]


def test_the_more_telling_rule_wins():
    assert len(rules()) > 200
    assert labels("Licensed under the Apache License, Version 2.0.") == "Apache-2.0"
    assert labels("under the GNU General Public License, version 3.") == "GPL-3.0,gpl"
    assert labels("under the GNU Lesser General Public License v2.1") == "LGPL-2.1,gpl"
    assert labels("Licensed under CC BY-NC 4.0.") == "CC-BY-NC-4.0,cc-by"
    assert labels("SPDX-License-Identifier: BSD-3-Clause") == "BSD-3-Clause"
    assert labels("Released under the MIT License. All rights reserved.") == "MIT,reserved"
    assert labels("A driving license is required to reserve a car.") == ""


def wordings(pattern):
    """Every text that a pattern of words, groups, alternatives and optional parts matches, with one word in its gaps."""
    pattern = re.sub(r"\.\{1,\d+\}\?", " word", pattern)
    def alternatives(at):
        found = []
        while True:
            parts = [[""]]
            while at < len(pattern) and pattern[at] not in "|)":
                if pattern.startswith("(?:", at):
                    part, at = alternatives(at + 3)
                elif pattern[at] == "[":
                    part, at = list(pattern[at + 1:pattern.index("]", at)]), pattern.index("]", at) + 1
                else:
                    part, at = [pattern[at]], at + 1
                if pattern[at:at + 1] == "?":
                    part, at = [*part, ""], at + 1
                parts.append(part)
            found += map("".join, product(*parts))
            if pattern[at:at + 1] != "|":
                return found, at + 1
            at += 1
    return alternatives(0)[0]


WORDINGS = {
    "0BSD": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            'hereby granted.\n\nTHE SOFTWARE IS PROVIDED "AS IS"',
    "AFL-3.0": "Licensed under the Academic Free License version 3.0",
    "AGPL-3.0": "the GNU Affero General Public License as published by the Free Software Foundation, either version 3",
    "Apache-1.1": "The Apache Software License, Version 1.1", "Apache-2.0": "released under ASL 2.0",
    "APSL-2.0": "APPLE PUBLIC SOURCE LICENSE Version 2.0 - August 6, 2003",
    "Artistic-1.0": "The intent of this document is to state the conditions under which a Package may be copied, such",
    "Artistic-2.0": "The Artistic License 2.0",
    "BSD-2-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted. "
                    "* and/or other materials provided with the distribution.\n\nTHIS SOFTWARE IS PROVIDED BY",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted. "
                    "* and/or other materials provided with the distribution.\n3. Neither the name of the",
    "BSD-4-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted. "
                    "* and/or other materials provided with the distribution.\n3. All advertising materials mentioning",
    "BSL-1.0": "obtaining a copy of the software and accompanying documentation covered by this license (the",
    "BUSL-1.1": "Business Source License 1.1", "CC-BY-4.0": "Creative Commons Attribution 4.0 International",
    "CC-BY-3.0": "CC BY 3.0", "CC-BY-NC-4.0": "CC BY-NC 4.0", "CC-BY-NC-3.0": "CC BY-NC 3.0",
    "CC-BY-NC-ND-4.0": "CC BY-NC-ND 4.0", "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0", "CC-BY-ND-4.0": "CC BY-ND 4.0",
    "CC-BY-ND-3.0": "Creative Commons Attribution-NoDerivs 3.0", "CC-BY-NC-ND-3.0": "CC BY-NC-ND 3.0 Unported",
    "CC-BY-NC-SA-3.0": "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License",
    "CC-BY-SA-3.0": "CC BY-SA 3.0", "CC-BY-SA-4.0": "Creative Commons Attribution-ShareAlike 4.0 International",
    "CC0-1.0": "has waived all copyright and related or neighboring rights to this work", "CDDL-1.0": "CDDL 1.0",
    "CECILL-2.1": "CeCILL FREE SOFTWARE LICENSE", "CPL-1.0": "Common Public License Version 1.0",
    "ECL-2.0": "Educational Community License, Version 2.0", "EPL-1.0": "Eclipse Public License - v 1.0",
    "EPL-2.0": "Eclipse Public License - v 2.0", "EUPL-1.2": "Licensed under the EUPL-1.2",
    "FTL": "The FreeType Project LICENSE", "GFDL-1.3": "GNU Free Documentation License, Version 1.3",
    "GPL-1.0": "GPLv1", "GPL-2.0": "the GNU General Public License as published by the Free Software Foundation; "
                                   "either version 2 of the License", "GPL-3.0": "licensed under GPLv3",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "LGPL-2.1": "LGPL 2.1", "LGPL-3.0": "GNU LGPL v3", "LPPL-1.3c": "LaTeX Project Public License 1.3c",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           'documentation files (the "Software"), to deal in the Software without restriction',
    "MIT-0": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
             'documentation files (the "Software"), to deal in the Software without restriction, and to permit persons to '
             'whom the Software is furnished to do so.\n\nTHE SOFTWARE IS PROVIDED "AS IS"',
    "MPL-1.1": "MPL 1.1", "MPL-2.0": "MPL 2.0", "MS-PL": "Microsoft Public License (Ms-PL)",
    "MS-RL": "Microsoft Reciprocal License (Ms-RL)", "MulanPSL-2.0": "Mulan Permissive Software License, Version 2",
    "NCSA": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal with the Software without restriction',
    "ODbL-1.0": "ODbL", "OFL-1.1": "SIL OPEN FONT LICENSE Version 1.1", "OSL-3.0": "Open Software License version 3.0",
    "PHP-3.01": "The PHP License, version 3.01",
    "PostgreSQL": "for any purpose, without fee, and without a written agreement is hereby granted",
    "PSF-2.0": "PYTHON SOFTWARE FOUNDATION LICENSE VERSION 2", "QPL-1.0": "THE Q PUBLIC LICENSE version 1.0",
    "Ruby": "give away verbatim copies of the source form of the software without restriction", "SSPL-1.0": "SSPL",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "UPL-1.0": "The Universal Permissive License (UPL), Version 1.0",
    "Vim": "There are no restrictions on distributing unmodified copies of Vim except that",
    "W3C": "W3C SOFTWARE NOTICE AND LICENSE", "WTFPL": "DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE",
    "Zlib": "In no event will the authors be held liable for any damages arising from the use of this software.",
    "ZPL-2.1": "Zope Public License (ZPL) Version 2.1",
}


def test_a_real_wording_of_every_license():
    assert set(WORDINGS) == {label for label, _, _ in FAMILIES}
    for label, text in WORDINGS.items():
        assert set(labels(text).split(",")) - {"gpl", "cc-by"} == {label}, (text, labels(text))
    assert labels("Redistribution and use in source and binary forms is allowed") == "BSD"
    assert labels("The EPL 2 0 result; studied at MIT; a BSL 1.0 lab") == ""


def test_every_match_holds_a_keyword_of_its_rule():
    for rule in rules():
        for wording in wordings(rule.pattern.pattern.decode()):
            assert rule.pattern.fullmatch(wording.encode()), (rule, wording)
            assert any(keyword in wording.encode() for keyword in rule.keywords), (rule, wording)


def test_statements_without_the_word_license():
    assert labels("SPDX-License-Identifier: GPL-3.0") == "GPL-3.0"
    assert labels("// SPDX-License-Identifier: MPL-2.0") == "MPL-2.0"
    assert labels("Creative Commons Attribution-ShareAlike 4.0") == "CC-BY-SA-4.0"
    assert labels("CeCILL 2.1") == "CECILL-2.1"


def test_long_names_of_creative_commons_licenses():
    assert labels("Creative Commons Attribution-NonCommercial 4.0 International License") == "CC-BY-NC-4.0"
    assert labels("Creative Commons Attribution-NoDerivatives 4.0") == "CC-BY-ND-4.0"
    assert labels("Creative Commons Attribution-NonCommercial-NoDerivs 3.0") == "CC-BY-NC-ND-3.0"


def test_products_and_places_are_no_licenses():
    assert labels("Our site runs on Apache 2.4 and Apache 2, next to the New BSD stadium.") == ""
    assert labels("Licensed under Apache 2") == labels("Apache-2.0") == "Apache-2.0"
    assert labels("Licensed under the New BSD License") == "BSD-3-Clause"


def test_empty_table(no_documents):
    assert no_documents.select(licenses(F.col("text"))).collect() == []
