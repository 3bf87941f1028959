"""Replacement of personal data by surrogates that keep type, format, script and gender.

Each detected entity is replaced by a keyed pseudonym of the same shape: digits
become digits, letters letters of the same script and case, and a person's name
another name of the same gender. People are found by a title or a common given
name, and then by any part of their name in the same text. The same entity gets the same surrogate
everywhere, so references stay intact. Surrogates of different entities are
checked against each other and against the real entities of the corpus; those
that clash are drawn again, from more and more surrogates, so any number of
entities gets different ones.
"""

from __future__ import annotations

import hashlib
import hmac
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.text import documents, text_values
from larder.session import stored

EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+")
NUMBER = re.compile(r"(?<![\w@.])\+?[\d(](?:[ ().-]{0,2}\d){6,18}(?![\w@])")
IBAN = re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b")
#: Dates, with a time or not, and ranges of years. They look like telephone numbers but are no personal data.
YEAR, MONTH, DAY = r"(?:1[5-9]|20)\d\d", r"(?:0?[1-9]|1[0-2])", r"(?:0?[1-9]|[12]\d|3[01])"
DATE = re.compile(rf"(?<![\w+(./-])(?:{YEAR}([-./]){MONTH}\1{DAY}|{DAY}([-./]){MONTH}\2{YEAR}|{MONTH}/{DAY}/{YEAR}"
                  rf"|(?<!\d ){YEAR} ?- ?{YEAR}(?! ?\d))(?:[T ]\d\d?:\d\d(?::\d\d(?:\.\d+)?)?)?(?![\w/-]|\.\d)")
ADDRESS = re.compile(r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w.])")
UPPER = "".join(c for c in map(chr, range(0x590)) if c.isupper())
TITLE = (r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Doctor|Professor|Herrn?|Frau|Monsieur|Madame|Mme|Señora|Señor|Sra|Sr|Dra|Doktor"
         r"|господин|госпожа|доктор|профессор|κύριος|κύριο|κυρία|δρ|καθηγητής)")
FEMALE_TITLES = {"Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Dra", "госпожа", "κυρία"}
MALE_TITLES = {"Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "господин", "κύριος", "κύριο", "καθηγητής"}

#: Capitalised words that follow or start a sentence but are no part of a name.
NO_NAMES = (r"(?:The|An?|And|Or|But|He|She|It|They|We|You|In|On|At|To|Of|For|From|With|By|As|If|So|When|Then|This|That|"
            r"Is|Was|Has|Had|Will|Said|His|Her|My|Our|Their|Not|No|Yes|Der|Die|Das|Und|Oder|Aber|Er|Sie|Es|Wir|Ich|Ist|"
            r"War|Hat|Im|Am|Von|Mit|Le|La|Les|Et|Ou|Mais|Il|Elle|Nous|Vous|El|Los|Las|Y|Pero|И|А|Но|Он|Она|Они|Мы|Вы|В|На)")
#: A word of a name, without the ending of "Smith's".
NAME = rf"[{UPPER}](?<![\w'’-].)(?:\w+|(?=['’](?!s\b)\w))(?:['’-](?!s\b)\w+)*"
INITIAL = rf"[{UPPER}]\.(?= ?[{UPPER}])"
FURTHER = rf" (?!{NO_NAMES}\b)(?:{NAME}|{INITIAL})"
PERSON = re.compile(rf"\b({TITLE}(?:\.? {TITLE})*)\.? ((?:{INITIAL} ?)*(?!{NO_NAMES}\b){NAME}(?:{FURTHER}){{0,3}})")
SINGLE_NAME = re.compile(NAME)
SEVERAL_NAMES = re.compile(rf"{NAME}(?:{FURTHER})+")

#: Given names that start a name without a title. Names that are also common words or places are left out.
GIVEN_NAMES = dict.fromkeys(
    """Alice Amanda Amy Andrea Angela Anita Ann Anna Anne Annette Antonia Barbara Beatrice Birgit Brenda Camille Carla
    Carmen Carol Caroline Catherine Cécile Céline Chantal Christina Christine Claire Claudia Cristina Cynthia Deborah
    Debra Denise Diane Donna Dorothy Elena Elisabeth Elizabeth Emily Emma Esther Eva Evelyn Françoise Frances Gabriele
    Gisela Hannah Heather Heidi Heike Helen Helena Helga Ines Ingrid Isabel Isabelle Jacqueline Jane Janet Janice
    Jennifer Jessica Joan Joanna Johanna Josefa Judith Julia Julie Karen Karin Katharina Katherine Kathleen Kimberly
    Laura Lauren Lea Lena Linda Lisa Lucía Lucy Magdalena Margaret María Maria Marie Marilyn Marina Marta Martha Martina
    Mary Megan Melissa Mercedes Michelle Mónica Monica Monika Nancy Natalia Nathalie Nicole Nina Olga Olivia Pamela
    Patricia Petra Pilar Rachel Raquel Rebecca Renate Rosa Ruth Sabine Samantha Sandra Sarah Sharon Silvia Simone Sofia
    Sophia Sophie Stefanie Stephanie Susan Susanne Sylvie Teresa Theresa Ursula Valérie Véronique Victoria Yvonne
    Анастасия Анна Валентина Галина Дарья Евгения Екатерина Елена Ирина Ксения Лариса Людмила Марина Мария Наталья
    Оксана Ольга Светлана Татьяна Юлия""".split(), "female") | dict.fromkeys(
    """Aaron Adam Alain Alan Albert Alejandro Alexander Alfred Andreas Andrew Anthony Antoine Antonio Arthur Benjamin
    Bernard Bernd Brian Bruce Bruno Carl Carlos Charles Christian Christoph Christopher Daniel David Dennis Diego
    Dieter Dirk Donald Douglas Edward Enrique Eric Ernst Fernando Francisco François Frank Franz Frédéric Friedrich
    Gary George Gérard Gerald Gerhard Gregory Guillaume Günter Hans Harold Heinrich Heinz Helmut Henri Henry Hermann
    Horst Hugo Ian Jacob Jacques James Javier Jason Jean Jeffrey Jeremy Jerry Jesús Joachim Joaquín Johann Johannes John
    Jonathan Jorge José Jose Joseph Joshua Juan Julien Jürgen Karl Keith Kenneth Kevin Klaus Kurt Larry Laurent Lawrence
    Louis Luis Lukas Manfred Manuel Marc Marcel Markus Martin Matthew Matthias Max Michael Michel Miguel Nicholas
    Nicolas Olivier Oscar Otto Pablo Pascal Patrick Paul Pedro Peter Philip Philippe Pierre Rafael Ralph Raymond Richard
    Robert Roger Roland Ronald Rudolf Ryan Samuel Scott Sebastian Sergio Simon Stefan Stephen Steven Terry Theodor
    Thomas Thierry Timothy Tobias Uwe Vincent Walter Werner William Wolfgang Xavier Yves Zachary Александр Алексей
    Андрей Антон Борис Василий Виктор Владимир Дмитрий Евгений Иван Игорь Константин Максим Михаил Николай Олег Павел
    Пётр Сергей Юрий""".split(), "male")
#: Kinds of whole names: ``person`` is one whose gender neither a title nor the given name tells.
PERSONS = ("male", "female", "person")

#: Names are built from syllables; given names end by gender.
SYLLABLES = {
    "latin": ["ba", "de", "fi", "go", "ha", "ke", "li", "mo", "na", "pe", "ri", "so", "ta", "ve", "wi", "zo"],
    "cyrillic": ["ба", "ве", "ги", "до", "за", "ке", "ли", "мо", "на", "пе", "ри", "со", "та", "фе", "хи", "цо"],
    "greek": ["βα", "γε", "δι", "ζο", "θα", "κε", "λι", "μο", "να", "πε", "ρι", "σο", "τα", "φε", "χι", "ξο"],
}
ENDINGS = {("female", "latin"): "na", ("male", "latin"): "n", ("female", "cyrillic"): "на", ("male", "cyrillic"): "н",
           ("female", "greek"): "να", ("male", "greek"): "ς"}
VOWELS = {"latin": "aeiou", "cyrillic": "аеиоу", "greek": "αειου"}
CONSONANTS = {"latin": "bcdfghjklmnprstvwz", "cyrillic": "бвгджзклмнпрстфхцч", "greek": "βγδζθκλμνπρστφχξ"}

#: Attempts that keep an entity's exact format. Later ones get longer, since a short format can run out of surrogates.
EXACT_ATTEMPTS = 4

Entity = tuple[int, int, str, str]


def find_entities(text: str) -> list[Entity]:
    """``start, end, kind, value`` of the personal data in ``text``; the earlier kind wins where two overlap."""
    found: list[Entity] = []
    taken = bytearray(len(text))

    def add(start: int, end: int, kind: str) -> None:
        if 1 not in taken[start:end]:
            taken[start:end] = b"\1" * (end - start)
            found.append((start, end, kind, text[start:end]))

    if "@" in text:
        for match in EMAIL.finditer(text):
            add(*match.span(), "email")
    for match in IBAN.finditer(text):
        add(*match.span(), "iban")
    for match in ADDRESS.finditer(text):
        if all(int(part) < 256 for part in match.group().split(".")):
            add(*match.span(), "ip")
    for match in NUMBER.finditer(DATE.sub(lambda date: "/" * len(date.group()), text)):
        digits = sum(map(str.isdigit, match.group()))
        if digits >= 7:
            add(*match.span(), "card" if digits >= 13 else "phone")
    known: dict[str, str] = {}  # the parts of the names found so far, with the kind of each

    def add_person(start: int, end: int, kind: str) -> None:
        add(start, end, kind)
        for part, name in parts_of(kind, text[start:end]):
            if not name.endswith("."):
                known.setdefault(name, part)

    for match in PERSON.finditer(text):
        titles = set(re.findall(r"\w+", match.group(1)))
        given = match.group(2).split(" ")[0]
        kind = ("female" if titles & FEMALE_TITLES else "male" if titles & MALE_TITLES
                else GIVEN_NAMES.get(given) or known.get(given, "person"))
        add_person(*match.span(2), kind if kind in PERSONS else "person")
    for match in SEVERAL_NAMES.finditer(text):
        start, words = match.start(), match.group().split(" ")
        for place, word in enumerate(words[:-1]):
            kind = known.get(word) if known.get(word) in PERSONS else GIVEN_NAMES.get(word)
            if kind:
                add_person(start, start + len(" ".join(words[place:place + 4])), kind)
                break
            start += len(word) + 1
    if known:
        for match in SINGLE_NAME.finditer(text):
            kind = known.get(match.group())
            if kind:
                add(*match.span(), kind if kind == "family" else f"{kind} given")
    return sorted(found)


def parts_of(kind: str, value: str) -> list[tuple[str, str]]:
    """The parts of an entity that get a surrogate each: given names by gender and the family name, or the whole."""
    if kind in PERSONS:
        *given, family = value.split(" ")
        return [*((kind, name) for name in given), ("family", family)]
    return [(kind.removesuffix(" given"), value)]


def canonical(kind: str, value: str) -> str:
    """What two mentions of one part have in common."""
    if kind in ("phone", "card"):
        return re.sub(r"\D", "", value)
    return value.lower() if kind in ("email", "iban") else value


def script_of(value: str) -> str:
    if any("\u0370" <= c <= "\u03ff" or "\u1f00" <= c <= "\u1fff" for c in value):
        return "greek"
    return "cyrillic" if any("Ѐ" <= c <= "ӿ" for c in value) else "latin"


def luhn_digit(digits: str) -> str:
    """The last digit that makes ``digits`` plus it a valid card number."""
    total = sum(sum(divmod(int(d) * (2 if i % 2 == 0 else 1), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


class Surrogates:
    """Keyed replacements: a function of the key, the entity and the number of the attempt."""

    def __init__(self, key: bytes):
        self.key = key

    def draws(self, kind: str, value: str, attempt: int) -> Iterator[int]:
        """An endless stream of keyed random bytes."""
        block = 0
        while True:
            message = f"{kind}\0{value}\0{attempt}\0{block}".encode()
            yield from hmac.new(self.key, message, hashlib.sha256).digest()
            block += 1

    def of(self, kind: str, value: str, attempt: int = 0) -> str:
        """The surrogate of ``value`` in the format of ``value``; every further attempt has more of them to draw from."""
        draws = self.draws(kind, canonical(kind, value), attempt)
        if kind in ("family", *PERSONS):
            script = script_of(value)
            name = "".join(SYLLABLES[script][next(draws) % 16] for _ in range((5 if kind == "family" else 3) + attempt))
            return (name + ENDINGS.get((kind, script), "")).capitalize()
        if kind == "ip":
            # Private addresses, then reserved ones, then local ones of version 6: none belongs to anybody.
            if attempt >= EXACT_ATTEMPTS:
                return "fd" + ":".join(f"{next(draws):02x}{next(draws):02x}" for _ in range(8))[2:]
            return ".".join(map(str, [240 + next(draws) % 15 if attempt else 10, *(next(draws) for _ in range(3))]))
        last_label = value.rfind(".") if kind == "email" else len(value)
        out = []
        for place, char in enumerate(value):
            if place >= last_label or (kind == "iban" and place < 2):
                out.append(char)  # top-level domain and country code are no secrets
            elif char.isdigit():
                out.append(str(next(draws) % 10))
            elif char.isalpha():
                script = script_of(char)
                letters = VOWELS[script] if char.lower() in VOWELS[script] else CONSONANTS[script]
                letter = letters[next(draws) % len(letters)]
                out.append(letter.upper() if char.isupper() else letter)
            else:
                out.append(char)
        if kind == "card":
            digits = [i for i, char in enumerate(value) if char.isdigit()]
            original = canonical(kind, value)
            if luhn_digit(original[:-1]) == original[-1]:
                out[digits[-1]] = luhn_digit("".join(out[i] for i in digits[:-1]))
        for _ in range(attempt - EXACT_ATTEMPTS + 1):
            if kind == "email":
                out.insert(0, CONSONANTS["latin"][next(draws) % len(CONSONANTS["latin"])])
            elif kind == "phone":
                out.append(str(next(draws) % 10))
        return "".join(out)


def mentions(docs: DataFrame, key: bytes) -> DataFrame:
    """``row_key, kind, value, surrogate``: each different entity part of every document once, in canonical form."""
    names = ["row_key", "kind", "value", "surrogate"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key)
        for batch in batches:
            rows = [(row_key, kind, value, surrogates.of(kind, value))
                    for row_key, text in zip(batch.column(0).to_pylist(), text_values(batch.column(1)))
                    for kind, value in {(kind, canonical(kind, part)) for _, _, whole, value in find_entities(text)
                                        for kind, part in parts_of(whole, value)}]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] + [pa.string()] * 3)], names)

    return docs.select(_row_key(), "text").mapInArrow(run, "row_key bigint, kind string, value string, surrogate string")


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("row_key")


def clashing(entities: DataFrame) -> DataFrame:
    """Entities whose surrogate is a real entity, or belongs to another entity that comes first."""
    first = entities.groupBy("surrogate").agg(F.min(F.struct("kind", "value")).alias("owner"),
                                              F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    shared = (entities.join(first, "surrogate").filter(F.struct("kind", "value") != F.col("owner"))
              .select("kind", "value", "attempt"))
    real = entities.select("kind", F.col("value").alias("surrogate")).distinct()
    return shared.unionByName(entities.join(real, ["kind", "surrogate"], "left_semi").select("kind", "value", "attempt")).distinct()


def redrawn(found: DataFrame, key: bytes) -> DataFrame:
    """``kind, value, attempt`` of the entities whose first surrogate clashed, with the first attempt that does not."""
    def draw(kinds: pa.Array, values: pa.Array, attempts: pa.Array) -> pa.Array:
        rows = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())
        return pa.array([Surrogates(key).of(*row) for row in rows], pa.string())

    surrogate = F.arrow_udf(draw, "string")
    entities = found.select("kind", "value", "surrogate").distinct().withColumn("attempt", F.lit(0))
    while True:
        entities = stored(entities, "entities")
        again = stored(clashing(entities), "clashes")
        if again.isEmpty():
            return entities.filter("attempt > 0").select("kind", "value", "attempt")
        drawn = again.select("kind", "value", (F.col("attempt") + 1).alias("attempt"))
        entities = entities.join(again, ["kind", "value"], "left_anti").unionByName(
            drawn.withColumn("surrogate", surrogate("kind", "value", "attempt")))


def replace_entities(text: str, surrogates: Surrogates, attempts: dict[tuple[str, str], int]) -> tuple[str, int]:
    """``text`` with surrogates in place of its entities, and how many there were."""
    out, at = [], 0
    entities = find_entities(text)
    for start, end, kind, value in entities:
        drawn = [surrogates.of(part, name, attempts.get((part, canonical(part, name)), 0))
                 for part, name in parts_of(kind, value)]
        out += [text[at:start], " ".join(drawn)]
        at = end
    return "".join([*out, text[at:]]), len(entities)


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with a struct column ``private``: the ``text`` with surrogates and the number of ``n_entities``.

    Null and empty texts have no entities and become empty. Repeated rows get
    equal results. A column named ``private`` is replaced.
    """
    found = stored(mentions(docs, key), "mentions")
    attempts = stored(found.select("row_key", "kind", "value").join(redrawn(found, key), ["kind", "value"])
                      .groupBy("row_key").agg(F.collect_set(F.struct("kind", "value", "attempt")).alias("attempts")),
                      "attempts")

    def run(texts: pa.Array, redraws: pa.Array) -> pa.Array:
        surrogates = Surrogates(key)
        results = [replace_entities(text, surrogates, {(r["kind"], r["value"]): r["attempt"] for r in rows or ()})
                   for text, rows in zip(text_values(texts), redraws.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([r[0] for r in results], pa.string()),
                                           pa.array([r[1] for r in results], pa.int64())], ["text", "n_entities"])

    keyed = docs.select(F.struct("*").alias("doc"), _row_key()).join(attempts, "row_key", "left")
    replaced = keyed.select("doc", F.arrow_udf(run, "text string, n_entities bigint")(
        F.col("doc.text"), F.col("attempts")).alias("private"))
    return replaced.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != "private"], "private")


def pseudonymized_documents(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document with surrogates in place of personal data.

    Each run draws a key of its own, so that nobody can compute the surrogates
    again. Pass a secret ``key`` to get the same surrogates in several runs.
    """
    found = pseudonymize(documents(spark, data_dir).select("doc_id", "text"), key or os.urandom(32))
    return found.select("doc_id", "private.text", "private.n_entities")
