import re

from larder.llm.pii import (Surrogates, clashing, find_entities, luhn_digit, mentions, pseudonymize, redrawn,
                            replace_entities)

# All personal data in this file is made up for the tests.
KEY = b"test key"


def kinds(text):
    return [(kind, value) for _, _, kind, value in find_entities(text)]


def test_entities():
    assert kinds("Mail jo.99@mail.example.com or call +1 (017) 555-7713, card 4111 1111 1111 1111.") == [
        ("email", "jo.99@mail.example.com"), ("phone", "+1 (017) 555-7713"), ("card", "4111 1111 1111 1111")]
    assert kinds("Mrs. Anna Smith met Mr Smith at 10.1.2.3") == [
        ("female", "Anna Smith"), ("male", "Smith"), ("ip", "10.1.2.3")]
    assert kinds("In 2024 about 300 people bought 12 things; Mr who") == []


def test_people_are_found_without_a_title():
    assert kinds("Yesterday John Smith met Dr. Xaver Q. Jones and Prof. Dr. Anna Lee. The man left.") == [
        ("male", "John Smith"), ("person", "Xaver Q. Jones"), ("female", "Anna Lee")]
    assert kinds("Smith's car: Mr Otto Smith called. Smith said Otto left. Blacksmith Smithers stayed.") == [
        ("family", "Smith"), ("male", "Otto Smith"), ("family", "Smith"), ("male given", "Otto")]
    assert kinds("The New Town Hall opened. John And Mary went. Иван Петров и Петров") == [
        ("male", "Иван Петров"), ("family", "Петров")]


def test_later_mentions_get_the_same_surrogate(spark):
    rows = [(1, "Mr John Smith called. Smith said: John is here. John Smith left in Smith's car.")]
    text = pseudonymize(spark.createDataFrame(rows, "doc_id bigint, text string"), KEY).first().private.text
    given, family = re.match(r"Mr (\w+) (\w+) called", text).groups()
    assert text == rows[0][1].replace("John", given).replace("Smith", family) and "Smith" not in text


def test_time_grows_with_the_length_of_a_text():
    text = "ask a@b.org or Mr Smith at 555 123 4567; " * 50_000 + "x" * 500_000
    assert len(find_entities(text)) == 150_000


def test_surrogates_keep_the_format():
    made = Surrogates(KEY)
    for kind, value in [("phone", "+1 (017) 555-7713"), ("card", "4111-1111-1111-1111"), ("email", "Jo.99@Mail.example.com")]:
        surrogate = made.of(kind, value)
        shape = [re.sub(r"[a-z]", "a", re.sub(r"[A-Z]", "A", re.sub(r"\d", "9", v))) for v in (value, surrogate)]
        assert surrogate != value and shape[0] == shape[1]
    digits = re.sub(r"\D", "", made.of("card", "4111 1111 1111 1111"))
    assert luhn_digit(digits[:-1]) == digits[-1]
    assert made.of("phone", "555-0100-22") == made.of("phone", "555010022")[:3] + "-" + made.of(
        "phone", "555010022")[3:7] + "-" + made.of("phone", "555010022")[7:]
    assert re.fullmatch(r"[А-Я][а-я]+", made.of("family", "Петров"))
    assert made.of("female", "Anna").endswith("a") and made.of("male", "Otto").endswith("n")


def test_references_stay_and_entities_stay_apart(spark):
    rows = [(1, "Mrs Anna Smith wrote. Mr Smith answered. ab@x.org"), (2, "Mrs Smith again, AB@x.org"), (3, "Mr Jones")]
    found = {r.doc_id: r.private.text for r in pseudonymize(
        spark.createDataFrame(rows, "doc_id bigint, text string"), KEY).collect()}
    names = re.findall(r"M(?:r|rs) (?:\w+ (?=\w+ wrote))?(\w+)", found[1] + found[2] + found[3])
    assert len(set(names[:3])) == 1 and names[3] != names[0]
    assert not re.search("Smith|Jones|Anna|ab@x", " ".join(found.values()))


def test_clashes_are_drawn_again(spark):
    # Two-letter addresses have so few surrogates that many clash.
    rows = [(i, " ".join(f"{a}{b}@x.org" for b in "bcdfghjklm")) for i, a in enumerate("bcdfghjklmnprst")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = mentions(docs, KEY)
    assert found.count() == 150
    again = redrawn(found, KEY)
    assert again.count() > 0
    texts = " ".join(r.private.text for r in pseudonymize(docs, KEY).collect()).split()
    assert len(texts) == len(set(texts)) == 150
    assert not set(texts) & {r.value for r in found.collect()}


def test_more_entities_than_the_shortest_surrogates(spark):
    # 4,096 given names have three syllables, and addresses of two letters or of signs alone have hardly a surrogate.
    names = [f"Mr {a}{b}{c}{d} Smith" for a in "BCDFGHJKLM" for b in "aeiouyàéöü" for c in "bcdfghjklm" for d in "aeiou"]
    mails = [f"{a}@{b}.org" for a in "aeiou" for b in "bcdfghjklmnprstvwz"] + ["_@_.org"]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(names + mails)], "doc_id bigint, text string")
    texts = [r.private.text for r in pseudonymize(docs, KEY).collect()]
    assert len(set(texts)) == len(texts) == 5091
    assert not set(texts) & {*names, *mails}


def test_later_attempts_draw_from_more_surrogates():
    made = Surrogates(KEY)
    for kind, value in [("male", "Otto"), ("family", "Smith"), ("email", "a@b.org"), ("phone", "555-0100"), ("ip", "8.8.8.8")]:
        assert len(made.of(kind, value, 9)) > len(made.of(kind, value))
    assert re.sub(r"\D", "", made.of("phone", "555-0100", 9)) == made.of("phone", "5550100", 9)


def test_odd_rows_and_empty_tables(odd_documents, no_documents):
    found = pseudonymize(odd_documents, KEY)
    assert found.columns == [*odd_documents.columns, "private"]
    assert all(r.private.text == (r.text or "") and r.private.n_entities == 0 for r in found.collect())
    assert pseudonymize(no_documents, KEY).collect() == []


def test_dates_stay_and_numbers_beside_them_go():
    # Made-up numbers and dates.
    surrogates = Surrogates(b"key")
    text = ("order 2024-01-15 at 2024-01-15 10:30:05, from 15.01.2024 or 1/15/2024, 1998-2004, 2019 - 2021; "
            "call 030 1234567, 15.01.2024 030 7654321 or 555-2019-2020")
    replaced, count = replace_entities(text, surrogates, {})
    assert replaced.startswith(text[:text.index("030")]) and "15.01.2024 " in replaced[90:]
    assert count == 3 and not any(number in replaced for number in ("1234567", "7654321", "555-2019-2020"))


def test_greek_names_stay_greek():
    # A made-up person.
    replaced, count = replace_entities("Η κυρία Ελένη Παππά ήρθε. Παππά είπε ναι.", Surrogates(b"key"), {})
    assert count == 2 and "Παππά" not in replaced and "Ελένη" not in replaced
    assert not any("a" <= c.lower() <= "z" for c in replaced)
