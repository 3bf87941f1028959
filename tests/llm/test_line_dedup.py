from collections import Counter

from larder.llm.line_dedup import drop_repeated_lines

STRIPPED = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(STRIPPED))


def brute(rows, least):
    seen = Counter(k for _, k in {(d, key(line)) for d, t in rows for line in (t or "").split("\n")} if k)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if seen[key(line)] < least]
        yield doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)


def results(found):
    return sorted(((r.doc_id, r.lines.n_lines, r.lines.n_dropped, r.lines.kept) for r in found.collect()), key=str)


def test_matches_brute_force(corpus, odd_documents):
    docs = corpus.select("doc_id", "text").unionByName(odd_documents.select("doc_id", "text"))
    rows = [tuple(r) for r in docs.collect()]
    for least in (2, 10):
        assert results(drop_repeated_lines(docs, least)) == sorted(brute(rows, least), key=str)


def test_shared_lines_go_and_order_stays(spark):
    rows = [(i, f"first {i}\n  SHARED line\t\n\nÄ {i % 2}\nlast {i}") for i in range(10)]
    found = results(drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert found[3] == (3, 5, 1, "first 3\n\nÄ 1\nlast 3")


def test_extra_columns_stay_and_empty_tables_work(odd_documents, no_documents):
    assert drop_repeated_lines(odd_documents).columns == [*odd_documents.columns, "lines"]
    assert drop_repeated_lines(no_documents).collect() == []
