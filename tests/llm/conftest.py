import pytest

#: Odd rows every operator must take: nulls, empties, blanks, repeated rows, a very long text, odd characters.
ODD_TEXTS = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "Same words here\nand there."),
             (6, "Same words here\nand there."), (6, "Same words here\nand there."), (7, "wörter mit\x0bзнаки 漢字"),
             (8, "long text " * 20_000), (None, "a row without an id")]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Rows made up for the tests, with extra columns whose names the operators use themselves."""
    rows = [(doc_id, text, None, "s", 0, "mine", 1) for doc_id, text in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, "
                                       "labels string, n int")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.filter("false")


@pytest.fixture(scope="session")
def corpus(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
