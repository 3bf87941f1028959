import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm.tokens import TokenCounter, balanced, n_tokens

# Made up for the tests: strings of special tokens, combining marks, odd white space and long runs.
HARD = ["<|endoftext|> a<|endoftext|>b <|startoftext", "it's  'S é x ́ y\x1c!z  　k 12ab\r\n\t ",
        " " * 50_000 + "a", "word" * 20_000, "漢字かな交じり文。" * 300, "퟿￿ \U0001f600'll", "", " ", "\n"]


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary_file(request):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, request.param)


def expected(vocabulary_file, texts):
    tokenizer = Tokenizer.from_file(vocabulary_file)
    return [len(found) for found in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_equals_whole_texts(vocabulary_file, corpus, odd_documents):
    docs = corpus.select("text").unionByName(odd_documents.select("text"))
    rows = docs.select("text", n_tokens(F.col("text"), vocabulary_file).alias("n")).collect()
    assert [r.n for r in rows] == expected(vocabulary_file, [r.text for r in rows])


@pytest.mark.parametrize("batch_chars", [1, 50, 1 << 20])
def test_cuts_do_not_show(vocabulary_file, batch_chars):
    with open(vocabulary_file, encoding="utf-8") as file:
        counter = TokenCounter(file.read())
    assert counter.count(HARD, batch_chars) == expected(vocabulary_file, HARD)


def test_batches_hold_about_as_many_characters():
    texts = ["ab cd " * 100, "", "x", "y " * 1000]
    batches = list(balanced(texts, 500))
    assert all(400 < sum(len(part) for _, part in batch) < 600 for batch in batches[:-1])
    for index, text in enumerate(texts):
        assert "".join(part for batch in batches for i, part in batch if i == index) == text


def test_empty_table(vocabulary_file, no_documents):
    assert no_documents.select(n_tokens(F.col("text"), vocabulary_file)).collect() == []
