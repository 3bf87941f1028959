"""Toxicity by multiple-instance learning: sentence scores trained from document labels.

A document counts as toxic when at least one of its sentences is, so its score
is the noisy-or of the sentence scores. Training only needs labels of whole
documents, yet the fitted model scores each sentence and thereby shows where a
document offends. A leak probability takes up the labels that no sentence
explains, so that they don't raise the score of every long text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.text import documents, text_values
from larder.sources.tables import read_table

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")

#: Bounds of the training sample: rows, and characters of one text.
MAX_TRAINING_ROWS = 8_000
MAX_TRAINING_CHARS = 50_000
THRESHOLD = 0.3

#: Log-odds that a sentence without any telling word offends.
PRIOR = -12.0


#: Lengths of the word beginnings that are features beside whole words, for languages that inflect and compound.
STEM_LENGTHS = (4, 5, 6, 7)


def features(word: str) -> list[str]:
    """The word itself, marked by a blank at its end, and its beginnings."""
    return [word + " ", *(word[:n] for n in STEM_LENGTHS if n < len(word))]


def sentence_features(text: str) -> list[set[str]]:
    """The features of each sentence."""
    return [{feature for word in set(WORD.findall(sentence.lower())) for feature in features(word)}
            for sentence in SENTENCE.findall(text)]


class Model(NamedTuple):
    """Evidence per feature, and the chance that a document is toxic for no visible reason."""

    weights: dict[str, float]
    leak: float

    def heads(self) -> set[str]:
        """First letters of all features; other words carry no evidence."""
        return {feature[:STEM_LENGTHS[0]].rstrip(" ") for feature in self.weights}

    def sentence_score(self, words: set[str]) -> float:
        seen = {feature for word in words for feature in features(word)}
        return 1 / (1 + math.exp(-PRIOR - sum(self.weights.get(feature, 0.0) for feature in seen)))

    def score(self, text: str, heads: set[str]) -> tuple[float, list[dict]]:
        """The document's score and its offending sentences as ``start, end, score``."""
        clean, offending, size = 1 - self.leak, [], STEM_LENGTHS[0]
        if not heads.isdisjoint([word[:size] for word in WORD.findall(text.lower())]):
            for sentence in SENTENCE.finditer(text):
                words = {word for word in WORD.findall(sentence.group().lower()) if word[:size] in heads}
                if not words:
                    continue
                score = self.sentence_score(words)
                clean *= 1 - score
                if score >= THRESHOLD:
                    offending.append({"start": sentence.start(), "end": sentence.end(), "score": score})
        return 1 - clean, offending


def train(texts: list[str], labels: list[int], min_sentences: int = 3, penalty: float = 2e-4,
          steps: int = 400) -> Model:
    """Fit word evidence by gradient descent on the log-loss of the noisy-or over documents.

    Candidates are features that toxic documents hold at least twice as often as
    others, in ``min_sentences`` different sentences at least, so that copies of
    one text don't speak for its words. Evidence is never negative.
    """
    toxic = np.asarray(labels, bool)
    if not toxic.any():
        return Model({}, min(0.1, 1 / (len(labels) + 1)))
    different, in_sentences, in_documents = set(), Counter(), (Counter(), Counter())
    for text in (text for text, label in zip(texts, toxic) if label):
        sentences = sentence_features(text)
        in_documents[1].update(set().union(*sentences))
        for sentence in sentences:
            mark = hash(frozenset(sentence))
            if mark not in different:
                different.add(mark)
                in_sentences.update(sentence)
    candidates = {feature for feature, n in in_sentences.items() if n >= min_sentences}
    for text in (text for text, label in zip(texts, toxic) if not label):
        in_documents[0].update(candidates & set().union(*sentence_features(text)))
    rates = [1 / max(1, (~toxic).sum()), 1 / toxic.sum()]
    vocabulary = {feature: i for i, feature in enumerate(sorted(
        feature for feature in candidates
        if in_documents[1][feature] * rates[1] >= 2 * in_documents[0][feature] * rates[0]))}
    pairs, owners = [], []
    for document, text in enumerate(texts):
        for sentence in sentence_features(text):
            known = [vocabulary[feature] for feature in sentence if feature in vocabulary]
            if known:
                pairs.extend((len(owners), feature) for feature in known)
                owners.append(document)
    sentence_of, word_of = np.array(pairs, np.int64).reshape(-1, 2).T
    owners = np.array(owners, np.int64)
    weights, squares, leak = np.full(len(vocabulary), 8.0), np.full(len(vocabulary), 1e-8), toxic.mean() / 10
    for _ in range(steps):
        odds = PRIOR + np.bincount(sentence_of, weights[word_of], len(owners))
        offends = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        clean = np.bincount(owners, np.log1p(-np.minimum(offends, 1 - 1e-9)), len(toxic))
        score = np.clip(1 - (1 - leak) * np.exp(clean), 1e-9, 1 - 1e-9)
        # A sentence's gradient: clean documents push it down, toxic ones up by what is unexplained.
        pull = np.where(toxic, -(1 - score) / score, 1.0)[owners] * offends
        gradient = np.bincount(word_of, pull[sentence_of], len(vocabulary)) / len(toxic) + penalty
        squares += gradient ** 2
        weights = np.maximum(0, weights - gradient / np.sqrt(squares))
        unexplained = np.where(toxic, leak / score, 0.0).sum()
        leak = min(0.2, (unexplained + 0.01) / (len(toxic) + 1))
    return Model({feature: float(weights[i]) for feature, i in vocabulary.items() if weights[i] > 0.1}, float(leak))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fixed quarter, by the checksum of its id as text."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def train_on(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS,
             max_chars: int = MAX_TRAINING_CHARS) -> Model:
    """Fit the model on at most ``max_rows`` labelled documents of at most ``max_chars`` characters.

    The rows are the first in the order of a hash of their id, so the sample is
    the same on every run. Labels of the held-out quarter are never read.
    """
    sample = (labels.filter(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
              .groupBy(F.col("doc_id").alias("labelled")).agg(F.max("toxic").alias("toxic_label"))
              .orderBy(F.xxhash64("labelled"), "labelled").limit(max_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled"))
            .filter(F.length("text") <= max_chars).select("text", "toxic_label", "doc_id").collect())
    rows.sort(key=lambda row: (row.doc_id, row.text))
    return train([row.text for row in rows], [row.toxic_label for row in rows])


def toxicity(text: Column, model: Model) -> Column:
    """Struct of a text's ``score`` (0 to 1) and its offending ``sentences``; a null text counts as empty."""
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def run(texts: pa.Array) -> pa.Array:
        heads = model.heads()
        results = [model.score(value, heads) for value in text_values(texts)]
        return pa.StructArray.from_arrays([pa.array([r[0] for r in results], pa.float64()),
                                           pa.array([r[1] for r in results], spans)], ["score", "sentences"])

    return F.arrow_udf(run, "score double, sentences array<struct<start bigint, end bigint, score double>>")(text)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, whether its label was held out, and the sentences that offend.

    Null and empty texts get the leak probability. Repeated rows get equal
    scores; without any toxic label every score is near zero.
    """
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = train_on(docs, read_table(spark, data_dir, "labels"))
    found = docs.select("doc_id", toxicity(F.col("text"), model).alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "found.score",
                        (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"), "found.sentences")
