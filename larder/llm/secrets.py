"""Secret scanning: known credential formats, and random strings told apart from identifiers by character models.

Credentials that follow no known format still look random. Two Markov models
of characters, one of random strings and one of ordinary identifiers, score
every long token; it is reported when the random model explains it clearly
better. Both are trained from labelled samples.

Null and empty texts hold no secrets, repeated rows get equal results, and very
long texts are scanned whole, in time that grows with their length.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.text import documents, text_values

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
ASSIGNMENT_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_STRING = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

#: Tokens long enough to judge by their characters. Numbers alone are no credentials.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
NUMERIC = re.compile(r"[0-9+/_=-]+")
#: The same kind of token, shorter ones included, to train on.
SAMPLE = re.compile(r"[A-Za-z0-9+/_=-]{4,}")
#: Characters that join words. To the models each is the end of one word and the start of the next.
JOINERS = str.maketrans("+/_=-", "\0\0\0\0\0")
MIN_LOG_RATIO = 15.0

#: Characters that random strings are written in, and the share of all successors that is spread evenly over them. The
#: share keeps a rare pair from looking more random the more text the ordinary model has seen.
ALPHABET = 64
SPREAD = 0.05

Span = tuple[int, int, str]


def known_spans(text: str) -> list[Span]:
    """``start, end, kind`` of the credentials in known formats, leftmost and non-overlapping within each kind."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in ASSIGNMENT_WORDS):
        spans += [(*m.span(), "assign") for m in ASSIGNMENT.finditer(text) if len(m.group(2)) >= 6]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in ACCESS_KEY.finditer(text) if len(m.group()) >= 20]
    spans += [(*m.span(), "hex") for m in HEX_STRING.finditer(text)]
    return spans


def count_transitions(values: list[str]) -> np.ndarray:
    """How often each ASCII character follows each other one; position 0 starts and ends every word."""
    joined = ("\0" + "\0".join(values) + "\0").translate(JOINERS)
    codes = np.frombuffer(joined.encode("ascii", "replace"), np.uint8).astype(np.int64)
    return np.bincount(codes[:-1] * 128 + codes[1:], minlength=128 * 128)


class MarkovRatio:
    """Log-likelihood ratio of two character models: above zero, a string looks random rather than ordinary."""

    def __init__(self, random_counts: np.ndarray, ordinary_counts: np.ndarray):
        self.ratio = self.log_probabilities(random_counts) - self.log_probabilities(ordinary_counts)

    @staticmethod
    def log_probabilities(counts: np.ndarray) -> np.ndarray:
        table = counts.reshape(128, 128)
        totals = table.sum(axis=1, keepdims=True)
        seen = np.where(totals > 0, table / np.maximum(totals, 1), 1 / ALPHABET)
        return np.log((1 - SPREAD) * seen + SPREAD / ALPHABET)

    def score(self, value: str) -> float:
        codes = np.frombuffer(f"\0{value}\0".translate(JOINERS).encode("ascii"), np.uint8)
        return float(self.ratio[codes[:-1], codes[1:]].sum())


def random_strings(count: int = 2_000) -> list[str]:
    """Reproducible random strings in the alphabets that keys are written in, as samples of the random class."""
    samples = []
    for number in range(count):
        digest = hashlib.sha256(str(number).encode()).digest()
        samples += [digest.hex()[:40], base64.b64encode(digest).decode().rstrip("="),
                    base64.urlsafe_b64encode(digest).decode().rstrip("="), base64.b32encode(digest).decode()[:32]]
    return samples


def labelled_samples(docs: DataFrame) -> DataFrame:
    """Character transitions of the corpus's own samples: ``label, transition, n``.

    Values in a known credential format are labelled random, all other tokens
    of four characters or more ordinary. Every document counts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 128 * 128), np.int64)
        for batch in batches:
            for text in text_values(batch.column(0)):
                spans = sorted(known_spans(text))
                if spans:
                    totals[1] += count_transitions([text[start:end] for start, end, kind in spans if kind != "assign"])
                    text = cut_out(text, spans)
                totals[0] += count_transitions([t for t in SAMPLE.findall(text) if not NUMERIC.fullmatch(t)])
        labels, transitions = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(labels), pa.array(transitions), pa.array(totals[labels, transitions])],
                                         ["label", "transition", "n"])

    return docs.select("text").mapInArrow(run, "label bigint, transition bigint, n bigint")


def cut_out(text: str, spans: list[Span]) -> str:
    """``text`` with a blank in place of every span."""
    kept, at = [], 0
    for start, end, _ in spans:
        kept.append(text[at:max(at, start)])
        at = max(at, end)
    return " ".join([*kept, text[at:]])


def train(samples: DataFrame) -> MarkovRatio:
    """Fit both models to labelled transition counts and the generated random strings."""
    counts = np.zeros((2, 128 * 128), np.int64)
    for row in samples.groupBy("label", "transition").agg(F.sum("n").alias("n")).collect():
        counts[row.label, row.transition] = row.n
    return MarkovRatio(counts[1] + count_transitions(random_strings()), counts[0])


def find_secrets(text: str, model: MarkovRatio) -> list[Span]:
    """All spans by start, then by kind; a random string counts unless a known span overlaps it."""
    known = known_spans(text)
    spans = list(known)
    taken = bytearray(len(text))
    for start, end, _ in known:
        taken[start:end] = b"\1" * (end - start)
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        if 1 in taken[start:end] or NUMERIC.fullmatch(match.group()):
            continue
        if model.score(match.group()) >= MIN_LOG_RATIO:
            spans.append((start, end, "random"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def describe(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def secrets(text: Column, model: MarkovRatio) -> Column:
    """Struct of the secrets in a text: counts per known kind, a digest of the known spans, and all ``spans``."""
    names = ["n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"]

    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for value in text_values(texts):
            spans = find_secrets(value, model)
            kinds = [kind for _, _, kind in spans]
            known = describe([span for span in spans if span[2] != "random"])
            rows.append((*map(kinds.count, KINDS[:3]), hashlib.sha256(known.encode()).hexdigest(),
                         describe(spans), kinds.count("random")))
        types = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()]
        columns = list(zip(*rows)) or [()] * 6
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return F.arrow_udf(run, "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, "
                            "n_random bigint")(text)


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the places of its secrets, in code points; null and empty texts have none."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = train(labelled_samples(docs))
    return docs.select("doc_id", secrets(F.col("text"), model).alias("found")).select("doc_id", "found.*")
