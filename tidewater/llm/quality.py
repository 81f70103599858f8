"""Text quality without hand-made labels.

Overlapping heuristic labellers each vote good or bad on a text, or abstain.
Expectation-maximisation over the counts of all vote patterns estimates how
often each labeller is right and how likely each pattern is good; these
posterior labels train a linear scorer on hashed character patterns.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater import session
from tidewater.llm.text import different_texts, fold, utf8

ABSTAIN, GOOD, BAD = 0, 1, 2
LABELLERS = 8
#: Features beside the hashed ones.
EXTRA = 4

_SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"
_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123))
#: The share of all texts that holds a common word.
COMMON_SHARE = 0.01


# Symbols as "#", white space as " ", all else as "a".
_MARKED = bytes(35 if c in _SYMBOLS else 32 if chr(c).isspace() and c < 128 else 97 for c in range(256))


def _count(raw: bytes, chars: bytes) -> int:
    return len(raw) - len(raw.translate(None, chars))


def _stutter(words: list[bytes]) -> float:
    """The share of words that repeat the word before them."""
    return sum(map(bytes.__eq__, words, words[1:])) / max(1, len(words))


def _repeats(raw: bytes, words: list[bytes]) -> tuple[float, float]:
    """The share of lines that occurred before, from four lines on, and how far the
    share of different words is below a fifth, from 20 words on."""
    lines = [line for line in raw.split(b"\n") if line]
    again = 1 - len(set(lines)) / len(lines) if len(lines) >= 4 else 0.0
    # Long texts repeat their words, so only the first occurrences in pieces count.
    fresh = [len(set(words[i:i + 200])) / len(words[i:i + 200]) for i in range(0, max(1, len(words) - 19), 200)]
    return again, max(0.0, 1 - 5 * float(np.mean(fresh))) if len(words) >= 20 else 0.0


def common_words(texts: DataFrame, size: int) -> frozenset[bytes]:
    """Words that at least one in a hundred of all ``size`` texts in ``raw`` holds,
    whatever their languages.  Together they are at most 100 times as long as the mean
    text, so few enough to be sent to every task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = Counter()
            for raw in batch.column(0):
                held.update(set(fold(raw.as_py()).split()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())], names=["word", "n"])

    found = texts.select("raw").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")) \
        .where(F.col("n") >= max(3.0, COMMON_SHARE * size)).select("word").collect()
    return frozenset(bytes(r["word"]) for r in found)


def votes(raw: bytes, common: frozenset[bytes]) -> tuple[int, ...]:
    """The vote of each labeller on a text.  Most look for one fault and abstain
    without it; each fault is seen by two of them.  The last one knows the words
    that are ``common`` in the corpus."""
    words = fold(raw).split()
    if not words:
        return (BAD,) * LABELLERS
    n = len(words)
    tokens = raw.translate(None, b".,;:!?").split()
    marked = raw.translate(_MARKED).count(b"# ") / len(tokens)
    stutter = _stutter(words)
    known = sum(map(common.__contains__, tokens)) / len(tokens)  # not if shouted or marked
    again, poor = _repeats(raw, words)
    fault = lambda seen: BAD if seen else ABSTAIN
    return (
        fault(_count(raw, _SYMBOLS) > 0.08 * len(raw)),                            # symbols
        fault(marked > 0.3),                                                       # marked words
        fault(_count(raw, _UPPER) > 0.4 * max(1, _count(raw, _LETTERS)) and n >= 5),  # shouting
        fault(stutter > 0.2),                                                      # stuttering
        fault(stutter > 0 and max(sum(1 for _ in run) for _, run in groupby(words)) > 4),  # word runs
        fault(poor > 0),                                                           # few words
        fault(again > 0.5),                                                        # repeated lines
        ABSTAIN if n < 20 or max(stutter, again, poor) > 0.05 or known < 0.2 else GOOD,
    )                                                                              # common words


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200,
             prior: tuple[float, float] = (19.0, 1.0)) -> tuple[np.ndarray, np.ndarray]:
    """Probability of good per vote pattern, and accuracy per labeller.

    Starts from the balance of votes.  ``prior`` counts right and wrong votes
    that every labeller has beforehand; it keeps the classes from changing
    places and a rarely heard labeller from certainty.
    """
    for_good, for_bad = patterns == GOOD, patterns == BAD
    good = 1 / (1 + np.exp(for_bad.sum(axis=1) * 2.0 - for_good.sum(axis=1) - 1.0))
    for _ in range(rounds):
        right = (counts * good) @ for_good + (counts * (1 - good)) @ for_bad
        voted = counts @ (for_good | for_bad)
        accuracy = (right + prior[0]) / (voted + sum(prior))
        share = (counts @ good + 1) / (counts.sum() + 2)
        weight = np.log(accuracy / (1 - accuracy))
        margin = np.log(share / (1 - share)) + for_good @ weight - for_bad @ weight
        before, good = good, 1 / (1 + np.exp(-margin))
        if np.abs(before - good).max() < 1e-9:
            break
    return good, accuracy


# Character classes: letters by case, digits, each frequent mark by itself.
_CLASS = np.full(256, 15, np.uint32)
for _chars, _number in ((bytes(range(97, 123)) + bytes(range(128, 256)), 0), (_UPPER, 1),
                        (b"0123456789", 2), (b" \t", 3), (b"\r\n", 4), (b".", 5), (b",;:", 6),
                        (b"!?", 7), (b"|", 8), (b"*", 9), (b"#", 10), (b"$%", 11), (b"&", 12),
                        (b"'\"()-", 13), (b"<>=/\\_{}[]", 14)):
    _CLASS[np.frombuffer(_chars, np.uint8)] = _number


def features(raw: bytes, buckets: int) -> np.ndarray:
    """Square roots of the shares of hashed runs of four character classes, of
    words that repeat the word before them, and of repeated lines and words."""
    out = np.zeros(buckets + EXTRA, np.float32)
    c = _CLASS[np.frombuffer(raw, np.uint8)]
    if len(c) >= 4:
        run = ((c[:-3] * 16 + c[1:-2]) * 16 + c[2:-1]) * 16 + c[3:]
        slot = (run * np.uint32(0x9E3779B1)) >> np.uint32(32 - buckets.bit_length() + 1)
        # A few characters are weak evidence, so short texts get small values.
        out[:buckets] = np.sqrt(np.bincount(slot, minlength=buckets) / (len(run) + 20))
    words = fold(raw).split()
    # Few features see repetition, so each has the weight of several others.
    out[buckets:] = *(3 * np.sqrt([_stutter(words), *_repeats(raw, words)])), 1
    return out


@dataclass
class QualityModel:
    weights: np.ndarray
    buckets: int
    accuracies: np.ndarray

    def score(self, raw: bytes) -> float:
        """Probability that a text is good; 0 for one without words."""
        if not fold(raw).strip():
            return 0.0
        return float(1 / (1 + np.exp(-(features(raw, self.buckets) @ self.weights))))


def fit_linear(x: np.ndarray, y: np.ndarray, steps: int = 300, rate: float = 4.0,
               decay: float = 1e-4) -> np.ndarray:
    """Logistic regression on soft labels by gradient steps with momentum."""
    weights, speed = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(x @ weights)))
        speed = 0.9 * speed + x.T @ ((y - p) / len(y)).astype(np.float32) - decay * weights
        weights = weights + rate * speed
    return weights


def _noted(texts: DataFrame, common: frozenset[bytes], buckets: int) -> DataFrame:
    """``hash, copies, votes, features`` of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raws = batch.column(2).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([bytes(votes(raw, common)) for raw in raws], pa.binary()),
                 pa.array([features(raw, buckets).tobytes() for raw in raws], pa.binary())],
                names=["hash", "copies", "votes", "features"])

    return texts.select("hash", "copies", "raw").mapInArrow(run, "hash long, copies long, votes binary, features binary")


def _slopes(noted: DataFrame, posterior: dict[bytes, float], weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The log-likelihood of the soft labels of all texts, its gradient and its
    curvature.  Each task adds up its texts; the sums are added by rows of the
    curvature, of which only the half from the diagonal on is sent."""
    n, w = len(weights), weights.astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slope, bend = np.zeros(n + 1), np.zeros((n, n), np.float32)
        for whole in batches:
            for start in range(0, len(whole), 2000):
                batch = whole.slice(start, 2000)
                x = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.float32).reshape(-1, n)
                y = np.array([posterior[v] for v in batch.column(0).to_pylist()], np.float32)
                margin = x @ w
                p = 1 / (1 + np.exp(-margin))
                slope += *((y - p) @ x), float(np.sum(y * margin - np.logaddexp(0, margin), dtype=float))
                x = x * np.sqrt(p * (1 - p))[:, None]
                bend += x.T @ x
        sums = [slope.astype(np.float32).tobytes(), *(bend[i, i:].tobytes() for i in range(n))]
        yield pa.RecordBatch.from_arrays([pa.array(range(n + 1), pa.int32()), pa.array(sums, pa.binary())],
                                         names=["place", "sums"])

    def add(rows: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(v, np.float32) for v in rows["sums"].to_pylist()], axis=0, dtype=float)
        return pa.table({"place": rows["place"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

    schema = "place int, sums binary"
    sums = {r["place"]: np.frombuffer(r["sums"]) for r in noted.select("votes", "features").mapInArrow(run, schema)
            .groupBy("place").applyInArrow(add, schema).collect()}
    bend = np.zeros((n, n))
    for i in range(n):
        bend[i, i:] = bend[i:, i] = sums[i + 1]
    return sums[0][-1], sums[0][:-1], bend


def _fit_to_all(noted: DataFrame, size: int, posterior: dict[bytes, float], weights: np.ndarray,
                decay: float = 1e-4, steps: int = 30) -> np.ndarray:
    """The logistic regression of :func:`fit_linear` on all texts, by Newton's method
    from ``weights``; a step that makes the fit worse is halved."""
    best, held, move = -np.inf, weights, np.zeros(len(weights))
    for _ in range(steps):
        value, slope, bend = _slopes(noted, posterior, held + move)
        value = value / size - decay / 2 * np.sum((held + move) ** 2)
        if value < best - 1e-5:
            move = move / 2
            continue
        best, held = value, held + move
        slope = slope / size - decay * held
        move = np.linalg.solve(bend / size + decay * np.eye(len(held)), slope)
        if slope @ move < 1e-5:
            return held + move
    return held


def fit_quality_model(docs: DataFrame, text_col: str = "text", sample: int = 4000,
                      buckets: int = 1024, id_col: str = "doc_id") -> QualityModel:
    """Labeller accuracies from the votes on all texts with words, and a scorer
    trained on all of them.

    About ``sample`` texts, chosen by a hash of id and text, only give the weights
    from which training starts.  The driver receives one row per vote pattern (at most
    3^8), the features of these texts, and sums over all texts.
    """
    spark = docs.sparkSession
    texts, size = different_texts(docs, text_col, id_col)
    if not size:
        return QualityModel(np.zeros(buckets + EXTRA), buckets, np.zeros(LABELLERS))
    folder = session.run_folder(spark, "text-features")
    _noted(texts, common_words(texts, size), buckets).write.parquet(folder)
    noted = spark.read.parquet(folder)
    voted = noted.groupBy("votes").agg(F.sum("copies").alias("n")).collect()
    good, accuracies = estimate(np.array([list(r["votes"]) for r in voted]), np.array([r["n"] for r in voted], float))
    posterior = {bytes(r["votes"]): p for r, p in zip(voted, good.tolist())}

    place = F.shiftrightunsigned("hash", 11) / float(1 << 53)
    # Few texts get some room to be taken whole.
    rows = noted.where(place < 1.2 * sample / size).select("votes", "features").collect()
    start = np.zeros(buckets + EXTRA)
    if rows:
        start = fit_linear(np.array([np.frombuffer(r["features"], np.float32) for r in rows]),
                           np.array([posterior[bytes(r["votes"])] for r in rows]))
    return QualityModel(_fit_to_all(noted, size, posterior, start), buckets, accuracies)


def quality_score(model: QualityModel, text_col: str = "text") -> Column:
    """The probability that a text is good, as a column."""
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return F.arrow_udf(score, "double")(utf8(text_col))


def scored(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           threshold: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: ``<id_col>, score, kept``.

    Texts without words, missing ones too, score 0.  Other columns are not
    read.
    """
    model = fit_quality_model(docs, text_col, id_col=id_col)
    return docs.select(F.col(id_col), quality_score(model, text_col).alias("score")) \
               .withColumn("kept", F.col("score") >= threshold)


def good_texts(docs: DataFrame, text_col: str = "text", threshold: float = 0.5,
               id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores at least ``threshold``."""
    model = fit_quality_model(docs, text_col, id_col=id_col)
    return docs.where(quality_score(model, text_col) >= threshold)
