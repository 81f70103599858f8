"""Mixing sources to target weights by iterative proportional fitting.

Token counts per (source, language, topic) are raked until the totals of all
three dimensions meet their targets; the factors found are the documents'
sampling probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater import session
from tidewater.llm.text import different_texts, utf8, word_hashes

_TAG = "_mix_tag"
_KEYS = ("_mix_source", "_mix_lang", "_mix_topic")


@dataclass(frozen=True)
class Settings:
    """``shares`` states targets: for ``source``, ``lang`` or ``topic`` the share of
    all tokens that some of its values shall have, such as ``{"source": {"web": 0.6}}``.
    The other values share the rest as if each combination's tokens t counted as
    t^flatten: 1 keeps the corpus as it is, 0 makes all combinations equal.

    No document is drawn twice, so a small source may be too small for its target.
    The sample is as large as it can be with at most ``missing`` of its tokens lacking
    for that reason.
    ``labels`` bounds the languages and topics, whose factors the driver holds;
    sources have no bound."""

    flatten: float = 0.9
    topics: int = 8
    labels: int = 10_000
    rounds: int = 100
    precision: float = 0.01
    missing: float = 0.005
    seed: int = 17
    shares: dict[str, dict] = field(default_factory=dict)


# Topics ----------------------------------------------------------------------

def word_profile(raw: bytes, buckets: int = 512) -> tuple[np.ndarray, int]:
    """Unit vector of the square roots of hashed word counts, and the number of words."""
    words = word_hashes(raw)
    profile = np.sqrt(np.bincount((words >> np.uint64(55)).astype(np.int64), minlength=buckets)
                      .astype(np.float32))
    return profile / max(1e-9, float(np.linalg.norm(profile))), len(words)


def _regrouped(profiles: DataFrame, centres: np.ndarray) -> np.ndarray:
    """The mean direction of all ``profiles`` nearest to each centre; a centre without
    any stays."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centres.shape)
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.float16) \
                  .reshape(-1, centres.shape[1]).astype(np.float32)
            own = np.eye(len(centres))[(x @ centres.T).argmax(axis=1)]
            sums += own.T @ x.astype(float)
        yield pa.RecordBatch.from_arrays([pa.array(range(sums.size), pa.int32()), pa.array(sums.ravel())],
                                         names=["place", "total"])

    # Half-precision values add up exactly in double precision, in any order.
    sums = np.zeros(centres.size)
    for r in profiles.select("p").mapInArrow(run, "place int, total double") \
                     .groupBy("place").agg(F.sum("total").alias("total")).collect():
        sums[r["place"]] = r["total"]
    sums = sums.reshape(centres.shape)
    length = np.linalg.norm(sums, axis=1, keepdims=True)
    return np.where(length > 0, sums / np.maximum(length, 1e-9), centres).astype(np.float32)


def fit_topics(docs: DataFrame, text_col: str = "text", topics: int = 8, sample: int = 4000,
               rounds: int = 20, id_col: str = "doc_id") -> np.ndarray:
    """Centres of ``topics`` groups of word profiles, fitted on all texts with words.
    Rows with equal id and text count as one.

    About ``sample`` texts, chosen by a hash of id and text, only give the centres
    from which fitting starts.
    """
    def profiles(texts: pa.Array) -> pa.Array:
        return pa.array([word_profile(t.as_py())[0].astype(np.float16).tobytes() for t in texts],
                        pa.binary())

    spark = docs.sparkSession
    texts, size = different_texts(docs, text_col, id_col)
    if not size:
        return np.zeros((topics, 512), np.float32)
    folder = session.run_folder(spark, "word-profiles")
    texts.select("hash", F.arrow_udf(profiles, "binary")("raw").alias("p")).write.parquet(folder)
    profiled = spark.read.parquet(folder)
    place = F.shiftrightunsigned("hash", 11) / float(1 << 53)
    # Few texts get some room to be taken whole.
    rows = profiled.where(place < 1.2 * sample / size).collect()
    x = np.array([np.frombuffer(r["p"], np.float16) for r in sorted(rows, key=lambda r: r["hash"])],
                 np.float32)
    centres = x[np.linspace(0, len(x) - 1, topics).astype(int)].copy()
    for _ in range(rounds):
        nearest = (x @ centres.T).argmax(axis=1)
        for k in range(topics):
            own = x[nearest == k].sum(axis=0)
            length = np.linalg.norm(own)
            centres[k] = own / length if length else centres[k]
    for _ in range(rounds):
        before, centres = centres, _regrouped(profiled, centres)
        if np.abs(centres - before).max() < 5e-3:
            break
    return centres


def _tagged(docs: DataFrame, centres: np.ndarray, text_col: str) -> DataFrame:
    """``docs`` with key columns and ``_mix_tag`` (topic and number of words)."""
    kind = pa.struct([("topic", pa.int32()), ("tokens", pa.int64())])

    def tag(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            profile, tokens = word_profile(text.as_py())
            found.append({"topic": int((centres @ profile).argmax()), "tokens": tokens})
        return pa.array(found, kind)

    tagged = docs.withColumn(_TAG, F.arrow_udf(tag, "topic int, tokens long")(utf8(text_col)))
    return tagged.withColumns({_KEYS[0]: F.coalesce("source", F.lit("")),
                               _KEYS[1]: F.coalesce("lang", F.lit("")),
                               _KEYS[2]: F.col(_TAG)["topic"]})


# Raking ----------------------------------------------------------------------

def _targets(totals: dict, stated: dict) -> dict:
    """Share of each value of ``totals``: the stated one, or its part of the rest."""
    rest = 1 - sum(stated.values())
    others = sum(flat for value, flat in totals.items() if value not in stated)
    if missing := stated.keys() - totals.keys():
        raise ValueError(f"no texts to meet the target of {sorted(map(str, missing))}")
    if rest < -1e-9 or (others and rest <= 0) or (not others and abs(rest) > 1e-9):
        raise ValueError(f"stated shares must leave room for the other values: {stated}")
    return {value: stated[value] if value in stated else rest * flat / others for value, flat in totals.items()}


def largest_scale(weights: np.ndarray, tokens: np.ndarray, missing: float) -> float:
    """The largest factor for which the parts of the weights above 1 hold at most
    the share ``missing`` of all weighted tokens."""
    order = np.argsort(-weights)
    weights, tokens = weights[order], tokens[order]
    mass, above = (weights * tokens).sum(), np.cumsum(weights * tokens)
    # With the k greatest weights above 1, the lack is factor * above - tokens.
    room = above - missing * mass
    factors = np.where(room > 0, np.cumsum(tokens) / np.maximum(room, 1e-300), np.inf)
    return float(max(factors.min(), 1 / weights[0]))


def _fitted(sources: DataFrame, factors: dict[str, dict]) -> DataFrame:
    """``source, lang, topic, t, weight``: each source's own factor brings its
    weighted tokens to its target."""
    lang, topic = (F.create_map(*[F.lit(x) for pair in factors[name].items() for x in pair])
                   for name in ("lang", "topic"))
    cells = F.transform("cells", lambda c: F.struct(
        c["lang"].alias("lang"), c["topic"].alias("topic"), c["t"].alias("t"),
        (lang[c["lang"]] * topic[c["topic"]]).alias("f")))
    total = F.aggregate("cells", F.lit(0.0), lambda sum_, c: sum_ + c["t"] * c["f"])
    return (sources.withColumn("cells", cells)
                   .select("source", (F.col("target") / total).alias("own"), F.inline("cells"))
                   .select("source", "lang", "topic", "t", (F.col("own") * F.col("f")).alias("weight")))


def rake(tokens: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """``source, lang, topic, probability`` from token counts with the columns
    ``source, lang, topic, tokens``, none of them NULL.

    Tokens times probability have the target shares in every source, language
    and topic, but for the tokens that the settings allow to be missing.  Targets
    that contradict each other or the corpus raise an error.

    Sources stay distributed: a source's factor follows in its own row from the
    factors of languages and topics, which are few and which the driver adjusts
    each round to the totals that the sources report.  So source totals are
    exact after every round, and only the others decide when to stop.
    """
    spark = tokens.sparkSession
    folder = session.run_folder(spark, "raking")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    cells = written(tokens.groupBy("source", "lang", "topic")
                          .agg(F.sum("tokens").cast("double").alias("t")).where("t > 0")
                          .withColumn("flat", F.pow("t", F.lit(settings.flatten))), "cells")
    targets = {}
    for name in ("lang", "topic"):
        totals = cells.groupBy(name).agg(F.sum("flat").alias("flat")).limit(settings.labels + 1).collect()
        if len(totals) > settings.labels:
            raise ValueError(f"more than {settings.labels} values of {name}")
        targets[name] = {r[name]: r["flat"] for r in totals}
    if not targets["lang"]:
        return cells.select("source", "lang", "topic", F.col("t").alias("probability"))

    targets = {name: _targets(totals, settings.shares.get(name, {})) for name, totals in targets.items()}
    stated = settings.shares.get("source", {})
    own = F.create_map(*[F.lit(x) for pair in stated.items() for x in pair])[F.col("source")] if stated \
        else F.lit(None).cast("double")
    flat = cells.groupBy("source").agg(F.sum("flat").alias("flat"),
                                       F.collect_list(F.struct("lang", "topic", "t")).alias("cells")) \
                .withColumn("stated", own)
    # Checks the stated sources; all others count as one value here.
    totals = {r[0]: r[1] for r in flat.groupBy(F.when(F.col("stated").isNotNull(), F.col("source")))
                                      .agg(F.sum("flat")).collect()}
    others = _targets(totals, stated).get(None, 0.0) / totals.get(None, 1.0)
    sources = written(flat.withColumn("target", F.coalesce("stated", F.col("flat") * others)), "sources")
    factors = {name: dict.fromkeys(t, 1.0) for name, t in targets.items()}
    for _ in range(settings.rounds):
        sums = _fitted(sources, factors).groupBy("lang", "topic") \
            .agg(F.sum(F.col("t") * F.col("weight")).alias("s")).collect()
        change, done = 0.0, {"lang": {}, "topic": {}}
        for name, other in (("lang", "topic"), ("topic", "lang")):
            got = dict.fromkeys(targets[name], 0.0)
            for r in sums:
                got[r[name]] += r["s"] * done[other].get(r[other], 1.0)
            done[name] = {value: target / got[value] for value, target in targets[name].items()}
            for value, step in done[name].items():
                factors[name][value] *= step
                change = max(change, abs(step - 1))
        if change < settings.precision:
            break
    else:
        raise ValueError("the targets of sources, languages and topics contradict each other")
    fitted = written(_fitted(sources, factors), "fitted")
    # Weights within one per cent of each other stand as one row.
    steps = fitted.groupBy(F.round(F.log("weight") * 100).alias("step")).agg(
        F.max("weight").alias("weight"), F.sum("t").alias("t")).collect()
    scale = largest_scale(np.array([r["weight"] for r in steps]), np.array([r["t"] for r in steps]), settings.missing)
    return fitted.select("source", "lang", "topic", F.least(F.col("weight") * scale, F.lit(1.0)).alias("probability"))


def mixed(docs: DataFrame, text_col: str = "text", settings: Settings = Settings(),
          id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``_mix_tag`` (topic and tokens), ``_mix_probability`` and
    ``_mix_kept``; tokens are words.

    A row is kept if a hash of its id and text, as a number from 0 to 1, is
    below the probability of its source, language and topic, so every run
    keeps the same rows and equal rows share their fate.  A missing source or
    language is a value of its own.  Texts without words have probability 0.
    """
    tagged = _tagged(docs, fit_topics(docs, text_col, settings.topics, id_col=id_col), text_col)
    tokens = tagged.select(*(F.col(k).alias(n) for k, n in zip(_KEYS, ("source", "lang", "topic"))),
                           F.col(_TAG)["tokens"].alias("tokens"))
    found = rake(tokens, settings).select(
        *(F.col(n).alias(f"{k}_of") for k, n in zip(_KEYS, ("source", "lang", "topic"))),
        F.col("probability").alias("_mix_found"))
    same = [F.col(k) == F.col(f"{k}_of") for k in _KEYS]
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(settings.seed), id_col, text_col), 11) / float(1 << 53)
    probability = F.coalesce("_mix_found", F.lit(0.0))
    return (tagged.join(found, same, "left")
                  .withColumn("_mix_probability",
                              F.when(F.col(_TAG)["tokens"] > 0, probability).otherwise(F.lit(0.0)))
                  .withColumn("_mix_kept", chance < F.col("_mix_probability"))
                  .drop(*_KEYS, *(f"{k}_of" for k in _KEYS), "_mix_found"))


def sampling(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             settings: Settings = Settings()) -> DataFrame:
    """One row per row of ``docs``: ``<id_col>, source, lang, topic, tokens,
    probability, kept``."""
    return mixed(docs.select(id_col, text_col, "source", "lang"), text_col, settings, id_col).select(
        id_col, "source", "lang", F.col(_TAG)["topic"].alias("topic"),
        F.col(_TAG)["tokens"].alias("tokens"), F.col("_mix_probability").alias("probability"),
        F.col("_mix_kept").alias("kept"))


def sample_mixture(docs: DataFrame, text_col: str = "text", settings: Settings = Settings(),
                   id_col: str = "doc_id") -> DataFrame:
    """The sampled rows of ``docs``, all columns."""
    return mixed(docs, text_col, settings, id_col).where("_mix_kept").select(*docs.columns)
