"""Language identification by Bayesian evidence fusion.

Four kinds of evidence are combined per text: the likelihood of its character
trigrams, the language that its markup declares, the language that its address
suggests, and what its host mostly publishes.  How far declarations and
addresses can be trusted, and the hosts' priors, are counted over the corpus by
grouped aggregation; a host with few texts borrows from its domain, and a
domain from the whole corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater import session
from tidewater.llm.text import sampled_texts, utf8

#: Country suffixes that suggest a language.
SUFFIXES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "uk": "en",
            "us": "en", "au": "en", "ie": "en"}

_HIDDEN = re.compile(rb"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&[a-z#0-9]{1,8};", re.S | re.I)
_DECLARED = re.compile(rb"<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]{2,3})\b", re.I)
_BUCKETS = 1 << 14
#: Trigrams overlap and repeat, so a text counts as at most this many of them.
_EVIDENCE = 40.0


@dataclass
class TextModel:
    languages: list[str]
    weights: np.ndarray  # buckets x languages, log probabilities

    def log_likelihoods(self, raw: bytes) -> np.ndarray:
        """Log-likelihood of a text per language, tempered; zeros for a text
        without letters."""
        grams = trigrams(raw)
        if not len(grams):
            return np.zeros(len(self.languages), np.float32)
        counts = np.bincount(grams, minlength=_BUCKETS).astype(np.float32)
        return counts @ self.weights * min(1.0, _EVIDENCE / len(grams))


_LETTERS = bytes(c | 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def trigrams(raw: bytes) -> np.ndarray:
    """Hashed runs of three bytes of the lower-cased words of a text."""
    line = b" ".join(raw.translate(_LETTERS).split())
    if not line:
        return np.empty(0, np.int64)
    c = np.frombuffer(b" " + line + b" ", np.uint8).astype(np.uint32)
    run = (c[:-2] << np.uint32(16)) | (c[1:-1] << np.uint32(8)) | c[2:]
    return ((run * np.uint32(0x9E3779B1)) >> np.uint32(18)).astype(np.int64)


def visible_text(html: bytes) -> bytes:
    """The text of a page without scripts, styles, comments, tags and entities."""
    return _HIDDEN.sub(b" ", html)


def declared_language(html: bytes) -> str | None:
    """The primary language tag of the ``html`` element."""
    found = _DECLARED.search(html)
    return found[1].decode().lower() if found else None


def fit_text_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   sample: int = 2000, id_col: str = "doc_id") -> TextModel:
    """Trigram frequencies per language from about ``sample`` labelled texts of
    each, or all of a rarer one, chosen by a hash of id and text; each task adds
    up its own."""
    chosen = sampled_texts(labelled.where(F.col(lang_col).isNotNull()), sample, id_col, text_col, F.lower(lang_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = np.bincount(trigrams(raw.as_py()), minlength=_BUCKETS)
                if counts.any():  # each text weighs the same, whatever its length
                    totals[lang] = totals.get(lang, 0) + counts / counts.sum()
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.string()),
             pa.array([t.astype(np.float32).tobytes() for t in totals.values()], pa.binary())],
            names=["lang", "counts"])

    totals: dict[str, np.ndarray] = {}
    for row in chosen.select("part", "raw").coalesce(8) \
                     .mapInArrow(run, "lang string, counts binary").toLocalIterator():
        totals[row["lang"]] = totals.get(row["lang"], 0) + np.frombuffer(row["counts"], np.float32)
    languages = sorted(totals) or ["und"]
    weights = np.array([totals.get(lang, np.zeros(_BUCKETS)) for lang in languages])
    # Smoothed as shares, so that unseen trigrams speak for no language.
    weights = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1e-9) + 1e-6
    return TextModel(languages, np.log(weights / weights.sum(axis=1, keepdims=True)).T.astype(np.float32))


def address_language(url: Column) -> Column:
    """The language that an address suggests: a two-letter first folder or
    first host label, or else a country suffix; NULL without any."""
    host = F.regexp_extract(F.lower(url), r"^[a-z]+://([^/:?#]+)", 1)
    folder = F.regexp_extract(F.lower(url), r"^[a-z]+://[^/]+/([a-z]{2})(?:[/?#]|$)", 1)
    label = F.regexp_extract(host, r"^([a-z]{2})\.", 1)
    suffix = F.create_map(*[F.lit(x) for pair in SUFFIXES.items() for x in pair])[
        F.regexp_extract(host, r"\.([a-z]+)$", 1)]
    return F.coalesce(F.nullif(folder, F.lit("")), F.nullif(label, F.lit("")), suffix)


def host_of(url: Column) -> Column:
    return F.nullif(F.regexp_extract(F.lower(url), r"^[a-z]+://([^/:?#]+)", 1), F.lit(""))


def domain_of(host: Column) -> Column:
    """The last two labels of a host."""
    return F.coalesce(F.nullif(F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1), F.lit("")), host)


def identify(items: DataFrame, model: TextModel, keys: list[str], strength: float = 5.0,
             trust: float = 2.0) -> DataFrame:
    """``<keys>, lang, probability`` per row of ``items``, which holds ``keys``,
    ``raw`` (bytes), ``markup`` (whether they are a page), ``host`` and ``hint``.

    ``strength`` is the number of texts that a domain's prior counts for at a
    host, and the corpus's at a domain; ``trust`` smooths how often
    declarations and hints agree with the text.  A row without any evidence
    gets the corpus's most frequent language; missing hosts share one.
    """
    spark, languages = items.sparkSession, model.languages
    folder = session.run_folder(spark, "languages")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    kind = pa.struct([("likelihoods", pa.list_(pa.float32())), ("guess", pa.int32()),
                      ("declared", pa.string())])

    def read(raws: pa.Array, markup: pa.Array) -> pa.Array:
        rows = []
        for raw, page in zip(raws, markup.to_pylist()):
            text = raw.as_py()
            declared = declared_language(text) if page else None
            values = model.log_likelihoods(visible_text(text) if page else text)
            # A text without letters says nothing about its host or its language.
            rows.append({"likelihoods": values - values.max(), "guess": int(values.argmax()) if values.any() else -1,
                         "declared": declared})
        return pa.array(rows, kind)

    text = F.arrow_udf(read, "likelihoods array<float>, guess int, declared string")("raw", "markup")
    host = F.coalesce("host", F.lit(""))
    known = lambda c: F.array_position(F.array(*map(F.lit, languages)), F.coalesce(c, F.lit(""))) \
        .cast("int")  # 1-based, 0 for none and unknown ones
    facts = written(items.select(*keys, host.alias("host"), domain_of(host).alias("domain"), "hint",
                                 text.alias("t"))
                         .select(*keys, "host", "domain", known(F.col("hint")).alias("hint"), "t.guess",
                                 known(F.col("t.declared")).alias("declared"), "t.likelihoods"), "facts")

    size = len(languages)
    counts = [F.count_if(F.col("guess") == i).alias(f"n{i}") for i in range(size)]
    sums = [F.sum(f"n{i}").alias(f"n{i}") for i in range(size)]
    hosts = written(facts.groupBy("host", "domain").agg(*counts), "hosts")
    domains = written(hosts.groupBy("domain").agg(*sums), "domains")
    corpus = np.array([domains.agg(*sums).first()[i] or 0 for i in range(size)], float) + 1
    corpus /= corpus.sum()

    def smoothed(prior: list[Column]) -> list[Column]:
        total = sum((F.col(f"n{i}") for i in range(size)), F.lit(0)) + strength
        return [(F.col(f"n{i}") + strength * p) / total for i, p in enumerate(prior)]

    domains = domains.select("domain", *(c.alias(f"d{i}") for i, c in
                                         enumerate(smoothed([F.lit(float(p)) for p in corpus]))))
    priors = written(hosts.join(domains, "domain").select(
        "host", F.array(*smoothed([F.col(f"d{i}") for i in range(size)])).alias("prior")), "priors")

    def reliability(column: str) -> Column:
        """Log-probability of each value of a clue given the language, as nested arrays."""
        table = np.full((size + 1, size), trust / (size + 1))
        for row in facts.where("guess >= 0").groupBy(column, "guess").count().collect():
            table[row[column], row["guess"]] += row["count"]
        logs = np.log(table / table.sum(axis=0))
        logs[0] = 0  # no clue is no evidence
        return F.array(*(F.array(*(F.lit(float(x)) for x in line)) for line in logs))[F.col(column)]

    evidence = F.zip_with(F.zip_with("likelihoods", F.transform("prior", lambda p: F.log(p)), lambda a, b: a + b),
                          F.zip_with(reliability("declared"), reliability("hint"), lambda a, b: a + b),
                          lambda a, b: a + b)
    scored = facts.join(priors, "host").select(*keys, evidence.alias("e")) \
                  .withColumn("top", F.array_max("e"))
    return scored.select(
        *keys, F.array(*map(F.lit, languages))[F.array_position("e", F.col("top")).cast("int") - 1]
        .alias("lang"),
        (1 / F.aggregate("e", F.lit(0.0), lambda total, x: total + F.exp(x - F.col("top"))))
        .alias("probability"))


def languages_of_corpus(docs: DataFrame, pages: DataFrame, sample: int = 2000) -> DataFrame:
    """``doc_id, page_id, lang, probability`` for every document and every page.

    Documents (``doc_id, text, lang, source``) have no markup or address; their
    source takes the place of the host.  Their stated ``lang`` only labels the
    sample, of bounded size per language, that the text model is fitted on.  Pages are ``page_id, url,
    html``.  Missing texts and pages count as empty.
    """
    model = fit_text_model(docs, sample=sample)
    none = F.lit(None)
    items = docs.select(F.col("doc_id"), none.cast(pages.schema["page_id"].dataType).alias("page_id"),
                        utf8("text").alias("raw"), F.lit(False).alias("markup"),
                        F.col("source").alias("host"), none.cast("string").alias("hint")) \
        .unionByName(pages.select(none.cast(docs.schema["doc_id"].dataType).alias("doc_id"), "page_id",
                                  utf8("html").alias("raw"), F.lit(True).alias("markup"),
                                  host_of(F.col("url")).alias("host"),
                                  address_language(F.col("url")).alias("hint")))
    return identify(items, model, ["doc_id", "page_id"])
