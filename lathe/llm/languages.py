"""Language of web pages by Bayesian evidence fusion.

Four kinds of evidence meet in one posterior per page: the likelihood of the main text under a byte-trigram model
of each language, the language that the markup declares, the address suffix, and a prior for the host.  How far a
declaration or suffix can be trusted is not assumed but counted: a first pass scores every page by its text alone,
and grouped sums of those posteriors give the rates.  A host's prior is smoothed towards its domain's, and that
towards the overall mix, so a host with one page says little and one with thousands says much.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.llm.arrow_text import map_batches, text_chunks
from lathe.llm.html_text import ContentWeights, fit_weights, main_text
from lathe.llm.storage import stored
from lathe.sources.tables import read_table

CELLS = 1 << 16
#: Neighbouring trigrams overlap, so each counts as a part of an independent observation.
TRIGRAM_WEIGHT = 0.2
SMOOTHING = 5.0


@dataclass
class TextModel:
    """Log-probability of each trigram cell (row) in each language (column)."""

    languages: list[str]
    log_p: np.ndarray


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cell of every byte trigram inside a text (letters lower-cased), and each text's first trigram index."""
    low = data.astype(np.uint32) + np.uint32(32) * ((data >= 65) & (data <= 90)).astype(np.uint32)
    code = (low[:-2] << 16 | low[1:-1] << 8 | low[2:]) * np.uint32(2654435761) >> np.uint32(16) if len(low) > 2 else low[:0]
    length = np.diff(offsets)
    inside = np.ones(len(code), bool)
    for k in (1, 2):
        edge = offsets[1:-1] - k
        inside[edge[(edge >= 0) & (edge < len(code))]] = False
    return code[inside], np.concatenate([[0], np.cumsum(np.maximum(length - 2, 0))])


def fit_text_model(docs: DataFrame, max_documents: int = 20_000) -> TextModel:
    """Learn from at most ``max_documents`` texts with a ``lang`` (a fixed hash order chooses them).

    Without such texts the model has no languages.
    """
    chosen = (docs.where("lang is not null and text is not null and doc_id is not null").select("doc_id").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    sample = docs.where("lang is not null").select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id")

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        langs = np.array(batch.column("lang").to_pylist(), object)
        totals: dict[str, np.ndarray] = {}
        for row, data, offsets in text_chunks(batch.column("text")):
            cells, first = _trigrams(data, offsets)
            owner = np.repeat(langs[row:row + len(offsets) - 1], np.diff(first))
            for lang in set(owner):
                seen = np.bincount(cells[owner == lang], minlength=CELLS)
                totals[lang] = totals.get(lang, 0) + seen
        rows = [(lang, np.flatnonzero(t)) for lang, t in totals.items()]
        return pa.RecordBatch.from_arrays(
            [pa.array([lang for lang, at in rows for _ in at], pa.string()),
             pa.array(np.concatenate([at for _, at in rows]) if rows else [], pa.int32()),
             pa.array(np.concatenate([totals[lang][at] for lang, at in rows]) if rows else [], pa.int64())],
            ["lang", "cell", "n"])

    counts = (map_batches(sample.select("lang", "text"), count, "lang string, cell int, n long")
              .groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    languages = sorted(counts.lang.unique())
    if not languages:
        return TextModel([], np.zeros((CELLS, 0), np.float32))
    table = np.full((CELLS, len(languages)), 0.1)
    table[counts.cell, [languages.index(x) for x in counts.lang]] += counts.n
    return TextModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def _declared() -> Column:
    """The language that the page's markup declares, without its region; empty if none."""
    return F.coalesce(F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-zA-Z]+)", 1)), F.lit(""))


def _text_evidence(pages: DataFrame, model: TextModel, weights: ContentWeights) -> DataFrame:
    """``page_id, url, declared, likelihood``: the log-likelihood of the main text per language."""

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pa.array([main_text(html.as_py(), weights) for html in batch.column("html")], pa.string())
        out = []
        for _, data, offsets in text_chunks(texts):
            cells, first = _trigrams(data, offsets)
            sums = np.zeros((len(cells) + 1, len(model.languages)))
            np.cumsum(model.log_p[cells], axis=0, dtype=float, out=sums[1:])
            out.append((sums[first[1:]] - sums[first[:-1]]) * TRIGRAM_WEIGHT)
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("page_id", "url", "declared")),
             pa.array(list(np.concatenate(out)) if out else [], pa.list_(pa.float64()))],
            ["page_id", "url", "declared", "likelihood"])

    return map_batches(pages.select("page_id", "url", "html", _declared().alias("declared")), score,
                       "page_id long, url string, declared string, likelihood array<double>")


def _posterior(log_p: Column) -> Column:
    """Probabilities from an array of log-weights."""
    top = F.transform(log_p, lambda x: F.exp(x - F.array_max(log_p)))
    return F.transform(top, lambda x: x / F.aggregate(top, F.lit(0.0), lambda a, b: a + b))


def _smoothed(prior: Column, n: int) -> Column:
    """Rates of each language after ``SMOOTHING`` pages' worth of ``prior``."""
    total = reduce(lambda a, b: a + b, (F.col(f"s{k}") for k in range(n)))
    return F.array(*((F.col(f"s{k}") + SMOOTHING * prior[k]) / (total + SMOOTHING) for k in range(n)))


def identify_languages(pages: DataFrame, model: TextModel, weights: ContentWeights) -> DataFrame:
    """``page_id, url, lang, probability, text_lang, declared`` of every page.

    ``text_lang`` is the text's verdict alone, null for a page without text.  A null page or address adds no
    evidence of its kind; a page with none at all gets the commonest language.  An empty table gives no rows.  If the
    model has no languages, ``lang``, ``probability`` and ``text_lang`` are null.
    """
    n = len(model.languages)
    if not n:
        return pages.select("page_id", "url", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"),
                            F.lit(None).cast("string").alias("text_lang"), _declared().alias("declared"))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]*)", 1))
    scored = stored(
        _text_evidence(pages, model, weights)
        .withColumn("host", host).withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1))
        .withColumn("suffix", F.regexp_extract("host", r"\.([^.]+)$", 1))
        .withColumn("by_text", _posterior(F.col("likelihood"))), "languages")
    mass = [F.sum(F.col("by_text")[k]).alias(f"s{k}") for k in range(n)]
    overall = [x or 0.0 for x in scored.agg(*mass).first()]
    mix = [(x + 1) / (sum(overall) + n) for x in overall]
    base = F.array(*map(F.lit, mix))

    def rates(kind: str) -> DataFrame:
        # P(language | value) / P(language): how much the value speaks for each language.
        sums = scored.groupBy(kind).agg(*mass)
        p = _smoothed(base, n)
        factor = F.array(*(F.log(p[k] / mix[k]) for k in range(n)))
        return sums.select(kind, F.when(F.col(kind) != "", factor).otherwise(F.array(*[F.lit(0.0)] * n)).alias(f"by_{kind}"))

    domains = scored.groupBy("domain").agg(*mass).select("domain", _smoothed(base, n).alias("prior"))
    hosts = (scored.groupBy("domain", "host").agg(*mass).join(domains, "domain")
             .select("host", _smoothed(F.col("prior"), n).alias("by_host")))
    joined = scored.join(rates("declared"), "declared").join(rates("suffix"), "suffix").join(hosts, "host")
    fused = F.array(*(F.col("likelihood")[k] + F.col("by_declared")[k] + F.col("by_suffix")[k] + F.log(F.col("by_host")[k])
                      for k in range(n)))
    names = F.array(*map(F.lit, model.languages))

    def top(p: str) -> Column:
        return F.element_at(names, F.array_position(F.col(p), F.array_max(p)).cast("int"))

    return joined.withColumn("p", _posterior(fused)).select(
        "page_id", "url", top("p").alias("lang"), F.array_max("p").alias("probability"),
        F.when(F.array_min("likelihood") < 0, top("by_text")).alias("text_lang"), "declared")


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every page, with the text model learned from the documents' languages."""
    pages = read_table(spark, tables_dir, "pages")
    return identify_languages(pages, fit_text_model(read_table(spark, tables_dir, "documents")), fit_weights(pages))
