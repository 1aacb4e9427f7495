"""Toxic passages by maximum-scoring segment search.

A word's score is its log-odds between toxic and clean labelled documents.  Counts are smoothed by
Dirichlet priors in two steps: a word's prior is its stem (first four bytes), and a stem's prior is the
overall rate of toxic documents, so an unseen ending of a known stem still counts.  Words without evidence
cost a little.  A scan per text then finds every maximal scoring run of words; inside a run, each repeat of a word
counts half as much as the one before, so every passage is judged by its own words.  By extreme-value
theory the best run of a clean text grows with the logarithm of its length, so runs count by what they
score above that; a logistic curve fitted on the labelled sample turns the sum into a probability.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.llm.arrow_text import IS_LETTER, lower_prefix, map_batches, text_chunks, word_spans
from lathe.llm.storage import stored
from lathe.sources.tables import read_table

STEM_BYTES = 4
PRIOR_DOCUMENTS = 8.0
LEAST_SCORE = 1.0
GAP_COST = 0.05


@dataclass
class ToxicityModel:
    """Scores of words and stems (sorted hashes), and the calibration curve."""

    words: np.ndarray
    word_scores: np.ndarray
    stems: np.ndarray
    stem_scores: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0


def _letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of letter runs (A-Z lower-cased) and of their stems, and each text's first word index."""
    starts, ends, first = word_spans(data, offsets, IS_LETTER)
    prefix = lower_prefix(data)
    return prefix.ranges(starts, ends), prefix.ranges(starts, np.minimum(starts + STEM_BYTES, ends)), first


def _look_up(keys: np.ndarray, scores: np.ndarray, wanted: np.ndarray, default: np.ndarray) -> np.ndarray:
    if not len(keys):
        return default
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, scores[at], default)


def scoring_runs(scores: np.ndarray, positions: np.ndarray, gap_cost: float = GAP_COST) -> list[tuple[int, int, float]]:
    """All maximal scoring runs ``(first, last, score)`` of positive scores at word ``positions``.

    Words between the positions cost ``gap_cost`` each.  Linear time: each run joins the nearest earlier run
    that starts from a lower running sum and ends below the new one's end, until there is none.  Each run keeps
    the index of that earlier run, so no search passes a run twice.
    """
    runs: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum after, lower run
    total, last = 0.0, -1
    for at, score in zip(positions.tolist(), scores.tolist(), strict=True):
        total -= gap_cost * (at - last - 1)
        first, before = at, total
        total += score
        last = at
        k = len(runs) - 1
        while True:
            while k >= 0 and runs[k][2] >= before:
                k = runs[k][4]
            if k < 0 or runs[k][3] >= total:
                break
            first, _, before, _, lower = runs[k]
            del runs[k:]
            k = lower
        runs.append((first, at, before, total, k))
    return [(a, b, after - before) for a, b, before, after, _ in runs]


def passage_runs(words: list[int], scores: list[float], positions: list[int], bar: float,
                 gap_cost: float = GAP_COST) -> list[tuple[int, int, float]]:
    """Runs ``(first, last, score)`` above ``bar`` where repeats of a word inside a run halve; without any, the best run.

    Every run that scores above ``bar`` is found or overlaps one that is, and none inside a found run scores more.
    Leaving out the first words of a run saves at most the cost of the gaps between them, so starts that cannot beat
    the best score so far are passed over.
    """
    gaps = [at - k for k, at in enumerate(positions)]  # words without a score before each position

    def reach(start: int, stop: int, step: int, least: float) -> tuple[float, int]:
        """Highest score of a run from ``start`` towards ``stop``, and where it ends."""
        weights: dict[int, float] = {}
        total, best, end, before = 0.0, 0.0, start, gaps[start]
        for k in range(start, stop, step):
            total -= gap_cost * abs(gaps[k] - before)
            if total < (0 if best > bar else -max(best, least)):
                break
            before, word = gaps[k], words[k]
            weight = weights.get(word, 1.0)
            weights[word] = weight / 2
            total += weight * scores[k]
            if total > best:
                best, end = total, k
        return best, end

    found: list[tuple[int, int, float]] = []
    top = (0, 0, 0.0)
    ranges = [(0, len(words))]
    while ranges:
        start, stop = ranges.pop()
        while start < stop:
            score, end = reach(start, stop, 1, top[2])
            if score <= bar:
                if score > top[2]:
                    top = positions[start], positions[end], score
                start = max(start + 1, bisect_right(gaps, gaps[start] + (top[2] - score) / gap_cost))
                continue
            # Each end in turn moves to where the run scores most.
            first = start
            while True:
                score, first = reach(end, first - 1, -1, float("inf"))
                longer, last = reach(first, stop, 1, bar)
                if longer <= score + 1e-9:
                    break
                end = last
            found.append((positions[first], positions[end], score))
            ranges.append((start, first))
            start = end + 1
    return sorted(found) or [top]


def passages(column: pa.Array, model: ToxicityModel) -> list[tuple[float, list[tuple[int, int, float]]]]:
    """Per text: evidence above what its length explains, and its significant runs (first, last word, score).

    A text without a significant run has its best run's shortfall as (negative) evidence.
    """
    out: list[tuple[float, list[tuple[int, int, float]]]] = []
    for _, data, offsets in text_chunks(column):
        words, stems, first = _letters(data, offsets)
        scores = _look_up(model.stems, model.stem_scores, stems, np.zeros(len(stems)))
        scores = _look_up(model.words, model.word_scores, words, scores)
        hits = np.flatnonzero(scores > 0)
        edges = np.searchsorted(hits, first)
        for k in range(len(offsets) - 1):
            expected = float(np.log1p(first[k + 1] - first[k]))
            if edges[k] == edges[k + 1]:
                out.append((-expected, []))
                continue
            own = hits[edges[k]:edges[k + 1]]
            seen = words[own].tolist()
            if len(set(seen)) == len(seen):
                runs = scoring_runs(scores[own], own - first[k])
            else:
                runs = passage_runs(seen, scores[own].tolist(), (own - first[k]).tolist(), expected)
            found = [r for r in runs if r[2] > expected]
            out.append((sum(r[2] - expected for r in found) if found else max(r[2] for r in runs) - expected, found))
    return out


def _document_counts(sample: DataFrame) -> DataFrame:
    """Per word and stem hash: the number of clean and of toxic documents that hold it."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        toxic = np.asarray(batch.column("toxic"))
        parts = []
        for row, data, offsets in text_chunks(batch.column("text")):
            words, stems, first = _letters(data, offsets)
            label = np.repeat(toxic[row:row + len(offsets) - 1], np.diff(first))
            doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
            _, at = np.unique(np.stack([words, doc.astype(np.uint64)]), axis=1, return_index=True)
            parts.append((words[at], stems[at], label[at]))
        words, stems, label = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, np.uint64),) * 3
        return pa.RecordBatch.from_arrays(
            [pa.array(words.view(np.int64)), pa.array(stems.view(np.int64)), pa.array(label.astype(np.int32))],
            ["word", "stem", "toxic"])

    return (map_batches(sample.select("text", "toxic"), count, "word long, stem long, toxic int")
            .groupBy("word", "stem").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> ToxicityModel:
    """Learn from at most ``max_labelled`` labelled documents (``labels``: ``doc_id, toxic``).

    The bound covers the sample that the driver and every task hold; a fixed hash order chooses it.  Repeated
    labels count once, as toxic if any is.  Without toxic or without clean rows every text scores the same.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most max_labelled rows
    counts = stored(_document_counts(sample), "word-counts")
    n_docs, n_toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    none = np.zeros(0, np.uint64), np.zeros(0)
    if not 0 < n_toxic < n_docs:
        return ToxicityModel(*none, *none, 0.0, 5.0 if n_toxic else -5.0)
    rate = n_toxic / n_docs
    base = float(np.log(rate / (1 - rate)))

    def share(prior: Column | float) -> Column:
        return (F.col("toxic") + PRIOR_DOCUMENTS * prior) / (F.col("n") + PRIOR_DOCUMENTS)

    def score(rate: str) -> Column:
        odds = F.log(F.col(rate) / (1 - F.col(rate))) - base
        return F.when(odds < LEAST_SCORE, 0.0).otherwise(odds)  # less is no evidence

    def table(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        found = rows.toArrow()
        keys = found.column(0).to_numpy().view(np.uint64)
        order = np.argsort(keys)
        return keys[order], found.column(1).to_numpy()[order]

    stems = (counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
             .select("stem", share(rate).alias("stem_share")).withColumn("stem_score", score("stem_share")))
    words = counts.join(stems, "stem").withColumn("share", share(F.col("stem_share"))).withColumn("score", score("share"))
    # A word is kept only where it differs from its stem.
    model = ToxicityModel(*table(words.where("score != stem_score").select("word", "score")),
                          *table(stems.where("stem_score > 0").select("stem", "stem_score")))
    seen = _evidence(sample, model, "toxic int").toArrow()
    model.slope, model.intercept = _logistic(_damped(seen.column("evidence").to_numpy()), seen.column("toxic").to_numpy())
    return model


def _damped(evidence: np.ndarray) -> np.ndarray:
    """Evidence on a logarithmic scale, so that a few very toxic or mislabelled texts don't set the curve."""
    return np.sign(evidence) * np.log1p(np.abs(evidence))


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 50, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and intercept of P(y=1) over x, both classes weighing the same."""
    scale = float(np.abs(x).max()) or 1.0
    features = np.stack([x / scale, np.ones_like(x)], axis=1)
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y != 1).sum()))
    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        gradient = features.T @ (weight * (p - y)) + ridge * w * [1e-3, 1e-3]
        curve = (features * (weight * p * (1 - p))[:, None]).T @ features + 1e-6 * np.eye(2)
        w -= np.clip(np.linalg.solve(curve, gradient), -5, 5)
    return float(w[0] / scale), float(w[1])


def _evidence(docs: DataFrame, model: ToxicityModel, extra: str) -> DataFrame:
    name = extra.split()[0]

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = passages(batch.column("text"), model)
        return pa.RecordBatch.from_arrays([batch.column(name), pa.array([x for x, _ in found], pa.float64())],
                                          [name, "evidence"])

    return map_batches(docs.select(name, "text"), score, f"{extra}, evidence double")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_passages`` (first and last word index, score).

    Words are runs of letters, counted from 0.  A null or empty text has no passages and the score of a text
    without evidence.  Existing columns of these two names are replaced.
    """
    docs = docs.drop("toxicity", "toxic_passages")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    kind = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64())]))

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = passages(batch.column("text"), model)
        evidence = np.array([x for x, _ in found], float)
        p = 1 / (1 + np.exp(-np.clip(model.slope * _damped(evidence) + model.intercept, -30, 30)))
        runs = pa.array([[{"first_word": a, "last_word": b, "score": s} for a, b, s in r] for _, r in found], kind)
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(p), runs],
                                          [*batch.schema.names, "toxicity", "toxic_passages"])

    return map_batches(
        docs, score,
        f"{schema}, toxicity double, toxic_passages array<struct<first_word: bigint, last_word: bigint, score: double>>")


def in_holdout(doc_id: str = "doc_id"):
    """True for the fifth of documents whose labels are never learned from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the hold-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    model = fit_toxicity(docs, labels.where(~in_holdout()))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", in_holdout().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_passages")
