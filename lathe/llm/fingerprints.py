"""I-Match document fingerprints with randomised lexicons.

Terms that occur in nearly every text or in almost none say little about which text this is, so only terms within a
band of document frequency make up the lexicon.  Random subsets of the lexicon are drawn at every density from all of
its terms down to one in 2, 4, 8 and so on.  A part of a fingerprint is one hash of the sorted distinct terms that a
text has in one subset, so it stays equal only while none of them is added or removed.  Dense subsets change with
every edit and thin ones are mostly empty; a text uses the two densities at which its subsets hold about one term.
Only Spark's own functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lathe.llm.storage import stored

#: Subsets at each density: ``DRAWS`` independent draws of ``CELLS`` subsets without common terms.
DRAWS, CELLS = 4, 8
SUBSETS = DRAWS * CELLS
LEVEL_CHARS, PART_CHARS = 2, 4
#: Part of a subset in which a text has no term: the end of Spark's hash of an empty array.
NO_TERMS = "002a"
#: A lexicon up to this many terms is sent to every task; a larger one is joined by shuffling.
BROADCAST_TERMS = 1_000_000


def term_hashes(text: str | Column) -> Column:
    """Hashes of the text's distinct terms (lower case, split at white space and ASCII punctuation)."""
    terms = F.split(F.lower(text), r"[\s\p{Punct}]+")
    return F.array_distinct(F.transform(F.filter(terms, lambda t: t != ""), lambda t: F.xxhash64(t)))


def lexicon(docs: DataFrame, least_share: float = 0.001, most_share: float = 0.1) -> DataFrame:
    """``term`` (hash) of every term in at least two and ``least_share`` to ``most_share`` of all documents.

    Its size is at most the mean number of distinct terms per document divided by ``least_share``, however many
    documents there are.
    """
    n = docs.count()
    counts = docs.select(F.explode(term_hashes("text")).alias("term")).groupBy("term").count()
    return stored(counts.where(F.col("count").between(max(2, least_share * n), max(2, most_share * n))).select("term"),
                  "lexicon")


def _cell(term: Column, draw: Column, level: Column) -> Column:
    """The subset of a draw that has ``term``, of the 2 ** ``level`` subsets into which the draw deals all terms."""
    return F.xxhash64(term, draw).bitwiseAND(F.element_at(F.array(*(F.lit((1 << k) - 1) for k in range(63))), level + 1))


def fingerprints(texts: DataFrame, key: list[str], terms: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``key``, the numeric columns ``keep`` and ``fingerprint`` of each row's ``text``; ``key`` must be unique.

    A fingerprint is its level (the first density is one term in 2 ** level) and the parts of both densities in hex.
    Equal texts get equal fingerprints.  A text whose subsets hold no lexicon term is fingerprinted by its other terms;
    a text without any, or null, has level 0 and no terms in any part.
    """
    keep = keep or []
    known = terms.select("term", F.lit(True).alias("in_lexicon"))
    if known.count() <= BROADCAST_TERMS:
        known = F.broadcast(known)
    own = texts.select(*key, *keep, term_hashes(F.coalesce("text", F.lit(""))).alias("_terms"))
    level = F.floor(F.log2(F.greatest(F.size("_terms"), F.lit(1)))).cast("int")
    rows = own.select(*key, *keep, level.alias("level"), "_terms").select(*key, *keep, "level", F.posexplode_outer("_terms").alias("_at", "term"))
    # Terms outside of all subsets are dropped here; a text's first term stays, so that every text does.
    used = reduce(Column.__or__, (_cell(F.col("term"), F.lit(draw), F.col("level")) < CELLS for draw in range(DRAWS)))
    chosen = rows.withColumn("used", used & F.col("term").isNotNull()).where("used or coalesce(_at, 0) = 0")
    found = (chosen.join(known, "term", "left").groupBy(*key)
             .agg(*(F.max(c).alias(c) for c in [*keep, "level"]),
                  F.collect_list(F.when(F.col("used") & F.col("in_lexicon"), F.col("term"))).alias("inside"),
                  F.collect_list(F.when(F.col("used"), F.col("term"))).alias("every"))
             .select(*key, *keep, "level", F.sort_array(F.when(F.size("inside") > 0, F.col("inside")).otherwise(F.col("every"))).alias("sorted")))

    # One list of terms with their subsets, at both densities of every draw; each part picks its own.
    dealt = found.withColumn("sorted", F.transform("sorted", lambda t: F.struct(t.alias("term"), *(
        _cell(t, F.lit(draw), F.col("level") + thinner).alias(f"in_{thinner}_{draw}") for thinner in (0, 1) for draw in range(DRAWS)))))

    def part(thinner: int, draw: int, cell: int) -> Column:
        mine = F.transform(F.filter("sorted", lambda t: t[f"in_{thinner}_{draw}"] == cell), lambda t: t.term)
        return F.lpad(F.lower(F.hex(F.xxhash64(mine).bitwiseAND(F.lit(0xFFFF)))), PART_CHARS, "0")

    parts = [part(thinner, draw, cell) for thinner in (0, 1) for draw in range(DRAWS) for cell in range(CELLS)]
    return dealt.select(*key, *keep, F.concat(F.lpad(F.lower(F.hex("level")), LEVEL_CHARS, "0"), *parts).alias("fingerprint"))


def likeness(one: str, other: str) -> Column:
    """Share of equal parts of two fingerprint columns, 0 to 1, among the subsets where either text has terms.

    Parts of the same density are compared; texts whose sizes have no density in common have a likeness of 0.
    """
    dense, thin = 1 + LEVEL_CHARS, 1 + LEVEL_CHARS + SUBSETS * PART_CHARS

    def level(name: str) -> Column:
        return F.conv(F.substring(name, 1, LEVEL_CHARS), 16, 10).cast("int")

    def common(name: str, above: Column) -> Column:
        """The fingerprint's parts at the densities that both have; ``above`` is its level less the other's."""
        text = (F.when(above == 0, F.substring(name, dense, 2 * SUBSETS * PART_CHARS))
                .when(above == 1, F.substring(name, dense, SUBSETS * PART_CHARS))
                .when(above == -1, F.substring(name, thin, SUBSETS * PART_CHARS)).otherwise(""))
        return F.regexp_extract_all(text, F.lit(f".{{{PART_CHARS}}}"), 0)

    pairs = F.zip_with(common(one, level(one) - level(other)), common(other, level(other) - level(one)),
                       lambda a, b: F.when(a != b, "changed").when(a != NO_TERMS, "equal"))
    filled = F.array_compact(pairs)
    equal = F.filter(pairs, lambda p: p == "equal")
    return F.when(F.col(one) == F.col(other), 1.0).otherwise(F.size(equal) / F.greatest(F.size(filled), F.lit(1)))
