"""Jobs over free-text operator and log messages: word counts, top words and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lathe.operators import words as W
from lathe.sources.tables import read_table

# DuckDB: one row per word occurrence of the distinct messages.
WORDS_SQL = """
m AS (SELECT DISTINCT topic, "partition", "offset", value FROM text_messages),
w AS (SELECT topic, word FROM (SELECT topic, unnest(string_split(value, ' ')) AS word FROM m WHERE value IS NOT NULL)
      WHERE word <> '')"""

WORD_COUNT_SQL = f"WITH {WORDS_SQL}\nSELECT word, count(*) AS count FROM w GROUP BY word"

TOP_WORDS_SQL = f"""WITH {WORDS_SQL},
c AS (SELECT topic, word, count(*) AS count FROM w GROUP BY topic, word)
SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY count DESC, word ASC) AS INTEGER) AS rank,
       word, count
FROM c QUALIFY rank <= 20
"""

FILTER_NOT_BLANK_SQL = """
SELECT topic, "partition", "offset", ts_ms, value FROM text_messages
WHERE value IS NOT NULL AND regexp_matches(value, '[^\\x00-\\x20]')
"""


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_messages")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word over all text messages, each message once."""
    return W.word_counts(_texts(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k (default 20) most frequent words of each topic."""
    return W.top_words(_texts(spark, tables_dir), k)


def filter_not_blank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text messages holding a character above U+0020."""
    return W.not_blank(_texts(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: estimated distinct words (within a few percent) and exact word occurrences."""
    return W.approx_distinct_words(_texts(spark, tables_dir))


def heavy_hitter_words(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Words making up at least one percent of all words, with estimated counts."""
    return W.heavy_hitters(_texts(spark, tables_dir), share)
