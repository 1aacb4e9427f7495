"""Exact unigram token counts without building the tokens.

A unigram tokenizer splits a text into the vocabulary pieces with the highest total score.  To count them, the
dynamic programme carries only the best score and its number of pieces for each prefix of a word.  An
Aho-Corasick automaton lists every piece that ends at a character.  Among equal scores the piece that starts
first wins, as in the tokenizer.  Spaces become the mark that starts a piece.  No piece goes from a word into a
space, so a word and the spaces before it are independent of the rest, and what was counted before in the task is
looked up.  A vocabulary with pieces that do is applied to whole texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from lathe.sources.tables import read_table

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 500_000
_WORD = re.compile(" ( *[^ ]*)")


@dataclass
class UnigramVocabulary:
    """Pieces with their scores; a character without a piece becomes its UTF-8 bytes or one unknown token."""

    scores: dict[str, float]
    byte_fallback: bool = True

    @classmethod
    def from_file(cls, path: str | None = None) -> UnigramVocabulary:
        """Ordinary pieces of a sentencepiece model, by default ``piece_bpe_32k.model`` in TOKENIZER_DIR."""
        model = sentencepiece.SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        return cls({model.id_to_piece(i): model.get_score(i) for i in ids})


class WordCounts(dict):
    """Pieces per word with the space before it, computed on first use; starts over when it holds too many words.

    Further spaces before the word are part of it.
    """

    def __init__(self, vocabulary: UnigramVocabulary):
        super().__init__()
        self.fallback = vocabulary.byte_fallback
        self.unknown = min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.joined = any(SPACE in piece.lstrip(SPACE) for piece in vocabulary.scores)
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.pieces.add_word(piece, (len(piece), score))
        if vocabulary.scores:
            self.pieces.make_automaton()

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        n = self[word] = self.count(SPACE + word.replace(" ", SPACE))
        return n

    def total(self, text: str) -> int:
        """Number of pieces of a whole text."""
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        if text[0] != " ":
            text = " " + text
        return self.count(text.replace(" ", SPACE)) if self.joined else sum(map(self.__getitem__, _WORD.findall(text)))

    def count(self, text: str) -> int:
        """Number of pieces in the best split of ``text``."""
        size = len(text)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(size)]
        if len(self.pieces):
            for end, piece in self.pieces.iter(text):
                ending[end].append(piece)
        best, count, after_unknown = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        for end in range(size):
            top, start, known = None, end, False
            single = False
            for length, score in ending[end]:
                total = best[end + 1 - length] + score
                single |= length == 1
                if top is None or total > top or total == top and end + 1 - length < start:
                    top, start, known = total, end + 1 - length, True
            if not single and (top is None or best[end] + self.unknown > top):
                top, start, known = best[end] + self.unknown, end, False
            best[end + 1] = top
            if known:
                count[end + 1] = count[start] + 1
            else:
                cost = len(text[end].encode("utf-8", "surrogatepass")) if self.fallback else int(not after_unknown[end])
                count[end + 1], after_unknown[end + 1] = count[end] + cost, True
        return count[size]


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` (long) in place of the text column; null and empty texts have 0."""
    kept = [f for f in docs.schema.fields if f.name not in (text, "n_tokens")]
    names = [f.name for f in kept]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordCounts(vocabulary)
        for batch in batches:
            totals = [words.total(value.as_py() or "") for value in batch.column(text)]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(totals, pa.int64())],
                                             [*names, "n_tokens"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "n_tokens long"])
    return docs.select(*names, text).mapInArrow(count, schema)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigram tokens of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return count_tokens(docs.select("doc_id", "source", "text"), UnigramVocabulary.from_file())
