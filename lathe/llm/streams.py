"""Work on groups of any length whose rows pass through a task in order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted ``batches`` dealt anew so that no group of equal ``keys`` is divided, with the edges of the groups."""
    held: list[pa.RecordBatch] = []

    def edges(table: pa.Table) -> np.ndarray:
        change = np.zeros(len(table) - 1, bool)
        for key in keys:
            column = table.column(key).to_numpy()
            change |= column[1:] != column[:-1]
        return np.concatenate([[0], np.flatnonzero(change) + 1, [len(table)]])

    for batch in batches:
        if not batch.num_rows:
            continue
        if held and all(batch.column(k)[-1] == held[0].column(k)[0] for k in keys):
            held.append(batch)
            continue
        table = pa.Table.from_batches([*held, batch])
        at = edges(table)
        if len(at) > 2:
            yield table.slice(0, at[-2]), at[:-1]
        held = table.slice(at[-2]).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, edges(table)


def joined_in_order(rows: DataFrame, keys: list[str], order: list[str], part: str, separator: str,
                    letters: list[str] | None = None) -> DataFrame:
    """Per group of ``keys`` (long): ``sha256`` of all ``part`` joined by ``separator``, and each of ``letters`` joined.

    A null part is left out.  Rows stream through their task, which holds the joined letters only.
    """
    letters = letters or []
    kinds = [*(pa.field(k, pa.int64()) for k in keys), pa.field("sha256", pa.string()), *(pa.field(c, pa.string()) for c in letters)]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, between, said = None, hashlib.sha256(), b"", [[] for _ in letters]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[] for _ in kinds]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kinds, strict=True)], schema=pa.schema(kinds))

        for batch in batches:
            done = []
            ids = zip(*(batch.column(k).to_pylist() for k in keys), strict=True)
            texts = zip(*(batch.column(c).to_pylist() for c in letters), strict=True) if letters else iter(lambda: (), None)
            for key, text, letter in zip(ids, batch.column(part), texts):
                if key != now:
                    if now is not None:
                        done.append((*now, digest.hexdigest(), *map("".join, said)))
                    now, digest, between, said = key, hashlib.sha256(), b"", [[] for _ in letters]
                if text.is_valid:
                    digest.update(between)
                    digest.update(text.as_buffer())
                    between = separator.encode()
                for have, more in zip(said, letter, strict=True):
                    have.append(more)
            yield batch_of(done)
        if now is not None:
            yield batch_of([(*now, digest.hexdigest(), *map("".join, said))])

    schema = ", ".join([*(f"{k} long" for k in keys), "sha256 string", *(f"{c} string" for c in letters)])
    return (rows.select(*keys, *order, part, *letters).repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(join, schema))
