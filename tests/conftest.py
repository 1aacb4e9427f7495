"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from lathe.session import build_session


def _data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf(data_root) -> str:
    """The smallest scale folder."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """Small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lathe-tests-")
    s = build_session(
        "lathe-tests", master="local[8]", checkpoint_dir=os.path.join(scratch, "checkpoints"),
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


class Approx:
    """A float that equals another within a relative or absolute 1e-9; sorts by a coarse rounding."""

    __slots__ = ("v",)

    def __init__(self, v: float):
        self.v = v

    def __eq__(self, other):
        if not isinstance(other, Approx):
            return NotImplemented
        if math.isnan(self.v) or math.isnan(other.v):
            return math.isnan(self.v) and math.isnan(other.v)
        return math.isclose(self.v, other.v, rel_tol=1e-9, abs_tol=1e-9)

    def __hash__(self):
        return 0

    def __repr__(self):
        return "nan" if math.isnan(self.v) else f"{self.v:.4g}"


def _norm(v):
    if isinstance(v, float):
        return Approx(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def rows_of(df) -> list[tuple]:
    """Rows of a Spark DataFrame as sorted tuples; floats compare within 1e-9."""
    return _sorted(df.collect())


def duck_rows(sql: str, tables_dir: str, tables: list[str]) -> list[tuple]:
    """Rows of a DuckDB query over the named parquet tables of ``tables_dir``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    out = con.execute(sql).fetchall()
    con.close()
    return _sorted(out)
