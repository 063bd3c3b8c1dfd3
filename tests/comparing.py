"""Comparing results with DuckDB and with expected rows."""

import os
from pathlib import Path


def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for f in Path(data_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_rows(left: list[tuple], right: list[tuple]) -> bool:
    """Multiset equality of rows, nulls allowed."""
    return sorted(left, key=_key) == sorted(right, key=_key)


def same_frames(left, right) -> bool:
    """Multiset equality of two DataFrames."""
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()
