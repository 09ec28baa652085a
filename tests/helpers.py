"""Shared helpers for the tests: DuckDB views over the test tables and row comparison."""

from __future__ import annotations

import os

import duckdb

TABLES = (
    "text_lines", "weather_lines", "pair_lines", "cdr_lines", "kv_records", "hot_key_records",
    "sort_input", "history_lines", "small_files", "access_log",
)


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalise(rows) -> list:
    out = []
    for r in rows:
        vals = []
        for x in r:
            if isinstance(x, float):
                x = round(x, 9)
            elif isinstance(x, (bytes, bytearray, memoryview)):
                x = bytes(x)
            vals.append(x)
        out.append(tuple(vals))
    return sorted(out, key=repr)


def same_rows(df, con, sql: str) -> tuple[bool, list, list]:
    a = normalise(tuple(r) for r in df.collect())
    b = normalise(con.sql(sql).fetchall())
    return a == b, a, b
