"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ("vbak", "vbap", "vbep", "likp", "lips", "vbrk", "vbrp", "ekko", "ekpo", "eket", "ekbe", "tcurr", "t009", "t009b")


def duck_rows(sql: str, sf_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        if Path(f"{sf_dir}/{t}.parquet").exists():
            con.execute(f"create view {t} as select * from read_parquet('{sf_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def canon(value) -> str:
    if value is None:
        return "<null>"
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, float):
        return repr(float(f"{value:.9g}"))
    if isinstance(value, Decimal):
        return str(value.normalize()) if value != 0 else "0"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    return repr(value)


def canon_rows(rows) -> list[tuple[str, ...]]:
    return sorted(tuple(canon(v) for v in row) for row in rows)


def assert_same(spark_df, sql: str, sf_dir: str) -> None:
    names, expected = duck_rows(sql, sf_dir)
    assert spark_df.columns == names, f"columns differ: {spark_df.columns} vs {names}"
    got = canon_rows(spark_df.collect())
    want = canon_rows(expected)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} rows differ, first: {diff[0]}"
