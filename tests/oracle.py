"""Run a job on Spark and its DuckDB statement, and compare the rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

RAW_TABLES = ("subscription_extract", "drop_files", "load_runs")

# Jobs whose row order is part of the result.
ORDERED = {"viewing_by_birth_year", "viewing_by_birth_band", "preview_landing"}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return str(v)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    return list(rel.columns), [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(_norm(v) for v in r) for r in df.collect()]


def compare(name: str, spark_df, folder: str, sql: str) -> str | None:
    """None when equal, else a short description of the difference."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    if s_cols != d_cols:
        return f"columns differ: {s_cols} vs {d_cols}"
    if name in ORDERED:
        if s_rows != d_rows:
            diff = next(i for i, (a, b) in enumerate(zip(s_rows + [None] * len(d_rows),
                                                         d_rows + [None] * len(s_rows))) if a != b)
            return f"ordered rows differ at {diff}: {len(s_rows)} vs {len(d_rows)} rows"
        return None
    a, b = Counter(s_rows), Counter(d_rows)
    if a != b:
        only_s = list((a - b).elements())[:3]
        only_d = list((b - a).elements())[:3]
        return f"{len(s_rows)} vs {len(d_rows)} rows; spark only {only_s}; duckdb only {only_d}"
    return None
