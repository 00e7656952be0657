"""Helpers that run a query's DuckDB SQL over the same Parquet tables and compare results."""

import datetime
import math
import os

import duckdb

CRASH_TABLES = ["us_crashes", "us_crash_delivery", "chicago_crashes", "nyc_crashes"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, source_dir: str):
    con = duckdb.connect()
    for t in CRASH_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalized(rows):
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def compare(spark_df, sql: str, source_dir: str):
    """Return a list of differences (empty when the multisets of rows and the columns agree)."""
    cols, expected = duckdb_rows(sql, source_dir)
    got_cols = spark_df.columns
    actual = [tuple(r) for r in spark_df.collect()]
    problems = []
    if [c.lower() for c in got_cols] != [c.lower() for c in cols]:
        problems.append(f"columns {got_cols} != {cols}")
    a, e = normalized(actual), normalized(expected)
    if a != e:
        missing = [r for r in e if r not in a][:5]
        extra = [r for r in a if r not in e][:5]
        problems.append(f"rows differ: {len(a)} vs {len(e)}; missing {missing}; extra {extra}")
    if not expected:
        problems.append("empty result")
    return problems
