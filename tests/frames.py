"""Helpers to compare a Spark result with the same result computed in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    """Run ``sql`` over every Parquet table of ``data_dir``, each registered as a view."""
    con = duckdb.connect()
    for p in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _same(a, b, rtol: float) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= rtol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def _rows(pdf: pd.DataFrame, key: list[str]) -> dict:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    out = {}
    for rec in pdf.to_dict("records"):
        k = tuple(pd.Timestamp(rec[c]) if isinstance(rec[c], (pd.Timestamp,)) else rec[c] for c in key)
        assert k not in out, f"key {k} occurs twice"
        out[k] = rec
    return out


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str], rtol: float = 1e-9) -> None:
    """Equal column names, equal key sets and equal values (floats within ``rtol``)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = _rows(got, key), _rows(expected, key)
    missing, extra = set(e) - set(g), set(g) - set(e)
    assert not missing and not extra, f"missing {sorted(missing)[:5]}, extra {sorted(extra)[:5]}"
    for k, rec in e.items():
        for c, v in rec.items():
            assert _same(g[k][c], v, rtol), f"{k} {c}: got {g[k][c]!r}, expected {v!r}"
