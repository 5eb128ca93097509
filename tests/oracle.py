"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet exports."""

from __future__ import annotations

import math
import os
from datetime import date

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "visit_log", "churn_notices", "membership_txns", "score_requests", "gamers", "games",
    "game_ratings", "baskets", "events", "embeddings",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        return round(float(v), 6) + 0.0
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (pd.Timestamp, date)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in sorted(v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    data = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    return cols, sorted(data, key=repr)


def assert_matches(df, folder: str, sql: str) -> int:
    cols, got = spark_rows(df)
    want = rows_of(run_sql(folder, sql), cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark  {g}\n oracle {w}"
    return len(got)
