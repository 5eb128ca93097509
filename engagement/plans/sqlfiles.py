"""Loading the reference SQL kept beside the jobs.

The SQL states, in plain DuckDB/ANSI SQL over the raw exports registered as views, what a
job returns; the tests compare each job with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def load_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
