"""Compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

PROJECT_TABLES = ["tracking_store", "tracking_log", "tracking_csv", "topic_messages", "job_listing", "campaign_budget"]


def duck_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bytes | bytearray | memoryview):
        return bytes(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    if hasattr(v, "__int__") and type(v).__name__ in ("Decimal",):
        return float(v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, float) else (2, round(v, 4)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(spark_df, base: str, sql: str, float_tol: float = 1e-9, loose: dict | None = None,
                     exact_sort: list[str] | None = None):
    """Multiset equality of a Spark DataFrame and a DuckDB query, floats within tolerance.

    ``loose`` maps column names to a larger absolute tolerance (for a rounded mean
    that may land on either neighbour of a half-cent). Rows are matched after
    sorting on the columns that compare exactly.
    """
    loose = loose or {}
    cols, drows = duck_rows(base, sql)
    assert list(spark_df.columns) == cols, f"columns differ: {spark_df.columns} vs {cols}"
    srows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    drows = [tuple(_norm(v) for v in r) for r in drows]
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)} vs duckdb {len(drows)}"
    sort_idx = [i for i, c in enumerate(cols) if (exact_sort is None and c not in loose) or (exact_sort and c in exact_sort)]
    def key(r):
        return _sort_key([r[i] for i in sort_idx])
    srows.sort(key=key)
    drows.sort(key=key)
    for s, d in zip(srows, drows):
        for i, c in enumerate(cols):
            tol = loose.get(c, float_tol)
            if c in loose:
                ok = (s[i] is None and d[i] is None) or (s[i] is not None and d[i] is not None and abs(s[i] - d[i]) <= tol)
            else:
                ok = _close(s[i], d[i], tol)
            assert ok, f"column {c} differs: spark {s} vs duckdb {d}"
    return len(srows)
