"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

from crosspanel.sources.tables import TABLES, table_path


def duckdb_frame(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*TABLES, "events"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(source_dir, name)}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if type(v) is datetime.date:
        return pd.Timestamp(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if pd.isna(v) if not isinstance(v, (list, tuple, dict)) else False:
        return None
    return v


def normalised_rows(rows, columns, digits: int = 6):
    """Rows as tuples sorted by a key in which floats keep ``digits`` significant digits."""
    out = [tuple(_norm(r[c], 17) for c in columns) for r in rows]

    def key(t):
        return tuple((x is None, str(_norm(x, digits) if isinstance(x, float) else x)) for x in t)

    return sorted(out, key=key)


def _same(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (float, int)):
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9)
    return x == y


def compare(spark_df, duck: pd.DataFrame, rel: float = 1e-7):
    """Return a message describing the first difference, or None when equal."""
    cols = spark_df.columns
    if list(duck.columns) != cols:
        return f"columns differ: {cols} vs {list(duck.columns)}"
    a = normalised_rows([r.asDict() for r in spark_df.collect()], cols)
    b = normalised_rows(duck.to_dict("records"), cols)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_same(p, q, rel) for p, q in zip(x, y)):
            return f"first differing row: spark {x} vs sql {y}"
    return None
