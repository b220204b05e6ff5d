"""Row comparison that ignores order and float noise below six decimals."""

from __future__ import annotations

import math
from datetime import date, datetime

import pandas as pd

RAW_TABLES = ("shoppers", "products", "shop_orders", "order_lines", "reviews", "user_events")


def _value(v):
    if hasattr(v, "item") and getattr(v, "ndim", 0) == 0:
        v = v.item()
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, 6)
    if isinstance(v, (datetime, pd.Timestamp)):
        t = pd.Timestamp(v)
        t = t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t
        return t.date().isoformat() if t == t.normalize() else t.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    return v


def normalised(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_value(v) for v in rec) for rec in df.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def duckdb_views(con, folder: str) -> None:
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
