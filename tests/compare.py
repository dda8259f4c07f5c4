"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import duckdb
import pandas as pd

TABLES = ("feed_messages", "tick_lines", "advice_messages", "stock_notes", "chart_points", "watchlist")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def to_millis(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            col = out[c]
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            ms = col.astype("datetime64[ms]").astype("int64")
            out[c] = ms.where(col.notna(), None).astype("Int64")
    return out


def assert_same(spark_df, con, sql: str, keys: list[str]) -> int:
    s = to_millis(spark_df.toPandas())
    o = to_millis(con.execute(sql).df())
    o = o.rename(columns={c: c[:-3] for c in o.columns if c.endswith("_ms")})
    o = o[list(s.columns)]
    s = s.sort_values(keys).reset_index(drop=True)
    o = o.sort_values(keys).reset_index(drop=True)
    assert len(s) == len(o), f"{len(s)} rows against {len(o)}"
    for c in s.columns:
        a = s[c].astype(object).where(s[c].notna(), None).tolist()
        b = o[c].astype(object).where(o[c].notna(), None).tolist()
        bad = [(i, x, y) for i, (x, y) in enumerate(zip(a, b)) if x != y]
        assert not bad, f"column {c}: {len(bad)} differences, first {bad[:3]}"
    return len(s)
