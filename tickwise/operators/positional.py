"""Positional tick parsing of raw file lines, as the file-based report reads them.

Fields are taken by position after a plain comma split that ignores quotes, so
a quoted comma shifts the later fields.  Positions are parameters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.parsing import decimal_price, strip_space


@dataclass(frozen=True)
class Positions:
    """Field positions, counted from 0, of the wide export layout."""

    id: int = 0
    sec_type: int = 1
    date: int = 2
    time: int = 3
    price: int = 22
    trading_time: int = 23
    trading_date: int = 27
    min_fields: int = 28


def positional_ticks(lines: DataFrame, pos: Positions = Positions()) -> DataFrame:
    """Well-formed ticks of the lines: file_path, line_no, symbol, exchange,
    sec_type, ts_text, price, trading_time, trading_date, arrival_time."""
    kept = lines.filter(~F.col("line").startswith("#") & ~F.col("line").rlike(r"^\s*$"))
    parts = F.split(F.col("line"), ",", -1)

    def at(i: int):
        return strip_space(F.get(F.col("_f"), i))

    split = kept.select("file_path", "line_no", "received_at", parts.alias("_f")).filter(
        F.size("_f") >= pos.min_fields
    )
    id_parts = F.split(at(pos.id), r"\.", -1)
    t = split.select(
        "file_path",
        "line_no",
        id_parts.alias("_id"),
        at(pos.sec_type).alias("sec_type"),
        F.concat(at(pos.date), F.lit(" "), at(pos.time)).alias("ts_text"),
        decimal_price(at(pos.price)).alias("price"),
        at(pos.trading_time).alias("trading_time"),
        at(pos.trading_date).alias("trading_date"),
        F.col("received_at").alias("arrival_time"),
    )
    t = t.filter((F.size("_id") == 2) & F.col("price").isNotNull())
    return t.select(
        "file_path",
        "line_no",
        F.get(F.col("_id"), 0).alias("symbol"),
        F.get(F.col("_id"), 1).alias("exchange"),
        "sec_type",
        "ts_text",
        "price",
        "trading_time",
        "trading_date",
        "arrival_time",
    )
