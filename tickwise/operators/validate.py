"""Decode, normalise and validate ticks.

Every message keeps a row: valid ticks have a null ``reject_reason``; rejected
ones carry the first failing check, in this order: ``bad_json`` (the body is not
a JSON object), ``missing_field`` (ID, SecType or Last missing or empty),
``bad_price`` (Last is not a finite decimal) and ``bad_time`` (the tick time
text cannot be read).  A ``bad_time`` tick still has a price, so it may be
charted, but it never enters an event-time window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.parsing import decimal_price, event_time, is_blank, tick_time_text
from tickwise.functions.text import field, json_fields, last_wins
from tickwise.sources.feed import distinct_messages

BAD_JSON = "bad_json"
MISSING_FIELD = "missing_field"
BAD_PRICE = "bad_price"
BAD_TIME = "bad_time"

# Reasons that still leave a usable price point.
PRICED = (BAD_TIME,)


def decode(messages: DataFrame) -> DataFrame:
    """Add ``fields`` (the body as a name -> text map) and ``corrupt``."""
    decoded = messages.withColumn("_fields", json_fields(F.col("value")))
    fields = last_wins(F.col("_fields"))
    return decoded.withColumn("fields", fields).drop("_fields").withColumn("corrupt", F.col("fields").isNull())


def normalize(messages: DataFrame) -> DataFrame:
    """Decode bodies and pick the tick fields as text, untrimmed.

    Adds fields, corrupt, symbol (ID), sec_type (SecType), last (Last), date,
    trading_time, trading_date and ts_text.  Corrupt bodies keep nulls.
    """
    d = decode(messages)
    fm = F.col("fields")
    d = d.select(
        "*",
        field(fm, "ID").alias("symbol"),
        field(fm, "SecType").alias("sec_type"),
        field(fm, "Last").alias("last"),
        field(fm, "Date").alias("date"),
        field(fm, "Trading time").alias("trading_time"),
        field(fm, "Trading date").alias("trading_date"),
    )
    ts_text = F.when(
        ~F.col("corrupt"), tick_time_text(F.col("trading_date"), F.col("date"), F.col("trading_time"))
    )
    return d.withColumn("ts_text", ts_text)


def check(rows: DataFrame) -> DataFrame:
    """Add price, event_time and reject_reason to normalised rows.

    Needs the columns corrupt, symbol, sec_type, last and ts_text.
    """
    price = decimal_price(F.col("last"))
    ts = event_time(F.col("ts_text"))
    reason = (
        F.when(F.col("corrupt"), F.lit(BAD_JSON))
        .when(is_blank(F.col("symbol")) | is_blank(F.col("sec_type")) | is_blank(F.col("last")), F.lit(MISSING_FIELD))
        .when(price.isNull(), F.lit(BAD_PRICE))
        .when(ts.isNull(), F.lit(BAD_TIME))
    )
    # The checks come out of a one-row generator so that filters on their
    # results are not pushed below it, which would repeat the JSON decode
    # once for every use of every field.
    checked = F.struct(price.alias("price"), ts.alias("event_time"), reason.alias("reject_reason"))
    return rows.select("*", F.inline(F.array(checked)))


VALIDATE_COLUMNS = ["partition", "offset", "symbol", "sec_type", "ts_text", "event_time", "price", "reject_reason"]
CHECKED_COLUMNS = ["timestamp", *VALIDATE_COLUMNS]


def validated(messages: DataFrame, distinct: bool = True) -> DataFrame:
    """Every message, normalised and checked: the publish timestamp and the
    tick validation columns.

    With ``distinct`` redelivered copies are dropped.  That happens after the
    decode, on the narrow checked columns, so the shuffle never carries the
    raw bodies.  Queries that only take a first or last price by arrival may
    skip it altogether, since copies are identical.
    """
    checked = check(normalize(messages)).select(*CHECKED_COLUMNS)
    return distinct_messages(checked) if distinct else checked


def valid_ticks(checked: DataFrame) -> DataFrame:
    """Ticks that may enter event-time windows."""
    return checked.filter(F.col("reject_reason").isNull())


def priced_ticks(checked: DataFrame) -> DataFrame:
    """Ticks with a usable price, readable time or not: the price series."""
    return checked.filter(F.col("reject_reason").isNull() | F.col("reject_reason").isin(*PRICED))


def quarantine_report(checked: DataFrame) -> DataFrame:
    """Rejected messages and distinct symbols per reject reason."""
    return (
        checked.filter(F.col("reject_reason").isNotNull())
        .groupBy("reject_reason")
        .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("symbol").alias("symbols"))
    )
