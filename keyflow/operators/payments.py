"""Payments joined to the click that led to them, reported by what both and the customer say.

A payment names its amount as ``|pay:12.30 EUR``. Each payment counts once, with the nearest
click of its key; payments without a click are left out of the report.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import NULL_TEXT
from keyflow.functions.time import from_millis, utc_day
from keyflow.operators.joins import asof_lookup, interval_pairs, stream_records
from keyflow.session import materialize

AMOUNT = r"\|pay:([0-9]{1,12}\.[0-9]{2}) ([A-Z]{3})"


def _between(text: Column, start: str, end: str) -> Column:
    """The text after the first ``start`` up to the next ``end`` (one character), or 'null'."""
    pattern = f"{start}([^{end}]*){end}"
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1)).otherwise(NULL_TEXT)


def page_and_tier(click: Column, payment: Column, customer: Column) -> dict[str, Column]:
    """The page of the click and the tier of the customer."""
    return {"page": _between(click, "click:", "/"), "tier": _between(customer, "tier=", ";")}


def unreadable(payments: DataFrame) -> DataFrame:
    """Distinct payments of a key whose value names no amount."""
    return stream_records(payments).where(~F.col("value").rlike(AMOUNT))


def paid_clicks(clicks: DataFrame, payments: DataFrame, customers: DataFrame, window_ms: int,
                combine: Callable[[Column, Column, Column], dict[str, Column]] = page_and_tier) -> DataFrame:
    """Number and exact sum of payments per UTC day, the columns that ``combine`` makes of the
    values of click, payment and customer, and currency.

    The click is the nearest within ``window_ms``, ties going to the smallest (ts, partition,
    offset); the customer's value is that of the later time of both.
    """
    readable = stream_records(payments).where(F.col("value").rlike(AMOUNT))
    pairs = interval_pairs(stream_records(clicks), readable, window_ms)
    nearness = F.struct(F.abs(F.col("a_ms") - F.col("b_ms")), "a_ms", "a_partition", "a_offset")
    paid = (pairs.groupBy("key", "b_partition", "b_offset", "b_ms", "b_value")
            .agg(F.min_by(F.struct("a_ms", "a_value"), nearness).alias("click"))
            .select("key", "b_ms", "b_value", F.col("click.a_value").alias("a_value"),
                    from_millis(F.greatest("b_ms", "click.a_ms")).alias("ts")))
    # the lookup reads its rows twice
    known = asof_lookup(materialize(paid), customers.dropDuplicates(["partition", "offset"]))
    parts = combine(F.col("a_value"), F.col("b_value"), F.col("table_value"))
    return (known.select(utc_day(from_millis("b_ms")).alias("day"), *(c.alias(n) for n, c in parts.items()),
                         F.regexp_extract("b_value", AMOUNT, 2).alias("currency"),
                         F.regexp_extract("b_value", AMOUNT, 1).cast("decimal(14,2)").alias("amount"))
            .groupBy("day", *parts, "currency")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount")))
