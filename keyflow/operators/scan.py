"""Skew-safe ordered scans: lag, lead and running aggregates within keyed sequences.

A plain ``Window.partitionBy(key).orderBy(...)`` sorts every key inside one task, so a key
holding a third of the log would be sorted on one executor. ``ordered_scan`` cuts long
sequences into contiguous chunks of their order and works in two levels:

1. within each (key, chunk): window functions over the rows of that chunk only;
2. per chunk of a cut key a one-row summary (last row, first row, max, count, last
   non-null); a window over the summaries of a key carries the values across chunk borders.

Whole rows are shuffled once, by (key, chunk), so a hot key spreads over as many tasks as it
has chunks. Summaries are aggregated on the map side, and only for keys that were cut.
Copies of a row (identical rows that repeat) can be dropped inside the same shuffle.

By default chunks come from the data (``auto_chunks``): a count of each sequence runs when the scan
is declared. If none is long, one pass over the rows does; otherwise the largest ones are cut, at quantiles of their own order, into pieces of at most about
``target_rows`` rows. The shuffle then has partitions in proportion to the rows, so one task
sorts a few chunks however large the input is. A caller may instead pass any chunk column that
never decreases along the order (for example ``offset_chunks``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

_CH = "_scan_chunk"
_CUT = "_scan_cut"
_PIECES = 32
_TARGET_ROWS = 250_000


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def auto_chunks(df: DataFrame, by: Sequence[str], order_value: Column,
                target_rows: int = _TARGET_ROWS, max_hot: int = 100_000) -> DataFrame:
    """Add ``_scan_chunk`` sized from the data, and ``_scan_cut``: whether the row's sequence
    was cut. The largest sequences (at most ``max_hot`` of them, each over ``target_rows``
    rows) are cut at quantiles of their first order value, so bursts and stray values do not
    leave most rows in one chunk; each piece between two quantiles is cut further by width
    where it still exceeds ``target_rows``. All other sequences stay whole (chunk 0).

    The counts of these sequences are fetched, and their cuts broadcast: both are at most
    ``max_hot`` rows. A sequence left
    whole holds at most ``target_rows`` rows, or is smaller than every one of ``max_hot``
    larger sequences and so holds at most total / ``max_hot`` rows.
    """
    return _sized_chunks(df, by, order_value, target_rows, max_hot)[0]


def _sized_chunks(df: DataFrame, by: Sequence[str], order_value: Column, target_rows: int,
                  max_hot: int) -> tuple[DataFrame, int]:
    """The rows with their chunks, and how many rows there are."""
    by = list(by)
    v = df.withColumn("_scan_v", order_value.cast("double"))
    if not by:  # one global sequence: key it by a constant
        v = v.withColumn("_scan_all", F.lit(0))
        by = ["_scan_all"]
    known = v.select(*by, "_scan_v").dropna(subset=by)
    sizes = v.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).select("_n", *by)
    is_hot = F.col("_n") > F.lit(target_rows)
    for c in by:
        is_hot &= F.col(c).isNotNull()
    # fewer than total / target_rows sequences are that long
    largest = F.sort_array(F.collect_list(F.when(is_hot, F.struct("_n", *by))), asc=False)
    total, counted = sizes.agg(F.coalesce(F.sum("_n"), F.lit(0)), F.slice(largest, 1, max_hot)).first()
    if not counted:
        return df.withColumns({_CH: F.lit(0).cast("long"), _CUT: F.lit(False)}), total
    hot = df.sparkSession.createDataFrame(counted, sizes.schema)
    shares = [k / _PIECES for k in range(_PIECES + 1)]
    cuts = (known.join(F.broadcast(hot), by).groupBy(*by)
            .agg(F.percentile_approx("_scan_v", shares, 1000).alias("_edges"),
                 F.ceil(F.first("_n") / F.lit(_PIECES * target_rows)).alias("_parts")))
    joined = v.join(F.broadcast(cuts), by, "left").withColumn(
        "_piece", F.size(F.filter("_edges", lambda e: e <= F.col("_scan_v"))))
    low, high = F.get("_edges", F.col("_piece") - 1), F.get("_edges", F.col("_piece"))
    part = F.floor((F.col("_scan_v") - low) / (high - low) * F.col("_parts"))
    part = F.coalesce(F.least(part, F.col("_parts") - 1), F.lit(0))
    chunk = F.when(F.col("_parts").isNull(), F.lit(0)).otherwise(F.col("_piece") * F.col("_parts") + part)
    return (joined.withColumns({_CH: chunk.cast("long"), _CUT: F.col("_parts").isNotNull()})
            .drop("_scan_v", "_edges", "_parts", "_piece", "_scan_all")), total


def _by_chunk(d: DataFrame, keys: Sequence[str], rows: int, target_rows: int) -> DataFrame:
    """Shuffle rows by (key, chunk). Large inputs get two partitions per ``target_rows`` rows:
    left to itself, adaptive execution merges partitions down to one per core, since sorted
    positions take few bytes in a shuffle but many in a sort."""
    parts = -(-2 * rows // target_rows)
    if parts <= d.sparkSession.sparkContext.defaultParallelism:
        return d.repartition(*_cols(keys))
    return d.repartition(parts, *_cols(keys))


def ordered_scan(df: DataFrame, by: Sequence[str], order: Sequence[str],
                 chunk: Column | None = None, *,
                 lag: tuple[str, Sequence[str]] | None = None,
                 lead: tuple[str, Sequence[str]] | None = None,
                 prefix_max: dict[str, str] | None = None,
                 prefix_count: str | None = None,
                 prefix_sum: dict[str, str] | None = None,
                 inclusive_sum: bool = False,
                 prefix_last: dict[str, str] | None = None,
                 inclusive_last: bool = False,
                 dedupe: Sequence[str] | None = None,
                 target_rows: int = _TARGET_ROWS, max_hot: int = 100_000) -> DataFrame:
    """Add scan columns to ``df``.

    by            columns naming a sequence (may be empty for one global sequence)
    order         columns giving a total order within a sequence
    chunk         column expression, non-decreasing along ``order`` within a sequence;
                  None sizes chunks from the data (``auto_chunks`` on the first order
                  column, which must be numeric or a timestamp)
    lag           (out, cols): struct of ``cols`` of the previous row, null for the first
    lead          (out, cols): struct of ``cols`` of the next row, null for the last
    prefix_max    out -> col: max of ``col`` over the rows before this one
    prefix_count  out: number of rows before this one
    prefix_sum    out -> col: sum of ``col`` over the rows before this one (or up to and
                  including it with ``inclusive_sum``); 0 when there are none
    prefix_last   out -> col: last non-null ``col`` before this row (or up to and
                  including it with ``inclusive_last``)
    dedupe        columns that, with ``by``, identify a row; repeated copies are dropped
    """
    by = list(by)
    order = list(order)
    prefix_max = prefix_max or {}
    prefix_last = prefix_last or {}
    prefix_sum = prefix_sum or {}
    keys = by + [_CH]

    if chunk is None:
        first = F.col(order[0])
        if isinstance(df.schema[order[0]].dataType, (TimestampType, TimestampNTZType)):
            first = F.unix_micros(first)
        d, total = _sized_chunks(df, by, first, target_rows, max_hot)
    else:
        d, total = df.withColumns({_CH: chunk, _CUT: F.lit(True)}), 0
    cut = d.where(_CUT)
    d = _by_chunk(d.drop(_CUT), keys, total, target_rows)
    if dedupe:
        copies = keys + [c for c in dedupe if c not in keys]
        d = d.dropDuplicates(copies)
        if prefix_count or prefix_sum:  # the other summaries are the same with copies
            cut = cut.dropDuplicates(copies)

    ordc = _cols(order)
    ostruct = F.struct(*ordc)
    w = Window.partitionBy(*_cols(keys)).orderBy(*ordc)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)

    local = ["*"]
    summary = [F.count(F.lit(1)).alias("_s_n")]
    if lag:
        s = F.struct(*_cols(lag[1]))
        local.append(F.lag(s).over(w).alias("_l_lag"))
        summary.append(F.max_by(s, ostruct).alias("_s_last"))
    if lead:
        s = F.struct(*_cols(lead[1]))
        local.append(F.lead(s).over(w).alias("_l_lead"))
        summary.append(F.min_by(s, ostruct).alias("_s_first"))
    for i, (out, c) in enumerate(prefix_max.items()):
        local.append(F.max(c).over(before).alias(f"_l_max{i}"))
        summary.append(F.max(c).alias(f"_s_max{i}"))
    if prefix_count:
        local.append((F.row_number().over(w) - 1).cast("long").alias("_l_cnt"))
    for i, (out, c) in enumerate(prefix_sum.items()):
        local.append(F.sum(c).over(upto if inclusive_sum else before).alias(f"_l_sum{i}"))
        summary.append(F.sum(c).alias(f"_s_sum{i}"))
    for i, (out, c) in enumerate(prefix_last.items()):
        local.append(F.last(c, ignorenulls=True).over(upto if inclusive_last else before)
                     .alias(f"_l_last{i}"))
        summary.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), ostruct))
                       .alias(f"_s_last{i}"))

    rows = d.select(*local)
    per_chunk = cut.groupBy(*keys).agg(*summary)

    ws = Window.partitionBy(*_cols(by)).orderBy(_CH) if by else Window.orderBy(_CH)
    ws_before = ws.rowsBetween(Window.unboundedPreceding, -1)
    carry = [*keys]
    if lag:
        carry.append(F.lag("_s_last").over(ws).alias("_p_lag"))
    if lead:
        carry.append(F.lead("_s_first").over(ws).alias("_p_lead"))
    for i in range(len(prefix_max)):
        carry.append(F.max(f"_s_max{i}").over(ws_before).alias(f"_p_max{i}"))
    if prefix_count:
        carry.append(F.coalesce(F.sum("_s_n").over(ws_before), F.lit(0)).cast("long")
                     .alias("_p_cnt"))
    for i in range(len(prefix_sum)):
        carry.append(F.sum(f"_s_sum{i}").over(ws_before).alias(f"_p_sum{i}"))
    for i in range(len(prefix_last)):
        carry.append(F.last(f"_s_last{i}", ignorenulls=True).over(ws_before)
                     .alias(f"_p_last{i}"))
    per_chunk = per_chunk.select(*carry)

    out = rows.join(per_chunk, keys, "left")
    final = [c for c in df.columns]
    if lag:
        final.append(F.coalesce("_l_lag", "_p_lag").alias(lag[0]))
    if lead:
        final.append(F.coalesce("_l_lead", "_p_lead").alias(lead[0]))
    for i, out_name in enumerate(prefix_max):
        final.append(F.greatest(f"_l_max{i}", f"_p_max{i}").alias(out_name))
    if prefix_count:
        final.append((F.col("_l_cnt") + F.coalesce("_p_cnt", F.lit(0))).alias(prefix_count))
    for i, out_name in enumerate(prefix_sum):
        final.append((F.coalesce(f"_l_sum{i}", F.lit(0)) + F.coalesce(f"_p_sum{i}", F.lit(0)))
                     .alias(out_name))
    for i, out_name in enumerate(prefix_last):
        final.append(F.coalesce(f"_l_last{i}", f"_p_last{i}").alias(out_name))
    return out.select(*final)


def offset_chunks(col: str = "offset", width: int = 1 << 16) -> Column:
    """Chunk column for sequences ordered by a log offset."""
    return F.floor(F.col(col) / F.lit(width)).cast("long")


def time_chunks(col: str = "ts", width_ms: int = 60_000) -> Column:
    """Chunk column for sequences ordered by a timestamp (epoch-aligned intervals)."""
    return F.floor(F.unix_millis(F.col(col)) / F.lit(width_ms)).cast("long")


def number_chunks(col: str, width: int) -> Column:
    """Chunk column for sequences ordered by an integer such as a sequence number."""
    return F.floor(F.col(col) / F.lit(width)).cast("long")
