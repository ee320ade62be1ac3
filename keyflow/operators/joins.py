"""Windowed stream joins and table enrichment.

``interval_join`` pairs records of two streams with equal key whose times lie within
``window_ms`` of each other. The equi-join key is (key, time bucket) with buckets
``2 * window + 1`` ms wide; each right record is sent to the one or two buckets its
window touches, so every pair meets exactly once and a hot key is split by time instead
of comparing all of its records with each other.

``asof_enrich`` attaches to each stream row the table record of its key that was current
at the row's time. Stream and table rows are unioned and scanned per key in time order;
the scan splits hot keys by time chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import NULL_TEXT, concat_null_text
from keyflow.functions.time import millis
from keyflow.operators.scan import ordered_scan
from keyflow.operators.tables import latest_records, with_arrival

PAIR_KEY = ["a_partition", "a_offset", "b_partition", "b_offset"]


def stream_records(records: DataFrame) -> DataFrame:
    """Distinct records that can take part in a join: non-null key and value."""
    return (records.where(F.col("key").isNotNull() & F.col("value").isNotNull())
            .dropDuplicates(["partition", "offset"]))


def interval_pairs(a: DataFrame, b: DataFrame, window_ms: int,
                   bucket_ms: int | None = None) -> DataFrame:
    """All pairs (a, b) with a.key = b.key and |a.ts - b.ts| <= window_ms.

    ``a`` and ``b`` carry ``key, partition, offset, ts, value``. Returns key, the two
    positions, both times (as ms) and both values.
    """
    width = bucket_ms or (2 * window_ms + 1)
    if width < 2 * window_ms + 1:
        raise ValueError("bucket_ms must be at least 2 * window_ms + 1")
    left = a.select("key", F.col("partition").alias("a_partition"),
                    F.col("offset").alias("a_offset"), millis("ts").alias("a_ms"),
                    F.col("value").alias("a_value"))
    left = left.withColumn("bucket", F.floor(F.col("a_ms") / width).cast("long"))
    right = b.select("key", F.col("partition").alias("b_partition"),
                     F.col("offset").alias("b_offset"), millis("ts").alias("b_ms"),
                     F.col("value").alias("b_value"))
    lo = F.floor((F.col("b_ms") - window_ms) / width).cast("long")
    hi = F.floor((F.col("b_ms") + window_ms) / width).cast("long")
    right = right.withColumn("bucket", F.explode(F.sequence(lo, hi)))
    cond = ((left["key"] == right["key"]) & (left["bucket"] == right["bucket"])
            & (right["b_ms"] >= left["a_ms"] - window_ms)
            & (right["b_ms"] <= left["a_ms"] + window_ms))
    return left.join(right, cond, "inner").select(
        left["key"], "a_partition", "a_offset", "b_partition", "b_offset", "a_ms", "b_ms",
        "a_value", "b_value")


def interval_join(a: DataFrame, b: DataFrame, window_ms: int,
                  bucket_ms: int | None = None, joiner=F.concat) -> DataFrame:
    """Inner interval join; ts is the later of the two times, and ``joiner`` makes the value
    of a pair from the two values (by default a.value + b.value)."""
    pairs = interval_pairs(stream_records(a), stream_records(b), window_ms, bucket_ms)
    return pairs.select("key", *PAIR_KEY,
                        F.timestamp_millis(F.greatest("a_ms", "b_ms")).alias("ts"),
                        joiner(F.col("a_value"), F.col("b_value")).alias("value"))


def asof_lookup(stream: DataFrame, table: DataFrame) -> DataFrame:
    """For each stream row, the table record of its key current at the row's ``ts``.

    The chosen record is the one with the greatest (ts, offset, partition) among the
    table's records of that key with ts <= the row's ts; a table delete counts as a
    version with a null value. Adds ``table_value`` (null when none or deleted).
    ``stream`` needs ``key`` and ``ts``; ``table`` needs key, ts, offset, partition, value.
    """
    cols = stream.columns
    s = stream.select("key", "ts", F.lit(1).alias("side"),
                      F.lit(None).cast("long").alias("t_offset"),
                      F.lit(None).cast("int").alias("t_partition"),
                      F.struct(*cols).alias("row"),
                      F.lit(None).cast("struct<value:string>").alias("version"))
    t = table.where(F.col("key").isNotNull()).select(
        "key", "ts", F.lit(0).alias("side"), F.col("offset").alias("t_offset"),
        F.col("partition").alias("t_partition"),
        F.lit(None).cast(s.schema["row"].dataType).alias("row"),
        F.struct(F.col("value").cast("string").alias("value")).alias("version"))
    scanned = ordered_scan(s.unionByName(t), by=["key"],
                           order=["ts", "side", "t_offset", "t_partition"],
                           prefix_last={"current": "version"}, inclusive_last=True)
    return scanned.where(F.col("side") == 1).select(
        *[F.col(f"row.{c}").alias(c) for c in cols],
        F.col("current.value").alias("table_value"))


def asof_enrich(stream: DataFrame, table: DataFrame, null_text: str = NULL_TEXT) -> DataFrame:
    """Left-join each distinct stream record to the table value current at its time."""
    s = stream_records(stream).select("key", "partition", "offset", "ts", "value")
    looked = asof_lookup(s, table.dropDuplicates(["partition", "offset"]))
    return looked.select("key", "partition", "offset", "ts", "table_value",
                         concat_null_text("value", "table_value", null_text=null_text)
                         .alias("value"))


def enrich_latest(stream: DataFrame, table: DataFrame, null_text: str = NULL_TEXT) -> DataFrame:
    """Left-join each distinct stream record to the table's latest value for its key.

    The table side has one row per key; AQE broadcasts it when it is small and splits
    skewed stream partitions otherwise.
    """
    latest = latest_records(table).select("key", F.col("value").alias("table_value"))
    s = stream_records(stream).select("key", "partition", "offset", "ts", "value")
    return (s.join(latest, "key", "left")
            .select("key", "partition", "offset", "ts", "table_value",
                    concat_null_text("value", "table_value", null_text=null_text)
                    .alias("value")))


def join_enrich(a: DataFrame, b: DataFrame, table: DataFrame, window_ms: int,
                null_text: str = NULL_TEXT) -> DataFrame:
    """Interval-join A and B, then enrich each pair from the table as of the pair's time."""
    return enrich_pairs(interval_join(a, b, window_ms), table, null_text)


def enrich_pairs(pairs: DataFrame, table: DataFrame, null_text: str = NULL_TEXT,
                 joiner=None) -> DataFrame:
    """Enrich interval-join rows from the table as of each pair's time. ``joiner`` makes the
    value from those of the pair and the table (null for a miss); by default they are
    concatenated, with ``null_text`` for nulls."""
    looked = asof_lookup(pairs, table.dropDuplicates(["partition", "offset"]))
    joined = joiner(F.col("value"), F.col("table_value")) if joiner else \
        concat_null_text("value", "table_value", null_text=null_text)
    return looked.select("key", *PAIR_KEY, "ts", joined.alias("value"))


def processing_time_lookup(stream: DataFrame, table: DataFrame) -> DataFrame:
    """For each stream row, the value the keyed table held when the row was processed.

    The table holds, per key, the record with the highest log position among those
    received so far; a late record is received when it arrives, not at its own time
    (``operators.tables.with_arrival``). Stream rows are processed at their ``clock``.
    Adds ``table_value``.
    """
    cols = stream.columns
    s = stream.select("key", "clock", F.lit(1).alias("side"), F.struct(*cols).alias("row"),
                      F.lit(None).cast("struct<offset:bigint,partition:int,value:string>")
                      .alias("version"))
    t = with_arrival(table).where(F.col("key").isNotNull()).select(
        "key", "clock", F.lit(0).alias("side"),
        F.lit(None).cast(s.schema["row"].dataType).alias("row"),
        F.struct("offset", "partition", F.col("value").cast("string").alias("value"))
        .alias("version"))
    scanned = ordered_scan(s.unionByName(t), by=["key"], order=["clock", "side"],
                           prefix_max={"held": "version"})
    return scanned.where(F.col("side") == 1).select(
        *[F.col(f"row.{c}").alias(c) for c in cols], F.col("held.value").alias("table_value"))


def pairs_as_processed(a: DataFrame, b: DataFrame, window_ms: int) -> DataFrame:
    """Interval-join rows with ``clock``, when the later of both records arrived."""
    a, b = (stream_records(with_arrival(r)).withColumn("value", F.struct("value", "clock")) for r in (a, b))
    pairs = interval_join(a, b, window_ms, joiner=lambda x, y: F.struct(
        F.concat(x["value"], y["value"]).alias("value"), F.greatest(x["clock"], y["clock"]).alias("clock")))
    return pairs.select("key", *PAIR_KEY, "ts", "value.value", "value.clock")


def enrich_pairs_processing_time(pairs: DataFrame, table: DataFrame,
                                 null_text: str = NULL_TEXT) -> DataFrame:
    """Enrich ``pairs_as_processed`` with the table value held when each pair is processed."""
    looked = processing_time_lookup(pairs, table)
    return looked.select("key", *PAIR_KEY, "ts", "table_value",
                         concat_null_text("value", "table_value", null_text=null_text)
                         .alias("value"))


def pair_counts(a: DataFrame, b: DataFrame, window_ms: int) -> DataFrame:
    """Per key: distinct A and B records and the number of interval-join pairs,
    counted without producing the pairs.

    For each A record the matching B records are those with ts in [a - w, a + w]; that
    count is (#B <= a + w) - (#B < a - w). Two probes per A record are scanned together
    with the B records in time order, and a running count of B rows answers both.
    """
    sa = stream_records(a).select("key", millis("ts").alias("ms"))
    sb = stream_records(b).select("key", millis("ts").alias("ms"))
    probes = sa.select("key", F.explode(F.array(
        F.struct((F.col("ms") + window_ms).alias("t"), F.lit(1).alias("side"),
                 F.lit(1).alias("sign")),
        F.struct((F.col("ms") - window_ms).alias("t"), F.lit(-1).alias("side"),
                 F.lit(-1).alias("sign")))).alias("p")).select(
        "key", "p.t", "p.side", "p.sign", F.lit(0).alias("is_b"))
    bs = sb.select("key", F.col("ms").alias("t"), F.lit(0).alias("side"),
                   F.lit(0).alias("sign"), F.lit(1).alias("is_b"))
    scanned = ordered_scan(probes.unionByName(bs), by=["key"], order=["t", "side"],
                           prefix_sum={"b_before": "is_b"})
    pairs = (scanned.where(F.col("is_b") == 0)
             .groupBy("key").agg(F.sum(F.col("sign") * F.col("b_before")).alias("pairs")))
    counts_a = sa.groupBy("key").agg(F.count(F.lit(1)).alias("a_records"))
    counts_b = sb.groupBy("key").agg(F.count(F.lit(1)).alias("b_records"))
    return (pairs.where(F.col("pairs") > 0).join(counts_a, "key").join(counts_b, "key")
            .select("key", "a_records", "b_records", F.col("pairs").cast("long")))


def window_coverage(a: DataFrame, b: DataFrame, windows_ms: list[int]) -> DataFrame:
    """Per join window: its pairs, and the records of A and B with a partner, all exact.

    No pair is produced. Pairs are counted by two probes per window and distinct (key, time)
    of A against a running count of B; whether a record has a partner follows from the distance
    to the nearest record of the other stream, found by one scan forwards and one backwards.
    """
    sa, sb = (stream_records(r).select("key", millis("ts").alias("t")).groupBy("key", "t").agg(F.count("*").alias("n"))
              for r in (a, b))
    none = F.lit(0).cast("long")
    windows = F.explode(F.array(*(F.lit(int(w)).cast("long") for w in windows_ms)))
    probes = (sa.select("key", "t", "n", windows.alias("window_ms")).select("key", "n", "window_ms", F.explode(F.array(
        F.struct((F.col("t") + F.col("window_ms")).alias("t"), F.lit(1).alias("side")),
        F.struct((F.col("t") - F.col("window_ms")).alias("t"), F.lit(-1).alias("side")))).alias("p"))
        .select("key", "p.t", "p.side", "window_ms", (F.col("n") * F.col("p.side")).alias("weight"), none.alias("n")))
    counted = sb.select("key", "t", F.lit(0).alias("side"), F.lit(None).cast("long").alias("window_ms"), none.alias("weight"), "n")
    pairs = (ordered_scan(probes.unionByName(counted), by=["key"], order=["t", "side"], prefix_sum={"before": "n"})
             .where("side != 0").groupBy("window_ms").agg(F.sum(F.col("weight") * F.col("before")).alias("pairs")))

    both = (sa.withColumn("of", F.lit("a")).unionByName(sb.withColumn("of", F.lit("b")))
            .groupBy("key", "t").pivot("of", ["a", "b"]).agg(F.sum("n")))
    times = {"last_a": "t_a", "last_b": "t_b"}
    both = both.withColumns({f"t_{s}": F.when(F.col(s).isNotNull(), F.col("t")) for s in "ab"})
    both = ordered_scan(both, by=["key"], order=["t"], prefix_last=times, inclusive_last=True)
    both = ordered_scan(both.withColumn("back", -F.col("t")), by=["key"], order=["back"],
                        prefix_last={"next_a": "t_a", "next_b": "t_b"}, inclusive_last=True)

    def near(other: str):
        return F.least(F.col("t") - F.col(f"last_{other}"), F.col(f"next_{other}") - F.col("t"))

    found = both.select("a", "b", near("b").alias("to_b"), near("a").alias("to_a"))
    sums = [F.coalesce(F.sum(n), none).alias(f"{n}_records") for n in "ab"]
    for i, w in enumerate(windows_ms):
        sums += [F.coalesce(F.sum(F.when(F.col(f"to_{o}") <= w, F.col(n))), none).alias(f"{n}_{i}") for n, o in ("ab", "ba")]
    rows = F.array(*(F.struct(F.lit(int(w)).cast("long").alias("window_ms"), F.col(f"a_{i}").alias("a_matched"),
                              F.col(f"b_{i}").alias("b_matched")) for i, w in enumerate(windows_ms)))
    return (found.agg(*sums).select(F.explode(rows).alias("w"), "a_records", "b_records").select("w.*", "a_records", "b_records")
            .join(pairs, "window_ms", "left")
            .select("window_ms", F.coalesce("pairs", none).alias("pairs"), "a_matched", "b_matched", "a_records", "b_records"))
