"""Suspecting dead members before the fixed timeout, from their own rhythm of heartbeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.time import millis
from keyflow.operators.membership import DEFAULT_TIMEOUT_MS, MEMBER
from keyflow.operators.scan import ordered_scan


def suspicions(heartbeats: DataFrame, now: Column, timeout_ms: int = DEFAULT_TIMEOUT_MS, deviations: int = 4,
               least_gaps: int = 10, after: Column | None = None) -> DataFrame:
    """Every time a member stayed silent for longer than its session so far would suggest.

    The limit after a beat is the mean of the session's gaps up to it plus ``deviations`` standard deviations, in
    whole ms. It applies from ``least_gaps`` gaps on and where it is below the timeout. ``false_alarm`` tells
    whether the member came back within the timeout, and is null while that is open at ``now``. Regular runs that
    pass the ``now`` of the run before as ``after`` report each suspicion once.

    Sums of gaps and of their squares run along each session in ordered scans, so a member with very many
    beats is split. They are whole numbers, so the result does not depend on how.
    """
    beats = ordered_scan(heartbeats.select(*MEMBER, "ts"), by=MEMBER, order=["ts"], lag=("prev", ["ts"]),
                         lead=("next", ["ts"]), dedupe=["ts"])
    same = F.coalesce(F.unix_micros("ts") - F.unix_micros("prev.ts") <= timeout_ms * 1000, F.lit(False))
    gap = F.when(same, millis("ts") - millis("prev.ts")).otherwise(0)
    beats = beats.select(*MEMBER, "ts", F.col("next.ts").alias("next"), gap.alias("gap"), (gap * gap).alias("square"),
                         same.cast("long").alias("one"), F.when(~same, F.col("ts")).alias("start"))
    beats = ordered_scan(beats, by=MEMBER, order=["ts"], prefix_last={"session": "start"}, inclusive_last=True)
    sums = ordered_scan(beats, by=[*MEMBER, "session"], order=["ts"], inclusive_sum=True,
                        prefix_sum={"n": "one", "total": "gap", "squares": "square"})
    n, total, squares = (F.col(c).cast("decimal(19,0)") for c in ("n", "total", "squares"))
    spread = F.sqrt((n * squares - total * total).cast("double"))
    limit = F.floor((F.col("total") + deviations * spread) / F.col("n"))
    due = (sums.where(F.col("n") >= least_gaps).withColumn("limit", limit).where(F.col("limit") < timeout_ms)
           .withColumn("suspected_at", F.timestamp_add("MILLISECOND", F.col("limit"), F.col("ts")))
           .where(F.coalesce("next", now) > F.col("suspected_at")))
    due = due.where(F.col("suspected_at") >= after) if after is not None else due
    expires = F.timestamp_add("MILLISECOND", F.lit(timeout_ms), F.col("ts"))
    alarm = F.when(F.col("next").isNotNull(), F.col("next") <= expires).when(expires <= now, False)
    return due.select(*MEMBER, F.col("ts").alias("last_beat"), "suspected_at", alarm.alias("false_alarm"))
