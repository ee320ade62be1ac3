"""Group membership from heartbeats.

A registered process (member) beats about every few seconds. A member lives from its
first beat until one timeout after its last: a beat more than the timeout after the
previous one starts a new session, a beat exactly the timeout after it continues the
session. Batch sessions come from ordered scans, so a member with a huge number of beats
is split over many tasks; the streaming form uses ``session_window``.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.time import DAY_MS, MINUTE_MS, floor_ms, from_millis, millis
from keyflow.operators.scan import ordered_scan

MEMBER = ["group_id", "member_id"]
DEFAULT_TIMEOUT_MS = 15_000


def _plus_ms(ts: str | Column, ms: int) -> Column:
    return F.timestamp_add("MILLISECOND", F.lit(ms), F.col(ts) if isinstance(ts, str) else ts)


def sessions(heartbeats: DataFrame, timeout_ms: int = DEFAULT_TIMEOUT_MS) -> DataFrame:
    """Live sessions: group_id, member_id, session_start, session_end, beats (batch;
    the streaming form is ``keyflow.streaming.membership.sessions_stream``).

    An ordered scan (so that no member's beats need to sit in one task) gives each
    distinct beat its previous beat, its index and whether it is the member's last;
    beats more than the timeout after the previous one start a session. Then, over those
    few edge rows only, the next edge after a start gives the session's last beat and the
    difference of indexes its number of beats.
    """
    beats = heartbeats.select(*MEMBER, "ts")
    scanned = ordered_scan(beats, by=MEMBER, order=["ts"], lag=("prev", ["ts"]),
                           lead=("next", ["ts"]), prefix_count="idx", dedupe=["ts"])
    gap_us = F.unix_micros("ts") - F.unix_micros("prev.ts")
    is_start = F.col("prev").isNull() | (gap_us > F.lit(timeout_ms * 1000))
    edges = scanned.where(is_start | F.col("next").isNull()).select(
        *MEMBER, "ts", "idx", F.col("prev.ts").alias("prev_ts"), is_start.alias("is_start"))
    # the edge after a start is the next start (the session ends at its previous beat) or
    # the member's last beat (the session ends there); a start with no later edge is the
    # member's last beat itself. Edges are one per session plus one per member, so a
    # plain window per member suffices here.
    w = Window.partitionBy(*MEMBER).orderBy("ts")
    paired = edges.withColumn("nxt", F.lead(F.struct("ts", "idx", "prev_ts", "is_start"))
                              .over(w))
    nxt_start = F.col("nxt.is_start")
    last_beat = (F.when(F.col("nxt").isNull(), F.col("ts"))
                 .when(nxt_start, F.col("nxt.prev_ts")).otherwise(F.col("nxt.ts")))
    end_idx = (F.when(F.col("nxt").isNull(), F.col("idx") + 1)
               .when(nxt_start, F.col("nxt.idx")).otherwise(F.col("nxt.idx") + 1))
    return (paired.where("is_start")
            .select(*MEMBER, F.col("ts").alias("session_start"),
                    _plus_ms(last_beat, timeout_ms).alias("session_end"),
                    (end_idx - F.col("idx")).alias("beats")))


def live_at(sessions_df: DataFrame, at: Column) -> DataFrame:
    """Members live at instant ``at`` per group: group_id, live, members (sorted)."""
    live = sessions_df.where((F.col("session_start") <= at) & (at < F.col("session_end")))
    return (live.groupBy("group_id")
            .agg(F.array_sort(F.collect_set("member_id")).alias("members"))
            .select("group_id", F.size("members").cast("long").alias("live"), "members"))


def members_live(heartbeats: DataFrame, at: Column,
                 timeout_ms: int = DEFAULT_TIMEOUT_MS) -> DataFrame:
    """Live members of every group at ``at``: those with a beat less than the timeout before
    it. Only these beats are read."""
    recent = heartbeats.where((F.col("ts") <= at) & (F.col("ts") > _plus_ms(at, -timeout_ms)))
    return (recent.groupBy("group_id").agg(F.array_sort(F.collect_set("member_id")).alias("members"))
            .select("group_id", F.size("members").cast("long").alias("live"), "members"))


def changes(sessions_df: DataFrame) -> DataFrame:
    """One 'joined' row at each session start and one 'left' row at each session end."""
    return sessions_df.select(*MEMBER, F.explode(F.array(
        F.struct(F.col("session_start").alias("at"), F.lit("joined").alias("change")),
        F.struct(F.col("session_end").alias("at"), F.lit("left").alias("change")))).alias("c")
    ).select(*MEMBER, "c.at", "c.change")


def timeline(sessions_df: DataFrame) -> DataFrame:
    """Live members per group at every minute boundary of the group's span (zeros kept)."""
    s = sessions_df.select(*MEMBER, millis("session_start").alias("s"),
                           millis("session_end").alias("e"))
    first_m = -floor_ms(-F.col("s"), MINUTE_MS)          # first boundary >= start
    last_m = floor_ms(F.col("e") - 1, MINUTE_MS)          # last boundary < end
    covered = (s.where(first_m <= last_m)
               .select("group_id", F.explode(F.sequence(first_m, last_m, F.lit(MINUTE_MS)))
                       .alias("m"))
               .groupBy("group_id", "m").agg(F.count(F.lit(1)).alias("live")))
    grid = (s.groupBy("group_id").agg(F.min("s").alias("lo"), F.max("e").alias("hi"))
            .select("group_id", F.explode(F.sequence(floor_ms("lo", MINUTE_MS),
                                                     floor_ms("hi", MINUTE_MS),
                                                     F.lit(MINUTE_MS))).alias("m")))
    return (grid.join(covered, ["group_id", "m"], "left")
            .select("group_id", from_millis("m").alias("minute"),
                    F.coalesce("live", F.lit(0)).cast("long").alias("live")))


def uptime(sessions_df: DataFrame) -> DataFrame:
    """Per member and UTC day: live milliseconds and sessions started that day."""
    s = sessions_df.select(*MEMBER, millis("session_start").alias("s"),
                           millis("session_end").alias("e"))
    days = s.select(*MEMBER, "s", "e", F.explode(F.sequence(
        F.floor(F.col("s") / DAY_MS), F.floor((F.col("e") - 1) / DAY_MS))).alias("d"))
    d0 = F.col("d") * F.lit(DAY_MS)
    overlap = F.least("e", d0 + F.lit(DAY_MS)) - F.greatest("s", d0)
    started = (F.floor(F.col("s") / DAY_MS) == F.col("d")).cast("long")
    return (days.groupBy(*MEMBER, "d")
            .agg(F.sum(overlap).alias("live_ms"), F.sum(started).alias("sessions"))
            .select(*MEMBER, F.date_from_unix_date(F.col("d").cast("int")).alias("day"),
                    F.col("live_ms").cast("long"), F.col("sessions").cast("long")))


def near_expiry(heartbeats: DataFrame, timeout_ms: int = DEFAULT_TIMEOUT_MS,
                share: float = 0.66) -> DataFrame:
    """Gaps between consecutive distinct beats with share*timeout < gap <= timeout.

    The lower bound is computed exactly from the decimal text of ``share``, so a gap of
    exactly share*timeout is never counted by rounding."""
    lowest = math.floor(Fraction(str(share)) * timeout_ms) + 1
    scanned = ordered_scan(heartbeats.select(*MEMBER, "ts"), by=MEMBER, order=["ts"],
                           lag=("prev", ["ts"]),
                           dedupe=["ts"])
    gap = millis("ts") - millis("prev.ts")
    return (scanned.where(F.col("prev").isNotNull())
            .where((gap >= F.lit(lowest)) & (gap <= F.lit(timeout_ms)))
            .select(*MEMBER, F.col("prev.ts").alias("gap_start"), gap.alias("gap_ms")))


def duration_quantiles(sessions_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per group: session count, approximate p50 and p95 of durations, exact maximum."""
    dur = millis("session_end") - millis("session_start")
    q = F.percentile_approx(dur, [0.5, 0.95], accuracy)
    return (sessions_df.groupBy("group_id")
            .agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"), F.max(dur).alias("max_ms"))
            .select("group_id", "sessions", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p95"), F.col("max_ms").cast("long")))


def watch(sessions_df: DataFrame, bucket_ms: int = 600_000) -> DataFrame:
    """At every instant a session of a group starts or ends: who joined, who left and the
    full sorted list of live members.

    Instants are joined to the sessions that contain them (start <= at <= end) on
    (group, time bucket); a session is copied into each bucket it spans, so a large group
    is split by time.
    """
    s = sessions_df.select(*MEMBER, millis("session_start").alias("s"),
                           millis("session_end").alias("e"))
    instants = (s.select("group_id", F.explode(F.array("s", "e")).alias("at"))
                .dropDuplicates(["group_id", "at"])
                .withColumn("bucket", F.floor(F.col("at") / bucket_ms)))
    spans = s.withColumn("bucket", F.explode(F.sequence(F.floor(F.col("s") / bucket_ms),
                                                        F.floor(F.col("e") / bucket_ms))))
    j = instants.alias("i").join(
        spans.alias("x"),
        (F.col("i.group_id") == F.col("x.group_id")) & (F.col("i.bucket") == F.col("x.bucket"))
        & (F.col("x.s") <= F.col("i.at")) & (F.col("i.at") <= F.col("x.e")), "inner")
    member = F.col("x.member_id")
    return (j.groupBy(F.col("i.group_id").alias("group_id"), F.col("i.at").alias("at_ms"))
            .agg(F.array_sort(F.collect_set(F.when(F.col("x.s") == F.col("i.at"), member)))
                 .alias("joined_ids"),
                 F.array_sort(F.collect_set(F.when(F.col("x.e") == F.col("i.at"), member)))
                 .alias("left_ids"),
                 F.array_sort(F.collect_set(F.when(F.col("i.at") < F.col("x.e"), member)))
                 .alias("members"))
            .select("group_id", from_millis("at_ms").alias("at"), "joined_ids", "left_ids",
                    "members"))


def restart_list(heartbeats: DataFrame, sessions_df: DataFrame, now_ms: Column, timeout_ms: int = DEFAULT_TIMEOUT_MS,
                 patience_ms: int = 60_000, after_ms: Column | None = None) -> DataFrame:
    """Members that died and did not come back within ``patience_ms``, due by ``now_ms``.

    ``live_others`` counts the members of the group that were live when the restart was due,
    ``back_at`` is a later return. Regular runs that pass the ``now_ms`` of the run before as
    ``after_ms`` report each dead member once.
    """
    s = sessions_df.select(*MEMBER, millis("session_start").alias("s"), millis("session_end").alias("e"))
    due = F.col("e") + patience_ms
    dead = (s.withColumn("back", F.lead("s").over(Window.partitionBy(*MEMBER).orderBy("s"))).withColumn("t", due)
            .where((F.col("t") <= now_ms) & (F.col("back").isNull() | (F.col("back") > F.col("t")))))
    dead = dead.where(F.col("t") > after_ms) if after_ms is not None else dead

    names = (heartbeats.groupBy(*MEMBER, (millis("ts") + timeout_ms).alias("e")).agg(F.min("app_name").alias("app_name")))
    probes = dead.join(names, [*MEMBER, "e"], "left").select(
        "group_id", "t", F.lit(1).alias("side"), F.lit(0).alias("change"), F.struct("member_id", "app_name", "e", "back").alias("row"))
    edges = s.select("group_id", F.explode(F.array(F.struct(F.col("s").alias("t"), F.lit(1).alias("change")),
                                                   F.struct(F.col("e").alias("t"), F.lit(-1).alias("change")))).alias("x"))
    edges = edges.select("group_id", "x.t", F.lit(0).alias("side"), "x.change", F.lit(None).cast(probes.schema["row"].dataType).alias("row"))
    counted = ordered_scan(probes.unionByName(edges), by=["group_id"], order=["t", "side"], prefix_sum={"live": "change"})
    return counted.where("side = 1").select(
        "group_id", "row.member_id", "row.app_name", from_millis("row.e").alias("down_at"), from_millis("t").alias("due_at"),
        F.col("live").cast("long").alias("live_others"), from_millis("row.back").alias("back_at"))
