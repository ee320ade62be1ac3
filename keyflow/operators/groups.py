"""Consumer groups as their members see them: who commits which partition, and when nobody does.

Inputs are the commits of registered processes (``group_id, member_id, topic, partition,
next_offset, committed_at``) and their live sessions (``operators.membership.sessions``).
Busy groups and partitions are scanned in chunks of their order (``operators.scan``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.time import from_millis, millis
from keyflow.operators.scan import ordered_scan
from keyflow.session import materialize

OWNED = ["group_id", "topic", "partition"]


def rebalance_gaps(commits: DataFrame, sessions_df: DataFrame, least_ms: int) -> DataFrame:
    """Intervals longer than ``least_ms`` in which a group had live members but none committed
    anything, with the sessions that started (``joined``) and ended (``expired``) in them.

    Session starts, session ends and commits of a group are summed per instant and scanned in
    time order: the running number of live sessions tells where a stretch with live members
    begins and ends, and commits cut it. Groups that never commit give no row.
    """
    active = commits.select("group_id", millis("committed_at").alias("t")).distinct()
    none = F.lit(0)
    cuts = active.select("group_id", "t", none.alias("began"), none.alias("ended"), F.lit(1).alias("cut"))
    edges = (sessions_df.join(active.select("group_id").distinct(), "group_id", "left_semi")
             .select("group_id", F.explode(F.array(
                 F.struct(millis("session_start").alias("t"), F.lit(1).alias("began"), none.alias("ended")),
                 F.struct(millis("session_end").alias("t"), none.alias("began"), F.lit(1).alias("ended")))).alias("e"))
             .select("group_id", "e.*", none.alias("cut")))
    instants = (edges.unionByName(cuts).groupBy("group_id", "t")
                .agg(F.sum("began").alias("began"), F.sum("ended").alias("ended"), F.max("cut").alias("cut")))
    scanned = ordered_scan(instants, by=["group_id"], order=["t"],
                           prefix_sum={"began_before": "began", "ended_before": "ended"})
    before = F.col("began_before") - F.col("ended_before")
    ended = F.col("ended_before") + F.col("ended")
    after = F.col("began_before") + F.col("began") - ended
    bounds = (scanned.where((F.col("cut") == 1) | ((before > 0) != (after > 0)))
              .select("group_id", "t", "began_before", ended.alias("ended_upto"), after.alias("live")))
    paired = ordered_scan(bounds, by=["group_id"], order=["t"], lead=("next", ["t", "began_before", "ended_upto"]))
    length = F.col("next.t") - F.col("t")
    return (paired.where((F.col("live") > 0) & (length > least_ms))
            .select("group_id", from_millis("t").alias("gap_start"), from_millis("next.t").alias("gap_end"),
                    length.alias("gap_ms"), (F.col("next.began_before") - F.col("began_before")).alias("joined"),
                    (F.col("next.ended_upto") - F.col("ended_upto")).alias("expired")))


def handovers(commits: DataFrame, sessions_df: DataFrame, records: DataFrame) -> DataFrame:
    """Each time a partition passes from one member of a group to another: the pause between
    their commits, whether the old member had died by then, and how many records of the log
    (``records``) the new one reads again.

    A partition's commits are ordered by time, position and member. The old member is alive if
    the session in which it made its last commit still runs when the new one commits. The handovers
    are few next to the commits, so they are stored between the scans.
    """
    commit = ["committed_at", "next_offset", "member_id"]
    moved = (ordered_scan(commits.select(*OWNED, *commit), by=OWNED, order=commit, lag=("old", commit), dedupe=commit)
             .where(F.col("old.member_id") != F.col("member_id"))
             .select(*OWNED, F.col("committed_at").alias("taken_at"), "next_offset", F.col("member_id").alias("to_member"),
                     F.col("old.member_id").alias("from_member"), F.col("old.committed_at").alias("released_at"),
                     F.col("old.next_offset").alias("old_offset")))
    return (_reread(materialize(_old_member_died(materialize(moved), sessions_df)), records)
            .select(*OWNED, "taken_at", "next_offset", "to_member", "from_member", "released_at",
                    (millis("taken_at") - millis("released_at")).alias("pause_ms"), "died", "reread"))


def _old_member_died(moved: DataFrame, sessions_df: DataFrame) -> DataFrame:
    """Adds ``died``, by the latest session of the old member that began by ``released_at``."""
    rows = moved.select("group_id", F.col("from_member").alias("member_id"), F.col("released_at").alias("at"),
                        F.lit(1).alias("side"), F.struct(*moved.columns).alias("row"), F.lit(None).cast("timestamp").alias("until"))
    began = sessions_df.select("group_id", "member_id", F.col("session_start").alias("at"), F.lit(0).alias("side"),
                               F.lit(None).cast(rows.schema["row"].dataType).alias("row"), F.col("session_end").alias("until"))
    scanned = ordered_scan(rows.unionByName(began), by=["group_id", "member_id"], order=["at", "side"],
                           prefix_last={"live_until": "until"})
    alive = F.coalesce(F.col("live_until") > F.col("row.taken_at"), F.lit(False))
    return scanned.where("side = 1").select("row.*", (~alive).alias("died"))


def _reread(moved: DataFrame, records: DataFrame) -> DataFrame:
    """Adds ``reread``: the records at or after ``next_offset`` and before ``old_offset``.

    Each of the two positions is scanned with the partition's distinct offsets; the running
    count of offsets before it gives the records below.
    """
    part, none = ["topic", "partition"], F.lit(0)
    back = (moved.where("next_offset < old_offset").select(*part, "next_offset", "old_offset").distinct())
    probes = back.select(*part, F.explode(F.array(
        F.struct(F.col("next_offset").alias("o"), F.lit(-1).alias("sign")),
        F.struct(F.col("old_offset").alias("o"), F.lit(1).alias("sign")))).alias("p"),
        F.struct("next_offset", "old_offset").alias("span"))
    probes = probes.select(*part, "p.o", none.alias("side"), "p.sign", none.alias("found"), "span")
    offsets = records.select(*part, F.col("offset").alias("o")).distinct().select(
        *part, "o", F.lit(1).alias("side"), none.alias("sign"), F.lit(1).alias("found"),
        F.lit(None).cast(probes.schema["span"].dataType).alias("span"))
    counted = (ordered_scan(probes.unionByName(offsets), by=part, order=["o", "side"], prefix_sum={"below": "found"})
               .where("side = 0").groupBy(*part, "span.next_offset", "span.old_offset")
               .agg(F.sum(F.col("below") * F.col("sign")).alias("reread")))
    return (moved.join(counted, [*part, "next_offset", "old_offset"], "left")
            .withColumn("reread", F.coalesce("reread", F.lit(0)).cast("long")))
