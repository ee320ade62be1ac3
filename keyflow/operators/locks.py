"""FIFO lock queues from request logs.

Each request of a resource has a sequence number in request order and is live on
[requested, end), where end is when it was removed (never, if no delete was seen). The
request with the lowest live sequence number holds the lock. A request reaches the head
of the queue when it was requested and every lower request has ended:
head = max(requested, max end of lower seq). The running max is an ordered scan per
resource, split into sequence-number chunks so a hot resource spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import same_ignoring_case
from keyflow.functions.time import INFINITE_MS, MINUTE_MS, floor_ms, from_millis, millis, utc_day
from keyflow.operators.scan import ordered_scan


def distinct_requests(requests: DataFrame) -> DataFrame:
    return requests.dropDuplicates(["resource", "seq"])


def _end_ms(removed: str | Column = "removed", requested: str = "requested") -> Column:
    """End of a request in ms: removed (never earlier than requested), or infinity."""
    rem = F.col(removed) if isinstance(removed, str) else removed
    return (F.when(rem.isNull(), F.lit(INFINITE_MS))
            .otherwise(F.greatest(millis(rem), millis(requested))))


def grants_with_end(requests: DataFrame, end_ms: Column) -> DataFrame:
    """Adds end_ms, head_ms, granted and waited to distinct requests, given each
    request's end in ms (INFINITE_MS when it never ends)."""
    r = requests.withColumn("end_ms", end_ms).withColumn("req_ms", millis("requested"))
    scanned = ordered_scan(r, by=["resource"], order=["seq"],
                           prefix_max={"prev_end": "end_ms"}, dedupe=["seq"])
    head = F.greatest("req_ms", F.coalesce("prev_end", "req_ms"))
    return (scanned.withColumn("head_ms", head)
            .withColumn("granted", F.when((F.col("head_ms") < F.col("end_ms"))
                                          & (F.col("head_ms") < F.lit(INFINITE_MS)),
                                          from_millis("head_ms")))
            .withColumn("waited", F.col("head_ms") > F.col("req_ms")))


def grants(requests: DataFrame) -> DataFrame:
    """When each request reached the head of its queue, and whether it waited."""
    g = grants_with_end(requests, _end_ms())
    return g.select("resource", "seq", "owner", "request_id", "requested", "removed",
                    "granted", "waited")


def holder_intervals(requests: DataFrame) -> DataFrame:
    """Holding intervals [granted, end) per granted request; end null while held."""
    g = grants_with_end(requests, _end_ms())
    until = F.when(F.col("removed").isNotNull(), F.greatest("removed", "requested"))
    return (g.where(F.col("granted").isNotNull())
            .select("resource", "seq", "owner", "request_id",
                    F.col("granted").alias("held_from"), until.alias("held_until")))


def holder_at(requests: DataFrame, at: Column) -> DataFrame:
    """The live request with the lowest seq per resource at instant ``at``; repeated copies of
    a request do not change it."""
    live = requests.where((F.col("requested") <= at)
                          & (F.col("removed").isNull() | (F.col("removed") > at)))
    return (live.groupBy("resource")
            .agg(F.min_by(F.struct("seq", "owner", "request_id"), F.col("seq")).alias("h"))
            .select("resource", "h.seq", "h.owner", "h.request_id"))


def ownership(claims: DataFrame, requests: DataFrame, bucket_ms: int = 600_000) -> DataFrame:
    """For each claim: the holder of its resource at its instant, and whether the
    claimant is that holder (request ids compared case-insensitively, untrimmed).

    Claims are matched to the requests live at their instant on (resource, time bucket);
    a request is copied into every bucket of its live interval up to the last claim, so
    a hot resource is split by time.
    """
    last_claim = claims.agg(F.max(millis("at"))).scalar()
    r = (distinct_requests(requests)
         .select("resource", "seq", "request_id", millis("requested").alias("s"),
                 _end_ms().alias("e"))
         .where((F.col("e") > F.col("s")) & (F.col("s") <= last_claim)))
    r = r.withColumn("bucket", F.explode(F.sequence(
        F.floor(F.col("s") / bucket_ms),
        F.floor((F.least(F.col("e") - 1, last_claim)) / bucket_ms))))
    c = claims.select("claim_id", "resource", "claimant", millis("at").alias("t"))
    c = c.withColumn("bucket", F.floor(F.col("t") / bucket_ms))
    j = c.alias("c").join(
        r.alias("r"),
        (F.col("c.resource") == F.col("r.resource")) & (F.col("c.bucket") == F.col("r.bucket"))
        & (F.col("r.s") <= F.col("c.t")) & (F.col("c.t") < F.col("r.e")), "left")
    held = (j.groupBy("c.claim_id", "c.claimant")
            .agg(F.min_by(F.col("r.request_id"), F.col("r.seq")).alias("holder_id")))
    same = same_ignoring_case("holder_id", "claimant")
    return held.select("claim_id", F.coalesce(same, F.lit(False)).alias("holds"), "holder_id")


def session_of_request(requests: DataFrame, sessions_df: DataFrame) -> DataFrame:
    """Adds ``session_end``: the end of the session of the request's member that
    contains its request time (start <= requested < end), or null. A member may have sessions in
    several groups at once; the one that ends last counts."""
    s = sessions_df.select(F.col("member_id"), F.col("session_start").alias("ts"),
                           F.col("session_end"))
    r = requests.select("*", F.col("requested").alias("ts"))
    cols = requests.columns
    rs = r.where(F.col("member_id").isNotNull()).select(
        "member_id", "ts", F.lit(1).alias("side"), F.struct(*cols).alias("row"),
        F.lit(None).cast("timestamp").alias("end"))
    ss = s.select("member_id", "ts", F.lit(0).alias("side"),
                  F.lit(None).cast(rs.schema["row"].dataType).alias("row"),
                  F.col("session_end").alias("end"))
    scanned = ordered_scan(rs.unionByName(ss), by=["member_id"], order=["ts", "side"],
                           prefix_max={"last_end": "end"})
    matched = (scanned.where(F.col("side") == 1)
               .select(*[F.col(f"row.{c}").alias(c) for c in cols],
                       F.when(F.col("last_end") > F.col("row.requested"), F.col("last_end"))
                       .alias("session_end")))
    no_member = requests.where(F.col("member_id").isNull()).select(
        *cols, F.lit(None).cast("timestamp").alias("session_end"))
    return matched.unionByName(no_member)


def grants_with_sessions(requests: DataFrame, sessions_df: DataFrame,
                         materialize=None) -> DataFrame:
    """Lock grants where a request also ends when its owner's session expires.

    ``materialize`` (for example ``keyflow.session.materialize``) may store the requests
    matched to sessions before the grant scan reads them."""
    r = session_of_request(distinct_requests(requests), sessions_df)
    if materialize is not None:
        r = materialize(r)
    removed_end = _end_ms()
    sess_end = F.coalesce(millis("session_end"), F.lit(INFINITE_MS))
    r = r.withColumn("removed_end", removed_end).withColumn("sess_end", sess_end)
    g = grants_with_end(r, F.least("removed_end", "sess_end"))
    live_until = F.when(F.col("end_ms") < F.lit(INFINITE_MS), from_millis("end_ms"))
    return g.select("resource", "seq", "request_id", live_until.alias("live_until"),
                    "granted", "waited",
                    (F.col("sess_end") < F.col("removed_end")).alias("expired"))


def orphans(requests: DataFrame, sessions_df: DataFrame, horizon: Column) -> DataFrame:
    """Never-deleted requests whose owner's session has ended by ``horizon`` (or whose
    request time lies in no session of the owner)."""
    r = distinct_requests(requests).where(F.col("removed").isNull()
                                          & F.col("member_id").isNotNull())
    m = session_of_request(r, sessions_df)
    return (m.where(F.col("session_end").isNull() | (F.col("session_end") <= horizon))
            .select("resource", "seq", "request_id", "member_id", "session_end"))


def contention(grant_rows: DataFrame) -> DataFrame:
    """Per resource and UTC day of request: counts, waits and hold times."""
    wait = millis("granted") - millis("requested")
    hold = F.when(F.col("removed").isNotNull(), millis("removed") - millis("granted"))
    return (grant_rows.groupBy("resource", utc_day("requested").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count("granted").alias("granted"),
                 F.count(F.when(F.col("waited"), 1)).alias("waited"),
                 F.count(F.when(F.col("granted").isNull() & F.col("removed").isNotNull(), 1))
                 .alias("abandoned"),
                 F.avg(wait).alias("avg_wait_ms"), F.max(wait).alias("max_wait_ms"),
                 F.max(hold).alias("max_hold_ms")))


def queue_depth(requests: DataFrame, horizon_ms: Column) -> DataFrame:
    """Per resource and UTC minute: the longest queue of live requests in that minute.

    The depth changes only at request and removal instants: net changes per instant are
    summed in time order (a scan per resource), giving segments of constant depth; each
    segment with depth > 0 covers its minutes up to the minute of ``horizon_ms``.
    """
    r = (distinct_requests(requests)
         .select("resource", millis("requested").alias("s"), _end_ms().alias("e"))
         .where(F.col("e") > F.col("s")))
    ev = r.select("resource", F.explode(F.array(
        F.struct(F.col("s").alias("t"), F.lit(1).alias("d")),
        F.struct(F.col("e").alias("t"), F.lit(-1).alias("d")))).alias("x")) \
        .select("resource", "x.t", "x.d").where(F.col("t") < F.lit(INFINITE_MS))
    per_instant = ev.groupBy("resource", "t").agg(F.sum("d").alias("d"))
    scanned = ordered_scan(per_instant, by=["resource"], order=["t"],
                           prefix_sum={"depth": "d"}, inclusive_sum=True,
                           lead=("next", ["t"]))
    last_minute = floor_ms(horizon_ms, MINUTE_MS)
    seg_end = F.coalesce(F.col("next.t"), F.lit(INFINITE_MS))
    hi = F.least(floor_ms(seg_end - 1, MINUTE_MS), last_minute)
    lo = floor_ms("t", MINUTE_MS)
    segs = scanned.where((F.col("depth") > 0) & (lo <= hi))
    return (segs.select("resource", "depth",
                        F.explode(F.sequence(lo, hi, F.lit(MINUTE_MS))).alias("m"))
            .groupBy("resource", "m").agg(F.max("depth").cast("long").alias("max_depth"))
            .select("resource", from_millis("m").alias("minute"), "max_depth"))


def wait_blame(requests: DataFrame, until_ms: Column, bucket_ms: int = 600_000) -> DataFrame:
    """Per resource, holder and waiter (owners): the milliseconds that requests of the waiter
    waited while a request of the holder had the lock, and how many requests did.

    What has not ended counts up to ``until_ms``. Waits and holds are cut at the borders of time
    buckets and joined on (resource, bucket), so a hot resource is split by time.
    """
    g = (grants_with_end(requests, _end_ms())
         .select("resource", "seq", "owner", F.col("req_ms").alias("asked"), millis("granted").alias("held"),
                 F.least("end_ms", until_ms).alias("end")))

    def cut(start: Column, end: Column, name: str) -> DataFrame:
        spans = g.select("resource", "seq", "owner", start.alias("s"), end.alias("e")).where("s < e")
        buckets = F.explode(F.sequence(F.floor(F.col("s") / bucket_ms), F.floor((F.col("e") - 1) / bucket_ms)))
        return (spans.withColumn("bucket", buckets)
                .select("resource", "bucket", F.struct(
                    "seq", "owner", F.greatest("s", F.col("bucket") * bucket_ms).alias("s"),
                    F.least("e", (F.col("bucket") + 1) * bucket_ms).alias("e")).alias(name)))

    waits = cut(F.col("asked"), F.coalesce("held", "end"), "w")
    holds = cut(F.col("held"), F.col("end"), "h")
    shared = F.least("w.e", "h.e") - F.greatest("w.s", "h.s")
    return (waits.join(holds, ["resource", "bucket"]).where((F.col("w.seq") != F.col("h.seq")) & (shared > 0))
            .groupBy("resource", F.col("h.owner").alias("holder"), F.col("w.owner").alias("waiter"), "w.seq")
            .agg(F.sum(shared).alias("ms"))
            .groupBy("resource", "holder", "waiter").agg(F.sum("ms").alias("blocked_ms"), F.count("*").alias("requests")))
