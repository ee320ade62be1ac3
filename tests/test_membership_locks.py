"""Membership and lock scenarios with hand-built timings (all made up for the tests)."""

from pyspark.sql import functions as F

from keyflow.functions.text import same_ignoring_case
from keyflow.operators import locks as lk
from keyflow.operators import membership as m
from tests.edge_data import t

HB = "group_id long, member_id string, app_name string, ts timestamp"
REQ = ("resource string, seq long, request_id string, owner string, member_id string, "
       "requested timestamp, removed timestamp")


def _beats(spark):
    rows = []
    for member, last in (("m1", 30000), ("m2", 10000), ("m3", 30000)):
        rows += [(1, member, "app", t(ms)) for ms in range(0, last + 1, 5000)]
    rows.append(rows[0])  # a repeated beat
    return spark.createDataFrame(rows, HB)


def test_three_servers_one_killed(spark):
    s = {r.member_id: (r.session_start, r.session_end)
         for r in m.sessions(_beats(spark), 15000).collect()}
    assert s == {"m1": (t(0), t(45000)), "m2": (t(0), t(25000)), "m3": (t(0), t(45000))}
    live = lambda ms: m.members_live(_beats(spark), F.lit(t(ms)), 15000).collect()[0].members
    assert live(24999) == ["m1", "m2", "m3"]
    assert live(25000) == ["m1", "m3"]
    assert m.changes(m.sessions(_beats(spark), 15000)).count() == 6


def test_gap_exactly_timeout_continues_session(spark):
    rows = [(1, "a", None, t(0)), (1, "a", None, t(15000)), (1, "a", None, t(30001))]
    s = sorted((r.session_start, r.session_end, r.beats)
               for r in m.sessions(spark.createDataFrame(rows, HB), 15000).collect())
    assert s == [(t(0), t(30000), 2), (t(30001), t(45001), 1)]
    gaps = m.near_expiry(spark.createDataFrame(rows, HB), 15000, 0.66).collect()
    assert [(g.gap_start, g.gap_ms) for g in gaps] == [(t(0), 15000)]


def _requests(spark):
    rows = [("r", 0, "A1", "app1", None, t(0), t(1000)),
            ("r", 1, "A2", "app2", None, t(200), t(2000)),
            ("r", 2, "A3", "app3", None, t(300), t(900)),
            ("r", 3, "A4", "app4", None, t(5000), None)]
    return spark.createDataFrame(rows, REQ)


def test_four_contenders(spark):
    g = {r.seq: (r.granted, r.waited) for r in lk.grants(_requests(spark)).collect()}
    assert g == {0: (t(0), False), 1: (t(1000), True), 2: (None, True), 3: (t(5000), False)}
    holder = lambda ms: [r.owner for r in lk.holder_at(_requests(spark), F.lit(t(ms))).collect()]
    assert holder(500) == ["app1"] and holder(1000) == ["app2"]
    assert holder(3000) == [] and holder(6000) == ["app4"]


def test_claims_compare_case_insensitively_without_trimming(spark):
    claims = spark.createDataFrame(
        [(1, "r", "a2", t(1500)), (2, "r", " A2", t(1500)), (3, "r", "A1", t(1500)),
         (4, "r", "A4", t(3000))], "claim_id long, resource string, claimant string, at timestamp")
    got = {r.claim_id: (r.holds, r.holder_id)
           for r in lk.ownership(claims, _requests(spark), bucket_ms=700).collect()}
    assert got == {1: (True, "A2"), 2: (False, "A2"), 3: (False, "A2"), 4: (False, None)}


def test_queue_depth_counts_only_instants_in_the_minute(spark):
    # at 60000 three requests end and one starts: depth there is 1, never 2
    rows = [("r", i, f"R{i}", "o", None, t(1000 * i), t(60000)) for i in range(3)]
    rows.append(("r", 3, "R3", "o", None, t(60000), t(61000)))
    depth = {r.minute: r.max_depth
             for r in lk.queue_depth(spark.createDataFrame(rows, REQ),
                                                F.unix_millis(F.lit(t(61000)))).collect()}
    assert depth == {t(0): 3, t(60000): 1}


def test_a_session_in_another_group_covers_a_request(spark):
    requests = spark.createDataFrame([("r", 0, "A", "o", "m", t(5000), None)], REQ)
    sessions = spark.createDataFrame([("m", t(0), t(60000)), ("m", t(1000), t(3000)), ("m", t(4000), t(9000))],
                                     "member_id string, session_start timestamp, session_end timestamp")
    assert [r.session_end for r in lk.session_of_request(requests, sessions).collect()] == [t(60000)]
    assert lk.orphans(requests, sessions, F.lit(t(50000))).count() == 0


def test_case_folding_is_letter_by_letter(spark):
    pairs = [("aB-1", "Ab-1", True), ("ΟΔΟΣ", "οδος", True), ("οδοσ", "οδος", True), ("µ", "Μ", True), ("ſ", "S", True),
             ("ß", "ẞ", True), ("ß", "ss", False), ("İ", "i̇", False), ("K", "k", True), ("Ꭰ", "ꭰ", True), ("a", "a ", False)]
    rows = spark.createDataFrame(pairs, "a string, b string, same boolean")
    assert [(r.a, r.b) for r in rows.where(same_ignoring_case("a", "b") != F.col("same")).collect()] == []
