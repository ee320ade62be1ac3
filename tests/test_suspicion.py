"""Suspected members against a plain replay of made-up heartbeats."""

import statistics
from math import floor

from pyspark.sql import functions as F

from keyflow.operators.suspicion import suspicions
from tests.edge_data import t

BEATS = {"steady": [5000] * 12 + [5001, 5000, 9000, 30000] + [5000] * 3, "uneven": [1000, 9000] * 8 + [14000],
         "young": [5000] * 9, "dead": [4000] * 11, "quick": [100] * 40 + [150, 100, 14000]}


def _replay(now, timeout=15000):
    found = {}
    for member, gaps in BEATS.items():
        at, seen = 0, []
        for gap in [None, *gaps]:
            at, seen = (0, []) if gap is None else (at + gap, [*seen, gap] if gap <= timeout else [])
            found[member, at] = list(seen)
    out = {}
    for (member, at), seen in found.items():
        later = [a for m, a in found if m == member and a > at]
        if len(seen) >= 10:
            limit = floor(statistics.mean(seen) + 4 * statistics.pstdev(seen))
            if limit < timeout and (min(later) > at + limit if later else at + limit < now):
                out[member, t(at)] = (t(at + limit), min(later) <= at + timeout if later else None if at + timeout > now else False)
    return out


def test_suspicions_equal_a_replay_and_come_once(spark):
    rows = [(1, m, t(sum(gaps[:i]))) for m, gaps in BEATS.items() for i in range(len(gaps) + 1)]
    beats = spark.createDataFrame(rows + rows[:5], "group_id long, member_id string, ts timestamp")
    now = max(sum(g) for g in BEATS.values())

    def found(until, **how):
        known = beats.where(F.col("ts") <= F.lit(t(until)))
        return {(r.member_id, r.last_beat): (r.suspected_at, r.false_alarm)
                for r in suspicions(known, F.lit(t(until)), **how).collect()}

    want = _replay(now)
    assert found(now) == want and {m for m, _ in want} >= {"steady", "dead", "quick"}
    first, then = found(50_000), found(now, after=F.lit(t(50_000)))
    assert first and then and not first.keys() & then.keys() and first.keys() | then.keys() == want.keys()


def test_a_table_without_beats(spark):
    beats = spark.createDataFrame([], "group_id long, member_id string, ts timestamp")
    assert suspicions(beats, F.lit(t(0))).count() == 0
