"""Estimates stay within their stated error bounds against exact answers."""

import math
import os

import duckdb
import pytest

from keyflow.operators import logs as lg
from keyflow.operators import membership as m
from keyflow.plans.common import table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _exact_counts(folder):
    con = duckdb.connect()
    rows = con.sql(f"""SELECT topic, key, count(*) FROM (SELECT DISTINCT * FROM
        read_parquet('{folder}/log_records.parquet')) GROUP BY ALL""").fetchall()
    n = {}
    for topic, key, c in rows:
        n[topic] = n.get(topic, 0) + c
    return {(tp, k): c for tp, k, c in rows if k is not None}, n


def test_approx_hot_keys_bounds(spark, folder):
    phi, eps = 0.01, 0.001
    exact, n = _exact_counts(folder)
    got = {(r.topic, r.key): r.est_records
           for r in lg.approx_hot_keys(table(spark, folder, "log_records"), phi, eps).collect()}
    for (tp, k), c in exact.items():
        if c >= phi * n[tp]:
            assert (tp, k) in got
    for (tp, k), est in got.items():
        assert exact[(tp, k)] >= (phi - eps) * n[tp]
        assert abs(est - exact[(tp, k)]) <= eps * n[tp]


def test_approx_distinct_keys_bounds(spark, folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    exact = {(tp, str(d)): c for tp, d, c in con.sql(f"""SELECT topic, CAST(ts AS DATE),
        count(DISTINCT key) FROM read_parquet('{folder}/log_records.parquet') GROUP BY ALL""")
        .fetchall()}
    got = {(r.topic, str(r.day)): r.est_keys
           for r in lg.approx_distinct_keys(table(spark, folder, "log_records")).collect()}
    assert set(got) == set(exact)
    for k, c in exact.items():
        assert abs(got[k] - c) <= max(0.05 * c, 2)


def _rank_ok(values, estimate, q, tol):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for v in values if v < estimate)
    hi = sum(1 for v in values if v <= estimate)
    target = q * n
    return lo - tol * n <= target <= hi + tol * n


def test_lateness_quantiles_rank_error(spark, folder):
    recs = table(spark, folder, "log_records")
    lat = {}
    for r in lg.with_lateness(recs).collect():
        lat.setdefault(r.topic, []).append(max(r.lateness_ms or 0, 0))
    for r in lg.lateness_quantiles(recs).collect():
        vals = lat[r.topic]
        assert r.n == len(vals) and r.max_ms == max(vals)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99), (0.999, r.p999)):
            assert _rank_ok(vals, est, q, 0.001), (r.topic, q, est)


def test_session_duration_quantiles_rank_error(spark, folder):
    s = m.sessions(table(spark, folder, "heartbeats"))
    durs = {}
    for r in s.collect():
        durs.setdefault(r.group_id, []).append(
            int((r.session_end - r.session_start).total_seconds() * 1000))
    for r in m.duration_quantiles(s).collect():
        vals = durs[r.group_id]
        assert r.sessions == len(vals) and r.max_ms == max(vals)
        assert _rank_ok(vals, r.p50, 0.5, 0.01) and _rank_ok(vals, r.p95, 0.95, 0.01)
        assert not math.isnan(r.p50)
