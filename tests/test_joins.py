"""Interval join and as-of enrichment on hand-built cases (1 ms window, one key).
All rows are made up for the tests."""

from keyflow.operators import joins as j
from keyflow.operators.payments import paid_clicks
from tests.edge_data import LOG_SCHEMA, t


def _recs(spark, topic, times, values=None, key=1):
    values = values or [f"{topic}{i}" for i in range(len(times))]
    rows = [(topic, 0, i, key, v, t(ms)) for i, (ms, v) in enumerate(zip(times, values))]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def _table(spark, versions):
    rows = [("c", 0, i, 1, v, t(ms)) for i, (ms, v) in enumerate(versions)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def _times(df):
    return sorted(r.ts for r in df.collect())


def test_window_bounds_are_inclusive(spark):
    out = j.interval_join(_recs(spark, "a", [10]), _recs(spark, "b", [8, 9, 10, 11, 12]), 1)
    assert _times(out) == [t(10), t(10), t(11)]


def test_all_pairs_of_a_key(spark):
    out = j.interval_join(_recs(spark, "a", [10, 10]), _recs(spark, "b", [10, 10]), 1)
    assert out.count() == 4


def test_null_values_do_not_join(spark):
    a = _recs(spark, "a", [10, 10], values=["x", None])
    assert j.interval_join(a, _recs(spark, "b", [10]), 1).count() == 1


def test_wide_window_and_bucket_edges(spark):
    # pairs straddle bucket borders of a 2*w+1 bucket grid
    a_times = list(range(0, 400, 7))
    b_times = list(range(3, 400, 11))
    out = j.interval_join(_recs(spark, "a", a_times), _recs(spark, "b", b_times), 25)
    brute = sum(1 for x in a_times for y in b_times if abs(x - y) <= 25)
    assert out.count() == brute
    counts = j.pair_counts(_recs(spark, "a", a_times), _recs(spark, "b", b_times), 25).collect()
    assert [(r.a_records, r.b_records, r.pairs) for r in counts] == \
        [(len(a_times), len(b_times), brute)]


def _enriched(spark, versions, a=10, b=10):
    out = j.join_enrich(_recs(spark, "a", [a], ["A"]), _recs(spark, "b", [b], ["B"]),
                        _table(spark, versions), 1)
    return [r.value for r in out.collect()]


def test_enrich_table_at_pair_time(spark):
    assert _enriched(spark, [(11, "x")], a=10, b=11) == ["ABx"]


def test_enrich_delete_gives_null_text(spark):
    assert _enriched(spark, [(5, "x"), (7, None)]) == ["ABnull"]


def test_enrich_later_version_not_used(spark):
    assert _enriched(spark, [(5, "x"), (11, "y")]) == ["ABx"]


def test_enrich_equal_times_take_highest_offset(spark):
    assert _enriched(spark, [(5, "x"), (5, "y")]) == ["ABy"]


def test_enrich_miss(spark):
    assert _enriched(spark, []) == ["ABnull"]


def test_payments_are_matched_once_for_the_report(spark):
    clicks = _recs(spark, "a", [10, 20], values=["click:home/1", "click:cart/2"])
    payments = _recs(spark, "b", [11, 20, 90], values=["|pay:1.50 EUR", "|pay:2.00 EUR", "|pay:9.00 EUR"])
    report = paid_clicks(clicks, payments, _table(spark, [(5, "tier=gold;")]), 1)
    assert sorted((r.page, r.tier, r.currency, r.payments, str(r.amount)) for r in report.collect()) == [
        ("cart", "gold", "EUR", 1, "2.00"), ("home", "gold", "EUR", 1, "1.50")]
    assert "a_offset" not in report._jdf.queryExecution().optimizedPlan().toString()  # the clicks are not read again
