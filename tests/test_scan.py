"""The chunked ordered scan equals a plain per-sequence scan, whatever the chunking."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from keyflow.operators import logs
from keyflow.operators.scan import ordered_scan


def _rows(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # key 0 is hot: about half the rows
        key = 0 if rnd.random() < 0.5 else rnd.randint(1, 12)
        value = None if rnd.random() < 0.15 else rnd.randint(-50, 50)
        rows.append((key, i * 3 + rnd.randint(0, 2), value))
    # repeated copies of some rows
    rows += [rows[j] for j in rnd.sample(range(n), 20)]
    return rows


def _expected(rows):
    df = pd.DataFrame(rows, columns=["k", "o", "v"]).drop_duplicates().sort_values(["k", "o"])
    out = {}
    for k, g in df.groupby("k"):
        prev_v, run_max, run_sum, last_nn, count = None, None, 0, None, 0
        recs = list(g.itertuples(index=False))
        for i, r in enumerate(recs):
            v = None if pd.isna(r.v) else int(r.v)
            nxt = recs[i + 1].o if i + 1 < len(recs) else None
            out[(k, r.o)] = (prev_v if i else "none", run_max, run_sum, last_nn, count, nxt)
            prev_v = v
            if v is not None:
                run_max = v if run_max is None else max(run_max, v)
                run_sum += v
                last_nn = v
            count += 1
    return out


@pytest.mark.parametrize("seed,width", [(1, 1), (2, 7), (3, 50), (4, 10_000)])
def test_scan_matches_brute_force(spark, seed, width):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "k int, o long, v int")
    got = ordered_scan(df, by=["k"], order=["o"], chunk=F.floor(F.col("o") / width).cast("long"),
                       lag=("prev", ["v"]), lead=("next", ["o"]), prefix_max={"mx": "v"},
                       prefix_sum={"sm": "v"}, prefix_count="cnt", prefix_last={"ln": "v"},
                       dedupe=["o"]).collect()
    expected = _expected(rows)
    assert len(got) == len(expected)
    for r in got:
        prev = "none" if r.prev is None else r.prev.v
        actual = (prev, r.mx, r.sm, r.ln, r.cnt, None if r.next is None else r.next.o)
        assert actual == expected[(r.k, r.o)], (r, expected[(r.k, r.o)])


def test_scan_without_sequence_key(spark):
    df = spark.createDataFrame([(i, i % 5) for i in range(100)], "o long, v int")
    got = ordered_scan(df, by=[], order=["o"], chunk=F.floor(F.col("o") / 9).cast("long"),
                       prefix_count="cnt").collect()
    assert sorted((r.o, r.cnt) for r in got) == [(i, i) for i in range(100)]


@pytest.mark.parametrize("seed,target", [(5, 3), (6, 20), (7, 1_000_000)])
def test_data_sized_chunks_match_brute_force(spark, seed, target):
    """Chunks sized from the data (the hot key cut into ~target rows each) give the
    same answers as one scan per key."""
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "k int, o long, v int")
    got = ordered_scan(df, by=["k"], order=["o"], lag=("prev", ["v"]), lead=("next", ["o"]),
                       prefix_max={"mx": "v"}, prefix_sum={"sm": "v"}, prefix_count="cnt",
                       prefix_last={"ln": "v"}, dedupe=["o"], target_rows=target,
                       max_hot=50).collect()
    expected = _expected(rows)
    assert len(got) == len(expected)
    for r in got:
        prev = "none" if r.prev is None else r.prev.v
        actual = (prev, r.mx, r.sm, r.ln, r.cnt, None if r.next is None else r.next.o)
        assert actual == expected[(r.k, r.o)]


def test_data_sized_chunks_split_hot_keys(spark):
    from keyflow.operators.scan import auto_chunks
    df = spark.createDataFrame([(0 if i % 3 else i, i) for i in range(3000)], "k int, o long")
    chunks = auto_chunks(df, ["k"], F.col("o"), target_rows=100, max_hot=10)
    sizes = chunks.groupBy("k", "_scan_chunk").count().collect()
    hot = [r["count"] for r in sizes if r.k == 0]
    assert len(hot) >= 15 and max(hot) <= 150
    assert all(r["_scan_chunk"] == 0 for r in sizes if r.k != 0)


def test_bursts_and_stray_values_do_not_fill_one_chunk(spark):
    """Nearly all rows of the key fall into a short burst, far from a few stray ones."""
    from keyflow.operators.scan import auto_chunks
    values = [0, 10**12, *range(5 * 10**8, 5 * 10**8 + 4000), *range(0, 10**9, 10**6)]
    df = spark.createDataFrame([(1, v) for v in values], "k int, o long")
    chunks = auto_chunks(df, ["k"], F.col("o"), target_rows=200, max_hot=10)
    sizes = chunks.groupBy("_scan_chunk").agg(F.count("*").alias("n"), F.min("o").alias("lo"), F.max("o").alias("hi"))
    sizes = sorted(sizes.collect())
    assert max(r.n for r in sizes) <= 400
    assert all(a.hi < b.lo for a, b in zip(sizes, sizes[1:]))


def test_whole_rows_are_shuffled_once(spark, data_root):
    records = spark.read.parquet(f"{data_root}/sf0.001/log_records.parquet")
    scanned = ordered_scan(records, by=["key"], order=["offset"], lag=("prev", ["value"]))
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_COL") == 1


def _long_log(spark):
    """More records than one task per core should sort."""
    rows = 125_000 * (spark.sparkContext.defaultParallelism + 2)
    return spark.range(rows).selectExpr("'t' AS topic", "CAST(id % 4 AS INT) AS partition", "id AS offset", "1 AS key",
                                        "'v' AS value", "timestamp_millis(id) AS ts")


def _shuffles_by_size(df):
    return "REPARTITION_BY_NUM" in df._jdf.queryExecution().executedPlan().toString()


def test_tasks_stay_small_on_long_sequences(spark):
    df = spark.range(20_000).selectExpr("id % 2 AS k", "id AS o")
    got = ordered_scan(df, by=["k"], order=["o"], prefix_count="n", target_rows=500)
    tasks = got.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 20_000 and max(r["count"] for r in tasks) <= 5_000


def test_late_records_shuffle_by_size(spark):
    assert _shuffles_by_size(logs.late_records(_long_log(spark)))


def test_lateness_quantiles_shuffle_by_size(spark):
    assert _shuffles_by_size(logs.lateness_quantiles(_long_log(spark)))


def test_offset_gaps_shuffle_by_size(spark):
    assert _shuffles_by_size(logs.offset_gaps(_long_log(spark)))
