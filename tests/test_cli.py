"""The command line lists jobs and runs one with parameters."""

import os

from keyflow.__main__ import main


def test_list(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "join_enrich_feed" in out and "lock_grants" in out


def test_run_job_with_parameters(spark, data_root, scratch):
    out = f"{scratch}/hot"
    assert main(["hot_keys", "--data-dir", os.path.join(data_root, "sf0.001"),
                 "--param", "k=2", "--output", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and max(r["rank"] for r in rows) == 2
