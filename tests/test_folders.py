"""Versioned folders: publishing adds versions, in-place jobs read the current one."""

import os

from pyspark.sql import functions as F

from keyflow.operators import logs as lg
from keyflow.operators import tables as t
from keyflow.plans.common import table
from keyflow.plans.logs import retain_folder
from keyflow.plans.tables import compact_folder
from keyflow.sources import folders
from keyflow.sources.tables import of_topic
from tests.compare import spark_rows


def test_publish_adds_versions(spark, scratch):
    f = f"{scratch}/t"
    assert folders.read_current(spark, f) is None
    folders.publish(spark.range(3), f)
    folders.publish(spark.range(5), f)
    assert folders.versions(spark, f) == [1, 2]
    assert folders.read_current(spark, f).count() == 5
    os.makedirs(f"{f}/v000003")  # what a crash while publishing leaves
    assert folders.read_current(spark, f).count() == 5
    folders.publish(spark.range(7), f)
    assert folders.versions(spark, f) == [1, 2, 4]
    assert folders.read_current(spark, f).count() == 7


def test_compaction_and_retention_in_place(spark, data_root, scratch):
    d = os.path.join(data_root, "odd")
    log = table(spark, d, "log_records")
    f = f"{scratch}/log"
    folders.publish(log, f)
    compact_folder(spark, f, os.path.join(d, "topic_config.parquet"), "acct-state")
    got = folders.read_current(spark, f)
    recs = of_topic(log, "acct-state")
    cfg = table(spark, d, "topic_config").where("topic = 'acct-state'")
    want = t.compact(recs, cfg.select(F.max("delete_retention_ms")).scalar(),
                     recs.agg(F.max("ts")).scalar())
    cols = ["partition", "offset", "key", "value", "ts"]
    assert spark_rows(of_topic(got, "acct-state").select(*cols))[1] == spark_rows(want.select(*cols))[1]
    others = "topic != 'acct-state'"
    assert spark_rows(got.where(others))[1] == spark_rows(log.where(others).select(*got.columns))[1]
    g = f"{scratch}/log2"
    folders.publish(log, g)
    retain_folder(spark, g, os.path.join(d, "topic_config.parquet"))
    want2 = lg.apply_retention(log, table(spark, d, "topic_config"), log.agg(F.max("ts")).scalar())
    assert folders.read_current(spark, g).count() == want2.count()
    assert folders.versions(spark, g) == [1, 2]
