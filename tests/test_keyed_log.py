"""Republishing a topic by key keeps every record, one partition per key, in order."""

import os
from collections import Counter

from keyflow.plans import logs


def test_keyed_log_laws(spark, data_root, scratch):
    d = os.path.join(data_root, "odd")
    out = logs.write_keyed_log(spark, d, "acct-state", 5, out_folder=f"{scratch}/keyed")
    rows = out.collect()
    src = spark.read.parquet(f"{d}/log_records.parquet").where("topic = 'acct-state'") \
        .dropDuplicates(["partition", "offset"]).collect()
    assert Counter((r.key, r.value, r.ts) for r in rows) == Counter((r.key, r.value, r.ts) for r in src)
    per_key, per_part = {}, {}
    for r in rows:
        assert 0 <= r.out_partition < 5
        if r.key is not None:
            per_key.setdefault(r.key, set()).add(r.out_partition)
        per_part.setdefault(r.out_partition, []).append(r)
    assert all(len(p) == 1 for p in per_key.values())
    for part in per_part.values():
        assert sorted(r.out_offset for r in part) == list(range(len(part)))
        by_key = {}
        for r in sorted(part, key=lambda r: r.out_offset):
            by_key.setdefault(r.key, []).append((r.src_offset, r.src_partition))
        assert all(v == sorted(v) for v in by_key.values())
