"""One-to-one matching, against payments that choose one after the other."""

import os

import pytest

from keyflow.functions.time import millis
from keyflow.operators.joins import stream_records
from keyflow.operators.matching import match_once
from keyflow.plans.common import table
from keyflow.sources.tables import of_topic


@pytest.mark.parametrize("window_ms", [0, 1, 60_000, 7 * 86_400_000])
def test_matches_equal_choosing_in_turn(spark, data_root, window_ms):
    log = table(spark, os.path.join(data_root, "odd"), "log_records")
    clicks, payments = of_topic(log, "checkout-clicks"), of_topic(log, "payments")
    sides = [{}, {}]
    for side, records in zip(sides, (clicks, payments)):
        for r in stream_records(records).select("key", millis("ts").alias("ms"), "offset", "partition").collect():
            side.setdefault(r.key, []).append((r.ms, r.offset, r.partition))
    expected = set()
    for key, own in sides[1].items():
        free = sorted(sides[0].get(key, []))
        for ms, offset, partition in sorted(own):
            click = next((c for c in free if abs(c[0] - ms) <= window_ms), None)
            if click:
                free.remove(click)
            expected.add((key, partition, offset, *((click[2], click[1], click[0]) if click else (None,) * 3)))
    found = match_once(clicks, payments, window_ms).select("key", "partition", "offset", "click_partition", "click_offset", millis("click_ts")).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert match_once(clicks.limit(0), payments, window_ms).where("click_ts IS NOT NULL").count() == 0
