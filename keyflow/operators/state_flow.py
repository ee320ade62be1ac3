"""How the keys of a changelog move from one state to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.time import millis, utc_day
from keyflow.operators.scan import ordered_scan
from keyflow.operators.tables import keyed
from keyflow.session import materialize


def state_flow(records: DataFrame, state: Column) -> DataFrame:
    """Per UTC day, state and next state: how many stays in the state ended, and their median length.

    ``state`` gives a record's state, or null if it says nothing about it. Records are ordered by time,
    then position. A stay lasts from the first record of a state to the first of the next one; a
    key's last stay has not ended. Of an even number of lengths the lower middle one is the median.
    It is found by a running count over distinct lengths, so no task holds all lengths of a move.
    """
    order = ["ts", "offset", "partition"]
    known = keyed(records).select("key", *order, state.alias("state")).where("state IS NOT NULL")
    changes = (ordered_scan(known, by=["key"], order=order, lag=("old", ["state"]), dedupe=["partition", "offset"])
               .where(F.col("old").isNull() | (F.col("old.state") != F.col("state"))).drop("old"))
    stays = ordered_scan(changes, by=["key"], order=order, lead=("next", ["ts", "state"])).where("next IS NOT NULL")
    move = ["day", "from_state", "to_state"]
    lengths = materialize(
        stays.select(utc_day("next.ts").alias("day"), F.col("state").alias("from_state"),
                     F.col("next.state").alias("to_state"), (millis("next.ts") - millis("ts")).alias("ms"))
        .groupBy(*move, "ms").agg(F.count("*").alias("n")))
    moves = lengths.groupBy(*move).agg(F.sum("n").alias("moves"))
    middle = F.ceil(F.col("moves") / 2)
    return (ordered_scan(lengths, by=move, order=["ms"], prefix_sum={"below": "n"}).join(moves, move)
            .where((F.col("below") < middle) & (middle <= F.col("below") + F.col("n")))
            .select(*move, "moves", F.col("ms").alias("median_ms")))
