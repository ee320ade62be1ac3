"""Small hand-built inputs with the cases that break table and join semantics.

All rows here are made up for the tests."""

import datetime as dt

M = "this is a new message _"
EPOCH = dt.datetime(2026, 1, 1)


def t(ms: int) -> dt.datetime:
    return EPOCH + dt.timedelta(milliseconds=ms)


LOG_SCHEMA = "topic string, partition int, offset long, key int, value string, ts timestamp"


def changelog_rows(topic="t"):
    """Cases of changelog semantics; values listed in offset order per key."""
    rows, off = [], 0

    def add(key, value, ts=None, part=0):
        nonlocal off
        rows.append((topic, part, off, key, value, t(off if ts is None else ts)))
        off += 1

    add(1, M + "a"); add(1, "other")                     # leaving the filter deletes
    add(2, M + "a"); add(2, None); add(2, M + "b")        # delete, then reinsert
    add(3, "other"); add(3, None)                        # no needless tombstone
    add(4, M + "a", ts=9); add(4, M + "b", ts=1)         # offset beats timestamp
    add(5, "x_" + M + "a")                               # first underscore
    add(6, M)                                            # empty is not a delete
    add(7, "this is a new message X1")                   # '_' is not a wildcard
    add(8, M + "a"); add(8, M + "a")                     # repeats are updates
    add(None, M + "a")                                   # null key dropped
    rows.append(rows[0])                                 # a redelivered copy
    return rows
