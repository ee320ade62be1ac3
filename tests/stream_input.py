"""Turning one Parquet table into an ordered sequence of files, delivered in steps, to
drive streaming jobs through several micro-batches and restarts."""

import os
import shutil
import time

import pyarrow.parquet as pq


def split(src: str, folder: str, parts: int, order_by: list[str] | None = None) -> list[str]:
    """Write ``src``'s rows, in file order (or sorted by ``order_by``), as ``parts``
    files into ``folder``/_all."""
    table = pq.read_table(src)
    if order_by:
        table = table.sort_by([(c, "ascending") for c in order_by])
    os.makedirs(f"{folder}/_all", exist_ok=True)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"part-{i:05d}.parquet"
        pq.write_table(table.slice(i * step, step), f"{folder}/_all/{name}", coerce_timestamps="us")
        names.append(name)
    return names


_last_stamp = [0.0]


def deliver(folder: str, names: list[str], target: str) -> None:
    """Make files visible to the stream reading ``target`` in the given order.

    A file stream takes new files in modification-time order, so each delivered file gets
    a modification time strictly after the previous one."""
    os.makedirs(target, exist_ok=True)
    for n in names:
        dst = f"{target}/{n}"
        shutil.copy(f"{folder}/_all/{n}", dst)
        stamp = max(time.time(), _last_stamp[0] + 1.0)
        _last_stamp[0] = stamp
        os.utime(dst, (stamp, stamp))
