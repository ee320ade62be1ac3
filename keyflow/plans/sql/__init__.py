"""DuckDB SQL stating what each job returns with its default parameters.

Each ``<job>.sql`` reads the input tables as views named after them (``log_records``,
``heartbeats``, ...) and runs with the session time zone set to UTC. The test suite runs
the jobs on Spark and these statements on DuckDB over the same files and compares the
results as multisets.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
