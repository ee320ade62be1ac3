"""Every job with a reference statement returns exactly what DuckDB returns for it, on the
regular tables and on the small tables with nulls, copies and repeated keys."""

import os

import pytest

from keyflow.plans import sql as reference_sql
from keyflow.plans.catalog import JOBS
from tests.compare import diff, duck, duck_rows, spark_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: duck(os.path.join(data_root, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql(spark, data_root, connections, name, folder):
    expected_cols, expected = duck_rows(connections[folder], reference_sql.load(name))
    actual_cols, actual = spark_rows(JOBS[name](spark, os.path.join(data_root, folder)))
    assert actual_cols == expected_cols
    assert actual == expected, diff(expected, actual)
