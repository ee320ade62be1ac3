"""Ready-to-run jobs: each takes ``(spark, data_dir, **parameters)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Parameters default to the
values the jobs are usually run with; instants default to points derived from the data
(for example the middle of a table's time range), computed lazily inside the plan.
"""
