"""Job entry points, each a function `(spark, data_dir, *, options) -> DataFrame`.

A job reads its input tables from `data_dir` and composes operators from the other packages. Jobs that
write tables accept `out`, the root path of a store, and default to a new store in the shared folder.
Every public function here is also exposed as a command of `python -m bookloom`.

The `*_sql.py` file next to each module holds DuckDB reference queries for the jobs with exact results,
which the tests compare against the job output.
"""
