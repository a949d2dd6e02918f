"""Job definitions. Each job reads its tables from ``data_dir``, composes operators and returns its result.

Jobs that write output take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``<name>_sql`` with equivalent DuckDB SQL for the tests.
"""
