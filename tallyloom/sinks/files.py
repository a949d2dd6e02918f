"""Writers for exports and plain tables. Each output is a named subdirectory of part files in the output directory.

A rerun overwrites that subdirectory through Spark's writer and leaves the rest of the output directory untouched.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyloom.screening import Screened

# Use RFC 4180 quoting and preserve leading and trailing whitespace so that text is exported losslessly.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _join_path(output_dir: str, name: str) -> str:
    if any(segment in ("", ".", "..") for segment in name.split("/")):
        raise ValueError(f"{name!r} does not name an output inside {output_dir}.")
    return f"{output_dir}/{name}"


def write_table(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    path = _join_path(output_dir, name)
    # Rebalancing avoids many small files per partition while still letting Spark split partitions too large for a task.
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    output_df.write.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(df.columns) if partition_by else stored_df


def write_csv(df: DataFrame, output_dir: str, name: str) -> None:
    """Write CSV with a header in every part file."""
    df.write.options(**CSV_OPTIONS).csv(_join_path(output_dir, name), mode="overwrite")


def write_json_records(df: DataFrame, output_dir: str, name: str) -> None:
    """Write JSON Lines, preserving row order and including null fields."""
    df.write.json(
        _join_path(output_dir, name), mode="overwrite", ignoreNullFields=False
    )


def quarantine(screened: Screened, output_dir: str, name: str) -> DataFrame:
    """Write the rejected records to the table ``quarantine/<name>`` and return the valid rows."""
    write_table(screened.rejected.hint("rebalance"), output_dir, f"quarantine/{name}")
    return screened.rows
