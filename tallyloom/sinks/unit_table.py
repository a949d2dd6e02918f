"""An incrementally loaded table of branch figures in arbitrary units, with stable column names as units are added.

Each row stores its figures as a sparse array, so a new unit requires no rewrite and missing units take no space. Units
are pivoted into columns on read. A unit's column name is persisted when it is first loaded: if names were derived on
every read, the arrival of 'Cost' would rename the column for 'cost'.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom import storage
from tallyloom.operators.branch_sales import SALES_KEY
from tallyloom.operators.crosstab import assign_unit_column_names, collect_units
from tallyloom.operators.reshape import (
    pack_measures,
    map_to_ordered_array,
    expand_array_to_columns,
)
from tallyloom.sinks.files import write_table
from tallyloom.sinks.keyed_table import KeyedTable, Keying


class UnitTable:
    """A table of branch figures at ``path``.

    For each article, branch and date, the latest report by ``latest_by`` replaces all figures from earlier reports.
    """

    def __init__(
        self, spark: SparkSession, path: str, latest_by: Sequence[str]
    ) -> None:
        self._spark = spark
        self._units = f"{path}/units"
        self._latest_by = latest_by
        self._rows = KeyedTable(
            spark, f"{path}/figures", Keying(SALES_KEY, latest_by=latest_by)
        )

    def columns(self) -> dict[str, str]:
        """Return the column name of every unit ever loaded, in order of arrival."""
        return storage.read_latest_record(self._spark, self._units)[1]

    def load(self, figures_df: DataFrame, batch_id: int | None = None) -> None:
        """Load one ``figure`` per report, article, branch and ``unit``. Replayed streaming batches are skipped."""
        version, existing_names = storage.read_latest_record(self._spark, self._units)
        # Commit the column names before the data, so readers never see a figure without a column.
        if (
            column_names := assign_unit_column_names(
                collect_units(figures_df), existing_names
            )
        ) != existing_names:
            storage.publish_record(self._spark, self._units, version + 1, column_names)
        figures_array = F.sort_array(F.collect_list(F.struct("unit", "figure"))).alias(
            "figures"
        )
        self._rows.load(
            figures_df.groupBy(*SALES_KEY, *self._latest_by).agg(figures_array),
            batch_id,
        )

    def read(self, units: Sequence[str] = ()) -> DataFrame:
        """Return one row per article, branch and date, with ``file_name`` and a column per unit (all by default)."""
        column_names = assign_unit_column_names(units, self.columns())
        units = list(units or column_names)
        keys = ["file_name", *SALES_KEY]
        df = self._rows.read().select(
            *keys,
            map_to_ordered_array(units, F.map_from_entries("figures")).alias("figures"),
        )
        return expand_array_to_columns(df, "figures", "unit", len(units)).toDF(
            *keys, *map(column_names.get, units)
        )

    def export(self, folder: str, name: str) -> DataFrame:
        """Write a plain table with all unit columns; return it packed into ``units`` (sorted) and ``figures``."""
        units = sorted(self.columns())
        return pack_measures(write_table(self.read(units), folder, name), units)
