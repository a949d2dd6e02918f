"""Result type for validation steps that reject invalid input instead of failing the job."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Screened(NamedTuple):
    """Valid ``rows`` and the ``rejected`` records, each with a ``reason``."""

    rows: DataFrame
    rejected: DataFrame

    def also_rejecting(self, upstream_rejected_df: DataFrame) -> "Screened":
        """Union in the records rejected by an upstream step, which may have fewer identifying columns."""
        return Screened(
            self.rows,
            self.rejected.unionByName(upstream_rejected_df, allowMissingColumns=True),
        )

    def or_fail(self) -> DataFrame:
        """Return the valid rows, or raise ``ValueError`` with a sample record if any were rejected."""
        first_rejected = self.rejected.first()
        if first_rejected is not None:
            raise ValueError(f"Input was rejected: {first_rejected.asDict()}")
        return self.rows


def first_failure_reason(failure_conditions: dict[str, Column]) -> Column:
    """Return a column with the reason for the first failure condition that is true, or null if none is."""
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in failure_conditions.items())
    )
