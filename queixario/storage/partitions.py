"""Partition selection, used to limit an update to the affected partitions of a table."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, format_string, lit

# Spark's placeholder for null in partition directory names.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def partition_path(columns: Sequence[str]) -> Column:
    """Build each row's partition path as `partitionBy` does for integer columns, e.g. 'ano=2025/trimestre=4'."""
    values = (
        coalesce(col(name).cast("string"), lit(NULL_PARTITION_VALUE))
        for name in columns
    )
    return format_string("/".join(f"{name}=%s" for name in columns), *values)


@dataclass(frozen=True)
class Partitions:
    """A table's integer partition columns and the selected partition paths (all by default)."""

    columns: Sequence[str] = ()
    paths: frozenset[str] | None = None
    # Row count of the DataFrame that `present_in` derived the paths from.
    rows_seen: int = field(default=0, compare=False)

    @classmethod
    def present_in(cls, df: DataFrame, columns: Sequence[str]) -> "Partitions":
        row_counts = dict(
            df.groupBy(*columns)
            .count()
            .select(partition_path(columns), "count")
            .collect()
        )
        return cls(columns, frozenset(row_counts), sum(row_counts.values()))

    def hold_row(self) -> Column:
        return (
            lit(True)
            if self.paths is None
            else partition_path(self.columns).isin(*sorted(self.paths))
        )
