"""Silver table definitions shared by batch builds, merges, streaming jobs and the reject report."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode_outer, lit, struct, when

from queixario.functions.text import blank_to_null, is_not_blank
from queixario.operators.dedup import keep_latest
from queixario.sources.lineage import (
    LOADED_AT,
    get_lineage_columns,
    drop_lineage_columns,
)

ColumnParser = Callable[[Column], Column]


@dataclass(frozen=True)
class FieldSpec:
    """Parsing rule for one silver column. The raw column `source` defaults to the same name.

    `fallback` is a legacy name of the raw column, used where `source` is blank. A `checked` field
    is a number stored as text: non-blank values that parse to null go into the reject report.
    """

    read: ColumnParser
    source: str | None = None
    fallback: str | None = None
    checked: bool = False

    def sources(self, name: str) -> list[str]:
        return [self.source or name, *([self.fallback] if self.fallback else [])]

    def value(self, name: str) -> Column:
        if self.fallback:
            return self.read(coalesce(*map(blank_to_null, self.sources(name))))
        return self.read(col(self.source or name))


@dataclass(frozen=True)
class CleanTable:
    """A typed table with one row per business key, built from raw rows with the schema of `source`.

    `finish` runs before deduplication, to derive columns from several typed fields or to filter rows.
    """

    subject: str
    source: str
    key: Sequence[str]
    fields: Mapping[str, FieldSpec]
    finish: Callable[[DataFrame], DataFrame] | None = None
    keeps_load_time: bool = True

    @property
    def name(self) -> str:
        return f"silver_{self.subject}"

    @property
    def bronze_name(self) -> str:
        return f"bronze_{self.subject}"

    @property
    def period(self) -> list[str]:
        """The year and period number columns, which are the integer columns of the key."""
        return [
            name
            for name in self.key
            if name in ("ano", "trimestre", "semestre", "periodo")
        ]

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Parse raw rows, keeping the load timestamp and lineage columns. Also supports streaming DataFrames."""
        parsed_columns = (
            field.value(name).alias(name) for name, field in self.fields.items()
        )
        typed_df = raw_df.select(
            *parsed_columns, LOADED_AT, *get_lineage_columns(raw_df)
        )
        return self.finish(typed_df) if self.finish else typed_df

    def latest(self, raw_df: DataFrame) -> DataFrame:
        """Return the latest row per key, with the load timestamp and lineage that later upserts compare against."""
        return keep_latest(self.typed(raw_df), self.key)

    def latest_of_stored(self, raw_df: DataFrame) -> DataFrame:
        """Like `latest`, but derive the task count from the row count, which is cheap to get for a stored raw table."""
        return keep_latest(self.typed(raw_df), self.key, raw_df.count())

    def shown(self, stored_df: DataFrame) -> DataFrame:
        """Drop the internal columns that are only needed for updates."""
        df = drop_lineage_columns(stored_df).drop(
            *(name for name in stored_df.columns if name.startswith("_"))
        )
        return df if self.keeps_load_time else df.drop(LOADED_AT)

    def current(self, typed_df: DataFrame, row_count: int = 0) -> DataFrame:
        """Return the latest typed row per key. `row_count` is the size of the stored source table."""
        return self.shown(keep_latest(typed_df, self.key, row_count))

    def clean(self, raw_df: DataFrame) -> DataFrame:
        return self.current(self.typed(raw_df))

    def rejected_cells(self, raw_df: DataFrame) -> DataFrame:
        """Return each non-blank raw value that fails numeric parsing, with the lineage of its row."""
        rejects = (
            when(
                is_not_blank(source) & field.read(col(source)).isNull(),
                struct(lit(source).alias("coluna"), col(source).alias("valor")),
            )
            for name, field in self.fields.items()
            if field.checked
            for source in field.sources(name)
        )
        return (
            raw_df.select(
                *get_lineage_columns(raw_df),
                explode_outer(array(*rejects)).alias("cell"),
            )
            .filter(col("cell").isNotNull())
            .select(
                lit(self.source).alias("tabela"), *get_lineage_columns(raw_df), "cell.*"
            )
        )
