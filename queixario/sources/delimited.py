"""Parsing of CSV files stored in a binary column, each with its own header.

Spark's CSV reader requires paths and matches columns across files by position. Here each file is
a row and is aligned by its own header, using only built-in string functions.

Dialect: ISO-8859-1 encoding, ';' field delimiter, LF or CRLF record separator. A double-quoted field
may contain ';', line breaks and doubled quotes. Empty lines are skipped; empty and missing fields
are null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    col,
    concat,
    decode,
    explode,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    trim,
    try_element_at,
    when,
    zeroifnull,
)

from queixario.functions.text import is_not_blank, sanitised_name
from queixario.operators.columns import explode_evenly, with_computed_column
from queixario.sources.lineage import RECORD_NUMBER, ROW_ID

NO_HEADER = "no header"
UNCLOSED_QUOTE = "a quote never closes"
TOO_MANY_FIELDS = "a record has more fields than the header"

# All repetition is possessive, so matching takes linear time and cannot overflow the stack on any input.
_LINE_END = r"(?:\r?\n)"
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))(?:[^;\r\n]++|\r(?!\n))*+'
_RECORD_START = rf"\G{_LINE_END}*+(?!\z)"
_RECORD_END = rf"(?:{_LINE_END}|\z)"
_ANY_RECORD = rf"{_FIELD}(?:;{_FIELD})*+"

# Patterns for splitting a file: everything through the end of the header, and any number of complete records.
HEADER_PATTERN = rf"{_LINE_END}*+{_ANY_RECORD}{_LINE_END}"
RECORDS_PATTERN = rf'(?:[^"\n]*+\n|{_ANY_RECORD}{_LINE_END})*+'


def with_header(files: DataFrame, content_col: str) -> DataFrame:
    """Replace the binary column with decoded `text`, and add its `size` and `header` (the first record's fields)."""
    files = with_computed_column(
        files, "size", zeroifnull(length(content_col)).cast("bigint")
    )
    files = with_computed_column(files, "text", decode(content_col, "ISO-8859-1")).drop(
        content_col
    )
    first_record = regexp_extract(
        "text", rf"\A{_LINE_END}*+({_ANY_RECORD}){_RECORD_END}", 1
    )
    return with_computed_column(
        with_computed_column(files, "_first", first_record),
        "header",
        _split_fields(col("_first")),
    ).drop("_first")


def with_records(files: DataFrame) -> DataFrame:
    """Replace `text` with the file's data `records`, record count `linhas` and parse error `fault`.

    A valid file has a null `fault`, and a malformed one has no records. Filters on `header` run
    before this step, so only matching files are fully parsed. `records_before` defaults to 0;
    callers that read a file in splits set it so that record numbers are continuous across the file.
    """
    # Split and validate the records in a single pass. At the first malformed record, the last regex
    # alternative consumes the rest of the file and leaves an empty string at the end of the array.
    pattern = concat(
        lit(rf"{_RECORD_START}(?:({_FIELD}(?:;{_FIELD}){{0,"),
        (array_size("header") - 1).cast("string"),
        lit(rf"}}+){_RECORD_END}|(?s:.++))"),
    )
    files = with_computed_column(files, "_all", regexp_extract_all("text", pattern, 1))
    last_record = try_element_at("_all", lit(-1))
    quotes_balanced = col("text").rlike(rf"\A(?:{_ANY_RECORD}{_RECORD_END})*+\z")
    parse_error = when(last_record.isNull(), NO_HEADER).when(
        last_record == "",
        when(quotes_balanced, TOO_MANY_FIELDS).otherwise(UNCLOSED_QUOTE),
    )
    record_count = when(last_record != "", array_size("_all") - 1).otherwise(0)
    columns = {
        "fault": parse_error,
        "linhas": record_count.cast("bigint"),
        "records": F.slice("_all", 2, record_count),
    }
    return files.withColumns(columns | {"records_before": lit(0).cast("bigint")}).drop(
        "text", "_all"
    )


def is_data_column(cell: Column) -> Column:
    """Return false for header cells produced by a trailing ';' or an exported row index."""
    return is_not_blank(cell) & ~trim(cell).startswith("Unnamed")


def explode_records(
    files: DataFrame,
    columns: Sequence[str],
    metadata_cols: Sequence[Column],
    keep_further: bool = False,
) -> DataFrame:
    """Return one row per data record with `columns`, its file's `metadata_cols` and RECORD_NUMBER.

    Columns are matched by sanitised header name; for duplicate names, the first occurrence is used.
    With `keep_further`, any extra named columns are appended, which triggers an eager scan of the
    headers. Names that collide with a metadata or lineage column are wrapped in underscores.
    """
    files = with_computed_column(files, "_names", transform("header", _column_name))
    extra_columns = _collect_extra_column_names(files, columns) if keep_further else []
    data_columns = [*columns, *extra_columns]
    metadata_names = files.select(*metadata_cols).columns
    positions = transform(
        lit(data_columns), lambda name: array_position("_names", name).cast("int") - 1
    )
    files = files.select(
        *metadata_cols, positions.alias("_places"), "records_before", "records", "size"
    )

    records = explode_evenly(files, "records", RECORD_NUMBER, "size")
    records = records.withColumn(
        RECORD_NUMBER, col("records_before") + col(RECORD_NUMBER)
    )
    records = with_computed_column(records, "_fields", _split_fields(col("records")))
    values = [
        nullif(get("_fields", get("_places", index)), lit("")).alias(
            _escape_column_name(name) if name in (*metadata_names, ROW_ID) else name
        )
        for index, name in enumerate(data_columns)
    ]
    return records.select(
        *values[: len(columns)], *metadata_names, RECORD_NUMBER, *values[len(columns) :]
    )


def with_derived_columns(
    records: DataFrame, derived: Mapping[str, Column]
) -> DataFrame:
    """Add derived columns to the output of `explode_records`, renaming any extra column whose name collides."""
    return records.withColumnsRenamed(
        {name: _escape_column_name(name) for name in derived}
    ).withColumns(dict(derived))


def get_header_name(column: str) -> str:
    """Return an extra column's sanitised header name, removing any underscores added to escape it."""
    return column[1:-1] if column == _escape_column_name(column[1:-1]) else column


def _escape_column_name(name: str) -> str:
    return f"_{name}_"


def _split_fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(
        concat(record, lit(";")), lit(rf'((?:"{_QUOTED_CONTENT}")?+[^;]*+);'), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ";")
    )


def _unquote(field: Column) -> Column:
    """Unquote a field, keeping any text after the closing quote, as spreadsheet programs do."""
    pattern = rf'(?s)\A"({_QUOTED_CONTENT})"(.*+)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(unescaped, regexp_extract(field, pattern, 2))
    ).otherwise(field)


def _column_name(cell: Column) -> Column:
    return when(is_data_column(cell), sanitised_name(cell)).otherwise("")


def _collect_extra_column_names(
    files: DataFrame, known_columns: Sequence[str]
) -> list[str]:
    """Return the sorted column names not in `known_columns`, ignoring files with no records."""
    extra_names = array_except("_names", lit(["", *known_columns]))
    names = files.filter((array_size(extra_names) > 0) & (col("linhas") > 0)).select(
        explode(extra_names)
    )
    return sorted(name for (name,) in names.distinct().collect())
