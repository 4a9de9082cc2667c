"""List and read a folder tree on the executors.

Spark's file sources collect the whole listing on the driver, and skip empty files and names that
start with '_' or '.'. A manually populated folder contains such files, and each must be accounted for.
Tasks therefore use Arrow's file systems, so the folder must be mounted on all nodes or be on HDFS,
S3, GCS or Azure.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import cache, partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    get,
    greatest,
    lag,
    last,
    lit,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from queixario.operators.columns import union_by_name
from queixario.shipping import ship_package
from queixario.storage.folders import SharedPath
from queixario.storage.scratch import Scratch, materialised

_ENTRY_SCHEMA = "path string, is_folder boolean, tamanho long, modified timestamp"
_RANGE_SCAN_SCHEMA = (
    "head long, last_ends array<long>, ends_quoted array<int>, problem string"
)
_ENTRIES_PER_BATCH = 10_000
_MAX_RECORD_BYTES = 2**28
_RECORD_TOO_LONG = f"no record ends within {_MAX_RECORD_BYTES} bytes"
_LOOK_AHEAD_BYTES = 2**16
_REST_OF_LINE = re.compile(rb"[^\n]*+\n")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively, one level per job, with `path`, `tamanho` and `received_at` (modification time)."""
    root = SharedPath(spark, folder).absolute()
    if not root.exists():
        raise FileNotFoundError(folder)
    folders_df = spark.range(1).select(lit(str(root)).alias("path"))
    files_by_level = []
    with Scratch(spark) as scratch:
        while not folders_df.isEmpty():
            entries_df = scratch.store(
                _flat_map(
                    _spread(folders_df),
                    _list_entries,
                    _ENTRY_SCHEMA,
                    _ENTRIES_PER_BATCH,
                )
            )
            folders_df = entries_df.where("is_folder").select("path")
            files_by_level.append(entries_df.where("NOT is_folder"))
        received_at = col("modified").cast("timestamp_ntz").alias("received_at")
        return materialised(
            union_by_name(files_by_level).select("path", "tamanho", received_at)
        )


def as_single_splits(files_df: DataFrame) -> DataFrame:
    """Represent each listed file as a single split."""
    split_columns = {
        "head": lit(0),
        "start": lit(0),
        "end": col("tamanho"),
        "problem": lit(None).cast("string"),
    }
    return files_df.withColumns(split_columns)


def split_files(
    files_df: DataFrame, header: str, records: str, split_bytes: int
) -> DataFrame:
    """Split each listed file at record boundaries into byte ranges from `start` to `end`.

    The `header` regex matches the first record, and `records` any number of complete records. To read a split,
    prepend the first `head` bytes of its file. A file that cannot be split yields a row with the error in `problem`.

    A line either starts a record or continues a quoted field. Byte ranges are scanned in parallel for both cases,
    then a window over the results resolves each range's actual quote state.
    """
    size = col("tamanho")
    offsets = sequence(lit(0), greatest(size - 1, lit(0)), lit(split_bytes))
    ranges_df = files_df.withColumn("offset", explode(offsets))
    scan = partial(
        _scan_range,
        re.compile(header.encode()),
        re.compile(records.encode()),
        split_bytes,
    )
    ranges_df = _flat_map(
        _spread(ranges_df),
        scan,
        f"{ranges_df.schema.toDDL()}, {_RANGE_SCAN_SCHEMA}",
        _ENTRIES_PER_BATCH,
    )

    file_window = Window.partitionBy("path")
    ordered_window = file_window.orderBy("offset")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    # A range preserves the quote state, flips it, or resets it to a fixed value. Only flips since the last reset count.
    end_state_if_unquoted = col("ends_quoted")[0]
    end_state_if_quoted = col("ends_quoted")[1]
    ranges_df = ranges_df.withColumn(
        "flips",
        count_if(end_state_if_unquoted > end_state_if_quoted).over(preceding_window),
    )
    base_state = last(
        when(
            end_state_if_unquoted == end_state_if_quoted,
            end_state_if_unquoted - col("flips"),
        ),
        ignorenulls=True,
    ).over(preceding_window)
    starts_quoted = ((zeroifnull(base_state) + col("flips")) % 2).cast("int")
    is_last = col("offset") + split_bytes >= size
    end = when(is_last, size).otherwise(get("last_ends", starts_quoted))
    ranges_df = ranges_df.withColumns(
        {
            "end": end,
            "head": F.max("head").over(file_window),
            "problem": F.max("problem").over(file_window),
        }
    )

    splits_df = ranges_df.where(is_last | col("end").between(col("head"), size - 1))
    splits_df = splits_df.withColumn(
        "start", lag("end", default=0).over(ordered_window)
    )
    # Both the first and the last record of a split can extend beyond its byte range.
    is_oversized = col("end") - col("start") > split_bytes + 2 * _MAX_RECORD_BYTES
    return splits_df.select(
        *files_df.columns,
        when(col("start") == 0, 0).otherwise(col("head")).alias("head"),
        "start",
        when(is_oversized, col("start")).otherwise(col("end")).alias("end"),
        coalesce("problem", when(is_oversized, _RECORD_TOO_LONG)).alias("problem"),
    )


def with_content(splits_df: DataFrame) -> DataFrame:
    """Add the `content` of each split. If the read fails, `content` is empty and `problem` holds the error."""
    return _flat_map(
        _spread(splits_df),
        _read_split,
        f"{splits_df.schema.toDDL()}, content binary",
        rows_per_batch=1,
    )


def _spread(rows: DataFrame) -> DataFrame:
    """Repartition to a fixed count so AQE does not coalesce partitions: rows are tiny but expensive to process."""
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *rows.columns
    )


def _flat_map(
    rows: DataFrame,
    function: Callable[[dict], Iterable[dict]],
    schema_ddl: str,
    rows_per_batch: int,
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl).toNullable()

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in function(row)
        )
        while batch_rows := list(islice(results, rows_per_batch)):
            yield pa.RecordBatch.from_pylist(batch_rows, to_arrow_schema(schema))

    ship_package(rows.sparkSession)
    return rows.mapInArrow(map_batches, schema)


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    scheme, host, uri_path = re.fullmatch(
        r"(?s)([^:]+):(?://([^/]*))?(.*)", path
    ).groups("")
    file_system, bucket = _get_file_system("s3" if scheme == "s3a" else scheme, host)
    return file_system, bucket.rstrip("/") + uri_path


@cache
def _get_file_system(scheme: str, host: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{scheme}://{host}/")


def _list_entries(folder: dict) -> Iterator[dict]:
    file_system, location = _resolve_path(folder["path"])
    for entry in file_system.get_file_info(fs.FileSelector(location)):
        yield {
            "path": f"{folder['path']}/{entry.base_name}",
            "is_folder": entry.type == fs.FileType.Directory,
            "tamanho": entry.size or 0,
            "modified": entry.mtime or datetime.fromtimestamp(0, UTC),
        }


def _scan_range(
    header: re.Pattern[bytes], records: re.Pattern[bytes], length: int, part: dict
) -> Iterator[dict]:
    """Scan the lines starting in a byte range for the last record boundary, if any, and the final quote state.

    Both are reported for an unquoted and a quoted initial state. The first range also reports the header length.
    """
    file_system, location = _resolve_path(part["path"])
    offset, size = part["offset"], part["tamanho"]
    scan_result = {"last_ends": [None, None], "ends_quoted": [0, 1]}
    try:
        with file_system.open_input_file(location) as source:
            # A line starts in the range if the line break before it is at most one byte earlier.
            start, stop = max(offset - 1, 0), max(min(offset + length, size) - 1, 0)
            lines = source.read_at(stop - start, start)
            if offset:
                skipped, line_break, lines = lines.partition(b"\n")
                start += len(skipped) + 1
            else:
                scan_result["head"] = len(_read_match(source, header, 0, size))
            if not offset or line_break:
                lines += _read_match(source, _REST_OF_LINE, stop, size)
    except OSError as error:
        scan_result["problem"] = str(error)
    else:
        matched_lengths = [
            records.match(quote + lines).end() - len(quote) for quote in (b"", b'"')
        ]
        scan_result["last_ends"] = [
            start + num_bytes if num_bytes > 0 else None
            for num_bytes in matched_lengths
        ]
        scan_result["ends_quoted"] = [
            int(num_bytes < len(lines)) for num_bytes in matched_lengths
        ]
    yield part | scan_result


def _read_match(
    source: pa.NativeFile, pattern: re.Pattern[bytes], start: int, size: int
) -> bytes:
    """Return the bytes that match the pattern at `start`, or the rest of the file if there is no match."""
    buffer = b""
    while block := source.read_at(
        min(max(_LOOK_AHEAD_BYTES, len(buffer)), size - start - len(buffer)),
        start + len(buffer),
    ):
        buffer += block
        if match := pattern.match(buffer):
            return match.group()
        if len(buffer) >= _MAX_RECORD_BYTES:
            raise OSError(_RECORD_TOO_LONG)
    return buffer


def _read_split(piece: dict) -> Iterator[dict]:
    file_system, location = _resolve_path(piece["path"])
    try:
        with file_system.open_input_file(location) as source:
            content = source.read(piece["head"]) + source.read_at(
                piece["end"] - piece["start"], piece["start"]
            )
    except OSError as error:
        yield piece | {"content": b"", "problem": str(error)}
    else:
        yield piece | {"content": content}
