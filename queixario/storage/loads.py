"""Versioned writes that replace Parquet tables or partitions without deleting files.

Spark's overwrite modes delete the output of earlier runs, which this library never does. Instead, each
write goes to a new `_load=<number>` directory and is committed once Spark writes its `_SUCCESS` marker.
An interrupted job leaves the table unchanged. Concurrent writers to a table are not supported.

Each load's metadata lists the partitions retained from earlier loads, so readers only need the latest
load's metadata.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from queixario.storage.folders import SharedPath

_LOAD_PREFIX = "_load="
_LAYOUT_PREFIX = "_layout-"


@dataclass(frozen=True)
class StoredTable:
    """Metadata for a table snapshot.

    `holders` maps each partition path to the load that last wrote it. An unpartitioned table has the single path ''.
    """

    schema: StructType
    partition_by: list[str]
    root: SharedPath
    holders: dict[str, str]
    newest_load: SharedPath

    @property
    def folders(self) -> dict[str, str]:
        return {
            path: str(self.root / load_name / path)
            for path, load_name in self.holders.items()
        }


def find_latest_completed_load(table_dir: SharedPath) -> SharedPath | None:
    return next(
        (
            path
            for path in reversed(table_dir.children(_LOAD_PREFIX))
            if (path / "_SUCCESS").exists()
        ),
        None,
    )


def read_table_metadata(table_dir: SharedPath) -> StoredTable | None:
    load_dir = find_latest_completed_load(table_dir)
    if load_dir is None:
        return None
    layout = json.loads(load_dir.children(_LAYOUT_PREFIX)[-1].read_text())
    written_paths = load_dir.matching([f"{name}=*" for name in layout["partition_by"]])
    load_by_path = layout["kept"] | dict.fromkeys(written_paths, load_dir.name)
    return StoredTable(
        StructType.fromJson(layout["schema"]),
        layout["partition_by"],
        table_dir,
        load_by_path,
        load_dir,
    )


def get_next_load_path(table_dir: SharedPath) -> SharedPath:
    return table_dir.next_numbered(_LOAD_PREFIX)


def write_load(
    load_dir: SharedPath,
    df: DataFrame,
    partition_by: Sequence[str],
    kept: Mapping[str, str],
) -> None:
    # Store the schema because an empty partitioned table has no Parquet file to infer it from.
    layout = {
        "schema": df.schema.jsonValue(),
        "partition_by": partition_by,
        "kept": kept,
    }
    load_dir.next_numbered(_LAYOUT_PREFIX).write_text(json.dumps(layout))
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.partitionBy(*partition_by).mode("append").parquet(str(load_dir))
