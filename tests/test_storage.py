import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from queixario.storage import scratch
from queixario.storage.folders import SharedPath
from queixario.storage.partitions import Partitions
from queixario.storage.warehouse import MissingTableError, Warehouse
from tests.support import assert_same_rows

PERIOD = ("ano", "trimestre")
ROWS = [(2024, 1, "a"), (2024, 2, "b"), (None, 1, "c"), (7, 99, "d")]


def make_quarters_df(spark, rows):
    return spark.createDataFrame(rows, "ano int, trimestre int, name string")


def test_replace_overwrites_rows_and_schema_but_preserves_earlier_snapshot(
    spark, warehouse
):
    original_df = warehouse.replace("gold_t", spark.range(2))
    updated_df = warehouse.replace(
        "gold_t", original_df.select(col("id").cast("string").alias("text"))
    )
    assert updated_df.dtypes == [("text", "string")]
    assert_same_rows(updated_df, [("0",), ("1",)])
    assert_same_rows(original_df, [(0,), (1,)])


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    failing_df = spark.range(8).select(
        when(col("id") == 7, raise_error("stop")).otherwise(1).alias("id")
    )
    warehouse.replace("gold_kept", spark.range(1))
    for table in ("gold_kept", "gold_new"):
        with pytest.raises(PySparkException):
            warehouse.replace(table, failing_df)
    assert warehouse.tables() == ["gold_kept"]
    assert_same_rows(warehouse.read("gold_kept"), [(0,)])
    with pytest.raises(MissingTableError):
        warehouse.read("gold_new")


def test_replace_partitions_preserves_other_files_and_can_empty_a_partition(
    spark, warehouse
):
    files_before = set(
        warehouse.replace(
            "gold_t", make_quarters_df(spark, ROWS), partition_by=PERIOD
        ).inputFiles()
    )
    affected_partitions = Partitions.present_in(
        make_quarters_df(spark, ROWS[1:3]), PERIOD
    )
    warehouse.replace_partitions(
        "gold_t", make_quarters_df(spark, [(None, 1, "e")]), affected_partitions
    )
    assert_same_rows(warehouse.read("gold_t"), [ROWS[0], ROWS[3], (None, 1, "e")])
    assert_same_rows(warehouse.read("gold_t", affected_partitions), [(None, 1, "e")])
    assert len(files_before & set(warehouse.read("gold_t").inputFiles())) == 2


def test_read_opens_one_metadata_file_after_multiple_updates(
    spark, warehouse, monkeypatch
):
    warehouse.replace("gold_t", make_quarters_df(spark, ROWS), partition_by=PERIOD)
    for quarter in (1, 2, 3):
        update_df = make_quarters_df(spark, [(2024, quarter, "e")])
        warehouse.replace_partitions(
            "gold_t", update_df, Partitions.present_in(update_df, PERIOD)
        )
    opened_paths, read_text = [], SharedPath.read_text
    monkeypatch.setattr(
        SharedPath,
        "read_text",
        lambda path: opened_paths.append(path) or read_text(path),
    )
    assert_same_rows(
        warehouse.read("gold_t"),
        [(2024, 1, "e"), (2024, 2, "e"), (2024, 3, "e"), *ROWS[2:]],
    )
    assert len(opened_paths) == 1


def test_unpartitioned_table_is_partitioned_on_first_update(spark, warehouse):
    warehouse.replace("gold_t", make_quarters_df(spark, ROWS))
    update_df = make_quarters_df(spark, [(2024, 1, "e")])
    affected_partitions = Partitions.present_in(update_df, PERIOD)
    assert_same_rows(warehouse.read("gold_t", affected_partitions), ROWS[:1])
    warehouse.replace_partitions("gold_t", update_df, affected_partitions)
    assert_same_rows(warehouse.read("gold_t"), [(2024, 1, "e"), *ROWS[1:]])


def test_period_filter_prunes_partitions_in_warehouse_and_catalog_reads(
    spark, tmp_path, capsys
):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"), catalog_prefix="pruned")
    warehouse.replace("gold_t", make_quarters_df(spark, ROWS), partition_by=PERIOD)
    update_df = make_quarters_df(spark, [(2024, 1, "e")])
    warehouse.replace_partitions(
        "gold_t", update_df, Partitions.present_in(update_df, PERIOD)
    )
    for df in (warehouse.read("gold_t"), spark.table("pruned_gold.gold_t")):
        df.filter("ano = 2024").explain("formatted")
        assert re.search(r"PartitionFilters: .*ano#\d+ = 2024", capsys.readouterr().out)
        assert_same_rows(df.filter("ano = 2024").select("name"), [("e",), ("b",)])


def make_load_df(ids_df, load_time=0):
    return ids_df.selectExpr(
        "id",
        "2024 AS ano",
        "int(id % 2) AS trimestre",
        f"{load_time} AS data_carga",
        "id AS row_id",
    )


def test_reset_hides_all_tables_from_current_and_later_runs(spark, warehouse):
    warehouse.replace("silver_t", spark.range(1))
    warehouse.reset()
    assert warehouse.tables() == Warehouse(spark, str(warehouse.root)).tables() == []


def test_catalog_syncs_on_every_write_without_dropping_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), catalog_prefix="followed")
    warehouse.create_layers()
    table_name = "followed_gold.gold_complaint_ranking"
    warehouse.replace(
        "gold_complaint_ranking",
        make_quarters_df(spark, [(None, 4, "x")]),
        partition_by=PERIOD,
    )
    spark.sql(f"ALTER TABLE {table_name} SET TBLPROPERTIES (mark = 'kept')")
    warehouse.replace(
        "gold_complaint_ranking", make_quarters_df(spark, ROWS), partition_by=PERIOD
    )
    update_df = make_quarters_df(spark, [(2024, 1, "e"), ROWS[2]])
    evolved_df = update_df.withColumn("note", lit("new"))
    warehouse.replace_partitions(
        "gold_complaint_ranking", evolved_df, Partitions.present_in(update_df, PERIOD)
    )

    assert spark.sql(f"SHOW TBLPROPERTIES {table_name} (mark)").first().value == "kept"
    assert_same_rows(
        spark.table(table_name).select(*update_df.columns), [(2024, 1, "e"), *ROWS[1:]]
    )
    assert "ranked" in spark.catalog.getTable(table_name).description
    assert spark.catalog.listColumns(table_name)[-1].description == "Quarter, 1 to 4."
    assert list(warehouse.catalog.schemas()) == [
        "followed_bronze",
        "followed_gold",
        "followed_silver",
    ]
    assert all(warehouse.catalog.schemas().values())

    snapshot_df = warehouse.read("gold_complaint_ranking")
    warehouse.reset()
    assert not spark.catalog.tableExists(table_name)
    assert snapshot_df.count() == len(ROWS)


def test_opening_warehouse_registers_existing_tables_in_catalog(spark, warehouse):
    warehouse.replace("gold_t", make_quarters_df(spark, ROWS), partition_by=PERIOD)
    Warehouse(spark, str(warehouse.root), catalog_prefix="opened")
    assert_same_rows(spark.table("opened_gold.gold_t").select(*PERIOD, "name"), ROWS)


def test_catalog_does_not_drop_a_managed_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), catalog_prefix="taken")
    warehouse.create_layers()
    spark.range(3).write.saveAsTable("taken_gold.gold_t")
    with pytest.raises(ValueError, match="someone else"):
        warehouse.replace("gold_t", spark.range(1))
    assert spark.table("taken_gold.gold_t").count() == 3


def test_staged_data_is_written_to_checkpoint_dir_and_deleted_on_exit(spark):
    with scratch.staged(make_quarters_df(spark, ROWS), "name") as staged_df:
        file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert file.is_relative_to(
            urlparse(str(scratch.get_checkpoint_dir(spark))).path
        )
    assert not file.parents[2].exists()
    assert file.parents[3].exists()


def test_scratch_tables_are_deleted_on_release_or_job_failure(spark):
    with pytest.raises(InterruptedError), scratch.Scratch(spark) as scratch_space:
        first_df = scratch_space.store(spark.range(1))
        second_df = scratch_space.store(spark.range(2))
        files = [
            Path(urlparse(df.inputFiles()[0]).path) for df in (first_df, second_df)
        ]
        scratch_space.release(first_df)
        assert [file.exists() for file in files] == [False, True]
        raise InterruptedError
    assert not files[1].exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
