"""Tests for warehouse table creation, schema evolution and overwrites, including failed writes."""

from __future__ import annotations

from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from batchstar.runtime import new_scratch_path, get_checkpoint_dir
from batchstar.schemas import DIM_HOSPITAL, PATIENT_RAW, Table
from batchstar.sources.folder import is_folder, read_table
from batchstar.sources.scratch import ScratchWarehouse
from batchstar.sources.warehouse import LayoutError, Warehouse
from tests.support import day, make_df, normalise_rows, collect_rows, stay

NOTES = Table("mart", "notes", {"day": "date", "id": "bigint", "text": "string"}, "day")
UNPARTITIONED_NOTES = replace(NOTES, partition_by=None)
ROWS = [(day(1), 1, "a"), (day(1), 2, "b"), (day(2), 1, "c"), (None, 3, "d")]


def populate_table(warehouse, table):
    warehouse.take_over({table: make_df(warehouse.spark, table, ROWS)})
    return warehouse


def reopened(warehouse):
    """Return a warehouse over the same files, simulating a new session without a metastore."""
    return Warehouse(warehouse.spark, warehouse.root, f"{warehouse.prefix}again_")


def with_task_failure(df):
    return df.withColumn("text", F.raise_error("made-up task failure").cast("string"))


def test_replace_partitions_affects_only_written_and_cleared_partitions(
    spark, warehouse
):
    new_df = make_df(spark, NOTES, [(day(1), 9, "z")])
    assert populate_table(warehouse, NOTES).replace_partitions(NOTES, new_df) == 1
    assert collect_rows(warehouse.read(NOTES)) == [(day(1), 9, "z"), *ROWS[2:]]

    assert (
        warehouse.replace_partitions(
            NOTES, new_df.limit(0), clear=[day(1), day(5), None]
        )
        == 0
    )
    assert collect_rows(warehouse.read(NOTES)) == [ROWS[2]]
    assert collect_rows(read_table(spark, warehouse.root, NOTES)) == [ROWS[2]]


def test_replace_keys_upserts_and_deletes_idempotently(spark, warehouse):
    populate_table(warehouse, NOTES)
    new_rows = [(day(1), 1, "changed"), (day(3), 1, "new")]
    keys_df = make_df(
        spark, {"day": "date", "id": "bigint"}, [(day(n), 1) for n in (1, 2, 3)]
    )
    for _ in range(2):
        warehouse.replace_keys(
            NOTES, keys_df, make_df(spark, NOTES, new_rows), [day(1), day(2), day(3)]
        )
        assert collect_rows(warehouse.read(NOTES)) == normalise_rows(
            [*new_rows, ROWS[1], ROWS[3]]
        )


@pytest.mark.parametrize(
    "table", [NOTES, UNPARTITIONED_NOTES], ids=["partitioned", "flat"]
)
def test_rewrite_can_read_target_table_and_preserves_data_on_failure(warehouse, table):
    with pytest.raises(Exception, match="made-up task failure"):
        warehouse.rewrite(
            table, with_task_failure(populate_table(warehouse, table).read(table))
        )
    assert collect_rows(warehouse.read(table)) == ROWS

    assert warehouse.rewrite(table, warehouse.read(table).where("id = 2")) == 1
    assert collect_rows(warehouse.read(table)) == [ROWS[1]]


@pytest.mark.parametrize(
    "restart", [lambda wh: wh, reopened], ids=["retry", "new process"]
)
def test_ensure_completes_rewrite_that_failed_after_truncation(
    warehouse, monkeypatch, restart
):
    overwrite = populate_table(warehouse, UNPARTITIONED_NOTES).overwrite
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up task failure"
    ):
        patch.setattr(
            warehouse,
            "overwrite",
            lambda table, df: overwrite(table, with_task_failure(df)),
        )
        warehouse.rewrite(
            UNPARTITIONED_NOTES, warehouse.read(UNPARTITIONED_NOTES).where("id = 2")
        )
    assert collect_rows(warehouse.read(UNPARTITIONED_NOTES)) == []

    warehouse = restart(warehouse)
    warehouse.ensure(UNPARTITIONED_NOTES)
    assert collect_rows(warehouse.read(UNPARTITIONED_NOTES)) == [ROWS[1]]


def test_added_columns_are_null_for_old_rows_and_old_writers(spark, warehouse):
    evolved_table = replace(
        NOTES, columns={**NOTES.columns, "at": "timestamp_ntz"}, load_time="at"
    )
    populate_table(warehouse, NOTES).ensure(evolved_table)
    warehouse.append(evolved_table, make_df(spark, NOTES, [(day(3), 4, "stamped")]))
    warehouse.append(NOTES, make_df(spark, NOTES, [(day(3), 5, "unaware")]))
    assert warehouse.read(evolved_table).count() == len(ROWS) + 2
    assert collect_rows(
        warehouse.read(evolved_table).where("at IS NOT NULL"), "text"
    ) == [("stamped",)]


def test_sql_insert_populates_load_time(spark, warehouse):
    warehouse.ensure(PATIENT_RAW)
    spark.sql(f"INSERT INTO {warehouse.name(PATIENT_RAW)} (patient_id) VALUES (1)")
    assert warehouse.read(PATIENT_RAW).first().ingested_at is not None


def test_new_session_finds_existing_rows_without_duplicating_them(warehouse):
    reopened_warehouse = populate_table(
        reopened(populate_table(warehouse, NOTES)), NOTES
    )
    assert collect_rows(reopened_warehouse.read(NOTES)) == ROWS


def test_root_path_supports_special_characters(spark, tmp_path):
    root = str(tmp_path / "Ann's files 100%")
    for _ in range(2):
        assert (
            collect_rows(
                populate_table(Warehouse(spark, root, "awkward_"), NOTES).read(NOTES)
            )
            == ROWS
        )


def test_ensure_rejects_incompatible_table_layouts(
    spark, warehouse, tmp_path, sample_dir
):
    populate_table(warehouse, UNPARTITIONED_NOTES)
    with pytest.raises(LayoutError, match="not partitioned as declared"):
        warehouse.ensure(NOTES)
    with pytest.raises(LayoutError, match="another warehouse"):
        Warehouse(spark, str(tmp_path), warehouse.prefix).ensure(UNPARTITIONED_NOTES)
    with pytest.raises(LayoutError, match="one file"):
        Warehouse(spark, sample_dir, "sample_").ensure(DIM_HOSPITAL)


def test_ensure_rejects_unpartitioned_files_for_partitioned_table(spark, awkward_dir):
    with pytest.raises(LayoutError, match="not partitioned as declared"):
        Warehouse(spark, awkward_dir, "loose_").ensure(PATIENT_RAW)


def test_borrowed_table_is_read_only(spark, awkward_dir):
    warehouse = ScratchWarehouse.of(spark, awkward_dir, borrow=[DIM_HOSPITAL])
    warehouse.ensure(DIM_HOSPITAL)
    with pytest.raises(AnalysisException):
        warehouse.append(DIM_HOSPITAL, warehouse.read(DIM_HOSPITAL))


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_warehouse_stores_only_changes_and_can_be_dropped(spark, awkward_dir):
    warehouse = ScratchWarehouse.of(spark, awkward_dir, copy=[PATIENT_RAW])
    source_df = read_table(spark, awkward_dir, PATIENT_RAW)
    new_df = make_df(spark, PATIENT_RAW, [stay(1, batch=10)]).to(source_df.schema)
    warehouse.replace_partitions(PATIENT_RAW, new_df, clear=[day(10), day(11), None])
    unchanged_df = source_df.where(F.col("batch_date") > day(11))
    assert collect_rows(warehouse.read(PATIENT_RAW)) == collect_rows(
        unchanged_df.union(new_df)
    )
    assert collect_rows(read_table(spark, warehouse.root, PATIENT_RAW)) == collect_rows(
        new_df
    )

    warehouse.drop()
    assert not is_folder(spark, warehouse.root) and not source_df.isEmpty()
    assert not spark.catalog.listDatabases(f"{warehouse.prefix}*")
