"""Tests for versioned tables, upserts, compaction and the shared scratch directory."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loadbay.errors import CheckFailed, ConcurrentWriteError, JobError
from loadbay.operators import joins
from loadbay.session import preferring
from loadbay.sinks import workspace
from loadbay.sinks.compaction import compact, compact_small_folders
from loadbay.sinks.upsert import upsert
from loadbay.sinks.versioned import VersionedTable
from tests.support import (
    SimulatedCrash,
    assert_rows,
    get_parquet_mtimes,
    make_df,
    to_row_multiset,
)

SCHEMA = "key int, version int, part string"


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: VersionedTable(spark, str(tmp_path), SCHEMA, "part")


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


def test_rows_and_watermark_are_committed_together(open_table, rows):
    assert_rows(open_table().read(), [])
    open_table().append(rows((1, 1, "a/b=c %41"), (2, 1, None)), mark=5)
    table = open_table()
    assert table.partitions() == {"a/b=c %41", None}
    assert_rows(table.read([None]), [(2, 1, None)])
    assert table.has_reached(5) and not table.has_reached(6)


def test_interrupted_write_preserves_last_committed_state(
    open_table, rows, stop_before
):
    open_table().append(rows((1, 1, "a")), mark=1)
    stop_before(lambda number: True)
    with pytest.raises(SimulatedCrash):
        open_table().overwrite(rows((2, 1, "a")), mark=2)
    table = open_table()
    assert_rows(table.read(), [(1, 1, "a")])
    assert table.mark == 1 and len(table.leftover_folders()) == 1


def test_stale_writer_raises_concurrent_write_error(open_table, rows):
    first, second = open_table(), open_table()
    first.append(rows((1, 1, "a")))
    with pytest.raises(ConcurrentWriteError):
        second.append(rows((2, 1, "a")))
    assert_rows(open_table().read(), [(1, 1, "a")])


def test_purge_deletes_only_superseded_files_from_current_run(
    open_table, rows, tmp_path
):
    open_table().append(rows((1, 1, "earlier")))
    table = open_table()
    table.overwrite(rows((1, 2, "own")))
    table.overwrite(rows((1, 3, "current")))
    table.purge_own_retired()
    assert {path.parent.name for path in get_parquet_mtimes(tmp_path)} == {
        "part=earlier",
        "part=current",
    }
    assert [Path(folder).name for folder in table.leftover_folders()] == [
        "part=earlier"
    ]


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_upsert_rewrites_only_affected_partitions(
    open_table, rows, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    table = open_table()
    initial = rows((1, 5, "emptied"), (2, 5, "quiet"), (3, 5, None), (None, 5, None))
    upsert(table, initial, ["key"], "version")
    unaffected_files = table.read(["quiet"]).inputFiles()

    changes = rows((1, 6, None), (2, 4, "outdated"), (4, 1, "new"), (None, 6, "new"))
    assert upsert(table, changes, ["key"], "version") == {"emptied", None, "new"}
    expected = [
        (1, 6, None),
        (2, 5, "quiet"),
        (3, 5, None),
        (4, 1, "new"),
        (None, 6, "new"),
    ]
    assert_rows(table.read(), expected)
    assert table.partitions() == {"quiet", None, "new"}
    assert table.read(["quiet"]).inputFiles() == unaffected_files
    assert upsert(table, changes, ["key"], "version") == set()


def make_small_files_df(spark):
    keys = spark.range(0, 30_000, 1, 12).select(F.hash("id").alias("key"))
    return keys.withColumns({"version": F.lit(1), "part": F.lit("a")})


def test_compaction_targets_file_size_and_preserves_rows(spark, open_table):
    table = open_table()
    table.append(make_small_files_df(spark))
    _, total_bytes = table.size("a")
    assert compact(table, file_bytes=total_bytes // 3) == {"a"}
    assert table.size("a")[0] in (2, 3)
    assert_rows(table.read(), to_row_multiset(make_small_files_df(spark)))
    assert compact(table, file_bytes=total_bytes // 3) == set()


def test_compaction_skips_files_at_target_size(spark, open_table, rows):
    table = open_table()
    table.append(make_small_files_df(spark).coalesce(1))
    (large_file,), (_, total_bytes) = table.read().inputFiles(), table.size("a")
    for key in range(2):
        table.append(rows((key, 1, "a")))
    assert compact(table, file_bytes=total_bytes) == {"a"}
    assert large_file in table.read().inputFiles() and table.size("a")[0] == 2


def test_compaction_bounds_folder_count_and_write_amplification(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    rewritten = []
    for batch in range(100):
        table.append(spark.range(1000 * batch, 1000 * (batch + 1), 1, 1), mark=batch)
        compact_small_folders(
            table, lambda df: rewritten.append(df.count()) or df.coalesce(1)
        )
        table.purge_own_retired()
        assert len(list((tmp_path / "data").iterdir())) <= 12
    reopened = VersionedTable(spark, str(tmp_path), "id bigint")
    assert_rows(reopened.read(), zip(range(100_000)))
    assert reopened.mark == 99 and sum(rewritten) <= 3 * 100_000


def test_compacting_unpartitioned_table_preserves_watermark(spark, rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for batch in range(3):
        table.append(rows((batch, 1, None)), mark=batch)
    compact(table)
    assert_rows(table.read().select("key"), zip(range(3)))
    assert len(get_parquet_mtimes(tmp_path)) == 1 and table.mark == 2


def test_compaction_keeps_original_files_on_data_loss(spark, open_table, monkeypatch):
    table = open_table()
    table.append(make_small_files_df(spark))
    original_replace = table.replace_folders

    def replace_with_data_loss(df, *args, **kwargs):
        original_replace(df.filter("key > 0"), *args, **kwargs)

    monkeypatch.setattr(table, "replace_folders", replace_with_data_loss)
    with pytest.raises(CheckFailed):
        compact(table)
    assert open_table().read().count() == 30_000


def test_materialise_writes_to_configured_checkpoint_dir(spark):
    materialised = workspace.materialise(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialised.inputFiles()
    )


def test_cluster_requires_shared_scratch_directory(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(JobError, match="all executors share"):
        workspace.new_scratch_path(spark, "anything")


def test_scratch_space_deletes_only_files_created_in_scope(spark):
    outside = workspace.materialise(spark.range(3), "outside")
    with workspace.scratch_space(spark):
        inside = workspace.materialise(spark.range(3), "inside")
        file = Path(inside.inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.exists()
    assert outside.count() == 3


def test_preferred_settings_respect_explicit_config_and_reset_on_exit(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with preferring(spark, {explicit_key: "99", unset_key: "99"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == ("4", "99")
    assert spark.conf.get(unset_key, None) is None
