"""Read and write guarantees of input tables, persisted outputs, scratch storage and catalog tables."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from threading import Barrier
from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from daybook.errors import ConcurrentWriteError, SettingsError
from daybook.sources import files, stored
from daybook.sources.catalog import recreate_table
from daybook.sources.change_log import ChangeLog, difference
from daybook.sources.scratch import (
    discarding_intermediates,
    materialize,
    scratch_folder,
)
from daybook.sources.stored import DatePartitionedTable, Release, SnapshotTable
from daybook.sources.tables import read_table
from tests.build import Stop, parse_ts, make_df, collect_sorted, inject_failure

SCHEMA = "day date, key int, value string"
MONDAY = date(2025, 7, 7)
TUESDAY = date(2025, 7, 8)


def test_int32_ids_and_timezone_aware_timestamps_are_read_with_declared_schema(
    spark, folder, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    int32_ids = pa.array([1], pa.int32())
    events = pa.table(
        {
            "id": int32_ids,
            "id_user": int32_ids,
            "action": ["open"],
            "date_action": [parse_ts("2025-07-07 12:00+02:00")],
        }
    )
    pq.write_table(events, f"{folder}/users_sessions.parquet")
    assert collect_sorted(read_table(spark, folder, "users_sessions")) == [
        (1, 1, "open", datetime(2025, 7, 7, 10))
    ]


def test_list_names_preserves_special_characters_and_skips_hidden_entries(
    spark, tmp_path
):
    names = [
        "a, b",
        "base=%2F",
        "line\nbreak",
        "back\\slash",
        "what?#",
        " é😀 ",
        "_kept",
    ]
    for name in [*names, ".hidden"]:
        (tmp_path / name).mkdir()
    assert files.list_names(spark, str(tmp_path)) == sorted(names)
    assert (
        files.list_names(spark, f"{tmp_path}/_kept")
        == files.list_names(spark, f"{tmp_path}/absent")
        == []
    )


def test_failed_write_preserves_previous_snapshot(spark, folder, monkeypatch):
    table = SnapshotTable(spark, folder)
    table.publish(spark.range(2))
    with pytest.raises(PySparkException):
        table.publish(table.read().filter(F.assert_true(F.col("id") < 1).isNull()))
    inject_failure(monkeypatch, files, "move")
    with pytest.raises(Stop):
        table.publish(spark.range(5))
    assert collect_sorted(SnapshotTable(spark, folder).read()) == [(0,), (1,)]


def test_readers_have_snapshot_isolation(spark, folder):
    table = SnapshotTable(spark, folder)
    old_snapshot = table.publish(spark.range(1))
    table.publish(old_snapshot.select(F.col("id") + 1).toDF("id"))
    assert (collect_sorted(old_snapshot), collect_sorted(table.read())) == (
        [(0,)],
        [(1,)],
    )


def test_concurrent_write_is_rejected(spark, folder):
    first_writer = SnapshotTable(spark, folder)
    second_writer = SnapshotTable(spark, folder)
    first_writer.publish(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.publish(spark.range(2))
    assert SnapshotTable(spark, folder).read().count() == 1


def test_exactly_one_concurrent_create_succeeds_even_if_rename_overwrites(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(
        files, "move", lambda _, source, target: os.replace(source, target)
    )
    start_barrier = Barrier(3)

    def try_create(path, text):
        start_barrier.wait()
        try:
            files.create_text(spark, path, text)
        except FileExistsError:
            return None
        return text

    with ThreadPoolExecutor(3) as pool:
        for path in (f"{folder}/{i}.json" for i in range(5)):
            assert list(filter(None, pool.map(try_create, [path] * 3, "abc"))) == [
                files.read_text(spark, path)
            ]


def test_interrupted_commit_is_recovered_and_later_writes_succeed(
    spark, folder, monkeypatch
):
    inject_failure(monkeypatch, files, "write_text", call=2)
    with pytest.raises(Stop):
        Release(spark, folder).publish(
            {"rates": spark.range(1), "users": spark.range(1)}
        )
    assert Release(spark, folder).read() == {}
    with pytest.raises(ConcurrentWriteError):
        Release(spark, folder).publish(
            {"rates": spark.range(2), "users": spark.range(2)}
        )
    assert [df.count() for df in Release(spark, folder).read().values()] == [1, 1]
    assert (
        Release(spark, folder).publish({"rates": spark.range(3)})["rates"].count() == 3
    )


def test_quarantine_appends_only_new_rows_and_compacts_folders(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_SETTLED_FOLDERS", 2)
    table = SnapshotTable(spark, folder)
    table.include(spark.range(0))
    assert table.read().isEmpty()
    table.include(spark.range(2).union(spark.range(2)))
    initial_files = set(table.read().inputFiles())
    for end in (3, 4):
        table.include(spark.range(end))
    assert collect_sorted(table.read()) == [(0,), (1,), (2,), (3,)]
    assert initial_files < set(table.read().inputFiles())
    assert len(set(map(os.path.dirname, table.read().inputFiles()))) == 2


def test_change_log_nets_out_retractions_and_drops_them_on_compaction(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_FOLDERS_PER_DATE", 3)
    log = ChangeLog(spark, folder, SCHEMA, "day")
    for value in "abac":
        log.change(
            difference(
                log.read(),
                make_df(spark, SCHEMA, [(MONDAY, 1, value), (MONDAY, 2, None)]),
            )
        )
        assert collect_sorted(log.read()) == [(MONDAY, 1, value), (MONDAY, 2, None)]
    assert log.table.read().count() == 2


def test_upsert_rewrites_only_affected_partitions(spark, folder):
    table = DatePartitionedTable(spark, folder, SCHEMA, "day")
    table.append(
        make_df(
            spark, SCHEMA, [(MONDAY, 1, "a"), (TUESDAY, 1, "a"), (TUESDAY, 2, "a")]
        ),
        {"step": 1},
    )
    monday_files = table.read([MONDAY]).inputFiles()
    table.upsert(
        make_df(spark, SCHEMA, [(TUESDAY, 2, "b"), (TUESDAY, 3, "b")]), ["day", "key"]
    )

    reopened = DatePartitionedTable(spark, folder, SCHEMA, "day")
    assert collect_sorted(reopened.read()) == [
        (MONDAY, 1, "a"),
        (TUESDAY, 1, "a"),
        (TUESDAY, 2, "b"),
        (TUESDAY, 3, "b"),
    ]
    assert reopened.read([MONDAY]).inputFiles() == monday_files
    assert reopened.progress == {"step": 1}


def test_replace_with_empty_dataframe_removes_partition(spark, folder):
    table = DatePartitionedTable(spark, folder, SCHEMA, "day")
    table.append(make_df(spark, SCHEMA, [(MONDAY, 1, "a"), (TUESDAY, 1, "a")]))
    table.replace([MONDAY], make_df(spark, SCHEMA, []))
    assert table.dates == [TUESDAY]


def test_superseded_folders_exclude_live_partitions_and_in_progress_writes(
    spark, folder
):
    table = DatePartitionedTable(spark, folder, SCHEMA, "day")
    table.append(make_df(spark, SCHEMA, [(MONDAY, 1, "a"), (TUESDAY, 1, "a")]))
    for value in "bc":
        table.replace([TUESDAY], make_df(spark, SCHEMA, [(TUESDAY, 1, value)]))
    os.mkdir(f"{folder}/write=4-running")
    (superseded,) = table.superseded_folders()
    assert superseded.startswith(f"{folder}/write=2-")


def test_repeated_appends_compact_small_files(spark, folder, monkeypatch):
    monkeypatch.setattr(stored, "MAX_FOLDERS_PER_DATE", 2)
    table = DatePartitionedTable(spark, folder, SCHEMA, "day")
    for key in range(5):
        table.append(make_df(spark, SCHEMA, [(MONDAY, key, "a")]))
    assert collect_sorted(table.read(), "key") == [(key,) for key in range(5)]
    assert len(table.read().inputFiles()) <= 2


def test_cleanup_deletes_only_intermediates_created_inside_context(spark):
    retained_df = materialize(spark.range(1), "kept")
    with discarding_intermediates(spark):
        path = urlsplit(materialize(spark.range(1), "dropped").inputFiles()[0]).path
        assert os.path.exists(path)
    assert not os.path.exists(path)
    assert retained_df.count() == 1


def test_scratch_folder_uses_checkpoint_dir_or_falls_back_to_warehouse():
    context = SimpleNamespace(applicationId="app", getCheckpointDir=lambda: None)
    without_checkpoint = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:///tables"}, sparkContext=context
    )
    assert scratch_folder(without_checkpoint, "work").startswith(
        "hdfs:///tables/scratch/daybook-app/work-"
    )
    with_checkpoint = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert scratch_folder(with_checkpoint, "work").startswith(
        "hdfs:///shared/daybook-app/work-"
    )


def test_recreate_table_does_not_drop_managed_table(spark, folder):
    spark.range(3).write.saveAsTable("default.precious")
    with pytest.raises(SettingsError):
        recreate_table(spark, "default.precious", "id bigint", folder)
    assert spark.table("default.precious").count() == 3
