"""Tests for versioned tables and the shared workspace."""

from pathlib import Path
from unittest.mock import MagicMock
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from roadpace import workspace
from roadpace.plans.catalog import discover_queries
from roadpace.sources.merge_table import MergeTable
from roadpace.sources.tables import read_snapshot, save_snapshot
from roadpace.sources.versions import Versions
from tests.comparing import assert_same_rows


def make_rows_df(spark, *rows):
    return workspace.create_local_df(spark, rows, "part int, key string, value long")


def collect_sorted_rows(table):
    return sorted(tuple(row) for row in table.read().collect())


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), "part")
    table.upsert(make_rows_df(spark, (1, "a", 1), (1, "b", 1), (-2, "c", 1)), ["key"])
    partitions_before = table.partitions
    table.merge(
        make_rows_df(spark, (1, "a", 2), (3, "d", 2)),
        lambda stored_df, changes_df: stored_df.filter("key != 'a'").union(changes_df),
    )

    assert collect_sorted_rows(MergeTable(spark, str(tmp_path))) == [
        (-2, "c", 1),
        (1, "a", 2),
        (1, "b", 1),
        (3, "d", 2),
    ]
    assert table.partitions["-2"] == partitions_before["-2"]
    assert table.superseded_folders() == [
        f"{tmp_path}/data/{write_id}/part=1" for write_id in partitions_before["1"]
    ]


@pytest.mark.parametrize(
    ("grace_commits", "rows_on_disk"), [(100, 20 * 6 + 41 + 81), (1, 4 * 6 + 81)]
)
def test_upsert_write_amplification_is_bounded_and_superseded_rows_expire(
    spark, tmp_path, grace_commits, rows_on_disk
):
    """Each of 20 batches inserts five keys and updates one; compaction writes a new base after batches 8 and 16."""
    table = MergeTable(spark, str(tmp_path), "part", grace_commits)
    for batch in range(20):
        table.upsert(
            make_rows_df(
                spark, (1, "last", batch), *((1, f"{batch}-{n}", n) for n in range(5))
            ).coalesce(1),
            ["key"],
        )

    assert collect_sorted_rows(table) == sorted(
        [
            (1, "last", 19),
            *((1, f"{batch}-{n}", n) for batch in range(20) for n in range(5)),
        ]
    )
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == rows_on_disk
    )
    assert rows_on_disk <= 3 * 20 * 6
    assert list(table.partitions["1"].values()) == [16, 1, 1, 1, 1]


def test_merge_is_atomic_and_readers_have_snapshot_isolation(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), "part")
    table.upsert(make_rows_df(spark, (1, "a", 1)), ["key"])
    snapshot_df = table.read()

    def failing_merge(stored_df, changes_df):
        return changes_df.withColumn(
            "value", raise_error("stopped midway").cast("long")
        )

    with pytest.raises(PySparkException, match="stopped midway"):
        table.merge(make_rows_df(spark, (1, "a", 2)), failing_merge)
    assert collect_sorted_rows(MergeTable(spark, str(tmp_path))) == [(1, "a", 1)]

    table.upsert(make_rows_df(spark, (1, "a", 3)), ["key"])
    assert collect_sorted_rows(table) == [(1, "a", 3)]
    assert snapshot_df.first().value == 1


def test_conflicting_commit_from_second_writer_fails(spark, tmp_path):
    first_writer = MergeTable(spark, str(tmp_path), "part")
    second_writer = MergeTable(spark, str(tmp_path), "part")
    first_writer.replace(make_rows_df(spark, (1, "a", 1)))
    with pytest.raises(FileExistsError):
        second_writer.replace(make_rows_df(spark, (1, "a", 2)))
    assert collect_sorted_rows(MergeTable(spark, str(tmp_path))) == [(1, "a", 1)]


def test_version_log_finds_latest_commit_for_any_log_length(spark, tmp_path):
    for version in range(10):
        version_log = Versions(spark, str(tmp_path))
        assert (version_log.number, version_log.current) == (
            version,
            {"made": version} if version else None,
        )
        version_log.commit({"made": version + 1})


def test_snapshot_replaces_previous_snapshot_and_preserves_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("not ours")
    assert read_snapshot(spark, str(tmp_path)) is None
    save_snapshot(make_rows_df(spark, (1, "a", 1)), str(tmp_path))
    save_snapshot(make_rows_df(spark), str(tmp_path))
    assert read_snapshot(spark, str(tmp_path)).count() == 0
    assert (tmp_path / "notes.txt").exists()


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_folder = Path(urlsplit(workspace.get_shared_folder(spark)).path)
    spooled_df = workspace.spool(spark.range(5))
    assert all(
        Path(urlsplit(uri).path).is_relative_to(shared_folder)
        for uri in spooled_df.inputFiles()
    )
    assert workspace.checkpoint(spooled_df).count() == 5
    assert any(shared_folder.glob("rdd-*"))


@pytest.mark.parametrize(
    "name", ["train_speed_job", "traffic_jam_components", "nearby_traffic_speed"]
)
def test_result_survives_loss_of_cached_blocks_and_shuffle_output(spark, odd_dir, name):
    result_df = discover_queries()[name](spark, odd_dir)
    expected = result_df.toArrow()

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor("driver")
    assert_same_rows(result_df.toArrow(), expected)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_master_requires_checkpoint_dir(master):
    session = MagicMock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session)


def test_compaction_can_move_all_rows_to_another_partition(spark, tmp_path):
    def sum_by_key(df):
        return (
            df.groupBy("key")
            .agg(F.max("part").alias("part"), F.sum("value").alias("value"))
            .select(*df.columns)
        )

    table = MergeTable(spark, str(tmp_path), "part")
    for batch in [*range(8), 7]:
        table.append(
            make_rows_df(spark, (1, "a", 1), (2, "a", 10)).coalesce(1),
            f"batch-{batch}",
            sum_by_key,
        )
    assert collect_sorted_rows(table) == [(2, "a", 88)]
