"""Tests for versioned output folders, keyed tables and scratch storage."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from quayside.operators.together import run_concurrently
from quayside.session import session_options
from quayside.sources import files
from quayside.sources.keyed_table import KeyedTable
from quayside.sources.retention import find_expired_versions
from quayside.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
    stage,
)
from quayside.sources.versions import VersionStore
from tests.support import (
    SIMULATED_CLUSTER_CONF,
    SimulatedJobFailure,
    stop_at_commit,
    tuples,
)


def create_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int")


def test_uncommitted_version_is_not_visible(spark, tmp_path):
    store = VersionStore(spark, tmp_path)
    with store.publish("first") as first_path:
        spark.range(1).write.parquet(first_path)
    with pytest.raises(SimulatedJobFailure), store.publish("second") as second_path:
        spark.range(2).write.parquet(second_path)
        raise SimulatedJobFailure
    assert [version.label for version in store.newest_first()] == ["first"]
    assert store.current_path().endswith(first_path)


def test_partial_pointer_write_preserves_previous_pointer(spark, tmp_path):
    pointer = tmp_path / "pointer"
    original_create = files.create
    files.write_pointer_atomically(spark, str(pointer), b"first")

    def fail_mid_write(spark, path, content, **options):
        original_create(spark, path, content[:3], **options)
        raise SimulatedJobFailure

    with patch.object(files, "create", fail_mid_write), pytest.raises(
        SimulatedJobFailure
    ):
        files.write_pointer_atomically(spark, str(pointer), b"second")
    assert pointer.read_text() == "first"
    files.write_pointer_atomically(spark, str(pointer), b"third")
    assert files.read_text(spark, str(pointer)) == "third"
    assert list(map(files.base_name, files.list_paths(spark, str(tmp_path)))) == [
        "pointer"
    ]


def test_pointer_is_updated_when_filesystem_rename_fails(spark, tmp_path):
    pointer = str(tmp_path / "pointer")
    original_resolve = files._resolve
    files.write_pointer_atomically(spark, pointer, b"first")

    def resolve_with_failing_rename(spark, path):
        fs, hadoop_path = original_resolve(spark, path)
        delegated_methods = {
            name: getattr(fs, name) for name in ("create", "getConf", "getUri")
        }
        return (
            SimpleNamespace(rename=lambda *paths: False, **delegated_methods),
            hadoop_path,
        )

    with patch.object(files, "_resolve", resolve_with_failing_rename):
        files.write_pointer_atomically(spark, pointer, b"second")
    assert files.read_text(spark, pointer) == "second"


def test_conflicting_concurrent_publish_is_rejected(spark, tmp_path):
    store = VersionStore(spark, tmp_path)
    with pytest.raises(RuntimeError, match="another job"), store.publish("slow"):
        with store.publish("quick"):
            pass
    assert [version.label for version in store.newest_first()] == ["quick"]


def test_publish_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="not a version"), VersionStore(
        spark, tmp_path
    ).publish():
        pass
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_publish_rejects_path_traversal_in_label(spark, tmp_path):
    store = VersionStore(spark, tmp_path)
    with pytest.raises(ValueError, match="may only hold"), store.publish("../x"):
        pass


def test_upserts_replace_rows_by_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], max_change_sets=2, parts=1)
    expected = {}
    for batch in (
        {"a": 1, None: 1},
        {"b": 2},
        {"a": 3, "b": 3},
        {None: 4},
        {},
        {"c": 6},
    ):
        table.upsert(create_key_value_df(spark, *batch.items()))
        expected |= batch
        assert dict(tuples(table.read())) == expected
        assert table.read().count() == len(expected)
        assert all(len(partition) <= 2 for partition in table.contents().parts)
    assert tuples(table.read(as_of=2)) == [(None, 1), ("a", 1), ("b", 2)]
    assert tuples(table.keys_written_after(3)) == [(None,), ("c",)]
    lookup_keys_df = create_key_value_df(spark, (None, 0), ("a", 0), ("a", 1))
    assert tuples(table.rows_for(lookup_keys_df)) == [(None, 4), ("a", 3)]


@pytest.mark.parametrize("options", [{}, SIMULATED_CLUSTER_CONF])
def test_upserts_with_merge_function_are_order_independent(spark, tmp_path, options):
    def get_min_per_key(df):
        return df.groupBy("key").agg(F.min("value").alias("value"))

    table = KeyedTable(
        spark, tmp_path, ["key"], get_min_per_key, max_change_sets=2, parts=2
    )
    expected = {}
    with session_options(spark, options):
        for batch in (
            {"a": 2, None: 1},
            {"a": 3, "b": 5},
            {"b": 4, None: 7},
            {"a": 1},
            {"b": 6},
        ):
            table.upsert(create_key_value_df(spark, *batch.items()))
            expected |= {
                key: min(value, expected.get(key, value))
                for key, value in batch.items()
            }
            assert Counter(tuples(table.read())) == Counter(expected.items())


def test_upsert_does_not_read_existing_rows(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], lambda df: df.distinct())
    table.upsert(create_key_value_df(spark, ("a", 1)))
    # Deliberately corrupt the existing data files so that any attempt to read them fails.
    for part_file in tmp_path.rglob("part-*"):
        part_file.write_bytes(b"not Parquet at all")
    assert tuples(table.upsert(create_key_value_df(spark, ("a", 2)))) == [("a", 2)]


def test_small_batches_read_and_compact_only_affected_partition(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"], parts=8)
    table.replace(spark.range(8_000).withColumn("value", F.lit(0)))
    base_layers = [partition[0] for partition in table.contents().parts]
    single_key_df = spark.range(1, numPartitions=1)
    with patch.object(files, "list_paths", wraps=files.list_paths) as list_paths_spy:
        for value in range(1, 34):
            table.upsert(single_key_df.withColumn("value", F.lit(value)))
    assert list_paths_spy.call_count == 33

    partitions = table.contents().parts
    assert [partition[0] for partition in partitions] == base_layers
    (updated_partition,) = [partition for partition in partitions if len(partition) > 1]
    assert len(updated_partition) <= 8 and {
        layer.rows for layer in updated_partition[1:]
    } == {1}
    actual_df = table.rows_for(single_key_df)
    assert tuples(actual_df) == [(0, 33)] and len(actual_df.inputFiles()) == len(
        updated_partition
    )

    expired = [
        version.path.removeprefix("file:")
        for version in find_expired_versions(spark, tmp_path)
    ]
    assert len(expired) == 34 - len(updated_partition)
    assert not [
        path for path in expired for file in table.read().inputFiles() if path in file
    ]


def test_only_superseded_versions_expire(spark, tmp_path):
    for folder, label in (("result", "data"), ("log", "run")):
        for _ in range(3):
            with VersionStore(spark, tmp_path / folder).publish(label):
                pass
    assert [
        version.number
        for version in find_expired_versions(spark, tmp_path / "result", 2)
    ] == [1]
    assert find_expired_versions(spark, tmp_path / "log") == []


def test_failed_upsert_preserves_last_committed_state(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"])
    table.upsert(create_key_value_df(spark, ("a", 1)), "one")
    with stop_at_commit(1):
        table.upsert(create_key_value_df(spark, ("a", 2)), "two")
    assert (tuples(table.read()), table.last_label()) == ([("a", 1)], "one")


def test_stage_writes_to_checkpoint_dir(spark):
    (file,) = stage(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_deletes_only_its_own_folders(spark):
    before = Path(create_scratch_folder(spark))
    with scratch_scope():
        inside = Path(create_scratch_folder(spark))
        assert inside.exists()
    after = Path(create_scratch_folder(spark))
    assert [folder.exists() for folder in (before, inside, after)] == [
        True,
        False,
        True,
    ]


def test_scratch_scope_cleans_up_after_concurrent_actions(spark):
    with scratch_scope():
        folders = run_concurrently(
            spark, [lambda: Path(create_scratch_folder(spark))] * 2
        )
        assert all(folder.exists() for folder in folders)
    assert not any(folder.exists() for folder in folders)
