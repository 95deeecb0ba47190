from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from herdpool.storage import files, scratch, versions
from tests.support import collect_sorted


def test_interrupted_run_is_not_published_and_rerun_replaces_all_tables(spark, folder):
    with pytest.raises(FileNotFoundError):
        versions.read_published(spark, folder, "a")
    versions.publish_tables({"a": spark.range(1), "b": spark.range(1)}, folder)
    with pytest.raises(InterruptedError), versions.new_version(spark, folder) as path:
        versions.write_table(spark.range(5), f"{path}/a")
        raise InterruptedError
    assert collect_sorted(versions.read_published(spark, folder, "a")) == [(0,)]
    assert versions.superseded_version_paths(spark, folder) == []

    versions.publish_tables(
        {"a": versions.read_published(spark, folder, "a").selectExpr("id + 1")}, folder
    )
    assert collect_sorted(versions.read_published(spark, folder, "a")) == [(1,)]
    assert files.list_names(spark, versions.current_path(spark, folder)) == ["a"]
    assert [
        Path(path).is_dir() for path in versions.superseded_version_paths(spark, folder)
    ] == [True, True]


def test_create_text_does_not_overwrite_existing_file(spark, folder):
    files.create_text(spark, f"{folder}/a b%20é.txt", "\ufefffirst")
    with pytest.raises(FileExistsError):
        files.create_text(spark, f"{folder}/a b%20é.txt", "second")
    assert files.read_text(spark, f"{folder}/a b%20é.txt") == "first"


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    df, n_even = scratch.materialize_and_count(spark.range(5), col("id") % 2 == 0)
    assert (df.count(), n_even) == (5, 3)
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )


def test_workspace_deletes_intermediate_tables_and_keeps_result(spark):
    with scratch.Workspace(spark) as workspace:
        source_df = workspace.keep(spark.range(5))
        filtered_df = workspace.keep(source_df.filter("id > 1"))
        paths = [df.inputFiles()[0] for df in (source_df, filtered_df)]
        workspace.drop(source_df)
        assert [files.exists(spark, path) for path in paths] == [False, True]
        result = workspace.result(filtered_df)
    assert not files.exists(spark, paths[1])
    assert collect_sorted(result) == [(2,), (3,), (4,)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(cluster_session)
