from pathlib import Path
from types import SimpleNamespace

import pytest

from trackmill.storage.scratch import (
    Staging,
    checkpoint_and_count,
    get_scratch_root,
    materialize_as_parquet,
)


def test_repeated_checkpoints_keep_counts_exact_and_planning_fast(spark):
    df = spark.range(10)
    for _ in range(14):
        df, row_count, match_count = checkpoint_and_count(
            df.join(df, "id").join(df, "id").join(df, "id"), "id < 3"
        )
        assert (row_count, match_count) == (10, 3)


def test_staging_cleans_up_only_its_own_directory(spark):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file:")) for uri in df.inputFiles()]

    unrelated_files = get_input_paths(materialize_as_parquet(spark.range(3)))
    with Staging(spark) as staging:
        staged_files = get_input_paths(staging.keep(spark.range(3)))
        assert all(
            file.is_relative_to(get_scratch_root(spark).path.removeprefix("file:"))
            for file in staged_files
        )
    assert staged_files and not any(file.exists() for file in staged_files)
    assert all(file.exists() for file in unrelated_files)


def make_fake_cluster_session(settings):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


@pytest.mark.parametrize(
    "settings", [{}, {"spark.sql.warehouse.dir": "file:/home/someone"}]
)
def test_cluster_requires_shared_checkpoint_dir(settings):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_fake_cluster_session(settings))


def test_scratch_root_falls_back_to_shared_warehouse_dir():
    assert (
        get_scratch_root(
            make_fake_cluster_session({"spark.sql.warehouse.dir": "hdfs://a/b"})
        ).path
        == "hdfs://a/b/trackmill-scratch"
    )
