from unittest.mock import Mock

import pytest

from tallyback.sources.filesystem import exists
from tallyback.workspace import (
    SHARED_FOLDER_SETTING,
    is_small,
    materialize,
    release_materialized,
    run_concurrently,
    get_shared_folder,
)
from tests.support import collect_rows


def test_materialize_writes_files_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3).coalesce(1))
    assert collect_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_release_requires_original_materialized_dataframe(spark):
    materialized_df = materialize(spark.range(3).coalesce(1))
    (path,) = materialized_df.inputFiles()
    with pytest.raises(KeyError):
        release_materialized(spark.read.parquet(path))
    assert exists(spark, path)
    release_materialized(materialized_df)
    assert not exists(spark, path)


def test_cluster_requires_configured_shared_folder():
    cluster_session = Mock(conf={})
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(cluster_session)
    cluster_session.conf[SHARED_FOLDER_SETTING] = "hdfs:///shared"
    assert get_shared_folder(cluster_session) == "hdfs:///shared"


def test_is_small_uses_broadcast_threshold(spark, large_spark):
    assert is_small(spark.range(1000))
    assert not is_small(spark.range(10**12))
    assert not is_small(large_spark.range(1))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
