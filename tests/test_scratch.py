"""Tests for the storage location and cleanup of intermediate tables."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tallymill.filesystem import HadoopDirectory
from tallymill.scratch import checkpoint_root, materialize, scratch_scope
from tallymill.settings import TILE_SIZE, configured


def mock_session_without_checkpoint_dir(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_materialize_writes_under_checkpoint_dir(spark):
    df = materialize(spark.range(5), "numbers")
    root = checkpoint_root(spark).removeprefix("file:")
    assert df.count() == 5
    assert all(f"{root}/tallymill-" in file for file in df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(mock_session_without_checkpoint_dir(master))


def test_local_session_falls_back_to_temp_dir():
    session = mock_session_without_checkpoint_dir("local[2]")
    checkpoint_root(session)
    assert Path(session.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()


def test_existing_dir_is_rejected_as_temp_dir(spark, tmp_path):
    with pytest.raises(FileExistsError):
        HadoopDirectory(spark, str(tmp_path)).create_until_exit()
    with pytest.raises(FileExistsError), HadoopDirectory(
        spark, str(tmp_path)
    ).temporary():
        pass
    assert tmp_path.is_dir()


def is_on_disk(df) -> bool:
    return all(Path(file.removeprefix("file://")).exists() for file in df.inputFiles())


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(1), "before")
    with scratch_scope(spark) as outer:
        with scratch_scope(spark) as inner:
            temp_df = materialize(spark.range(2), "passing")
            promoted_df = inner.keep(temp_df, "handed-up")
        assert not is_on_disk(temp_df) and is_on_disk(promoted_df)
        result_df = outer.keep(promoted_df, "result")
    assert not is_on_disk(promoted_df)
    assert (unscoped_df.count(), result_df.count()) == (1, 2)


def test_scratch_scope_cleans_up_on_exception(spark):
    with pytest.raises(ZeroDivisionError), scratch_scope(spark):
        df = materialize(spark.range(2), "numbers")
        raise ZeroDivisionError
    assert not is_on_disk(df)


def test_settings_must_be_positive(spark):
    with configured(spark, {TILE_SIZE.key: "0"}), pytest.raises(
        ValueError, match=TILE_SIZE.key
    ):
        TILE_SIZE.get(spark)
