from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ordermill.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    Workspace,
    materialize,
    materialized,
    get_shared_folder,
)


def get_input_files(df):
    return [Path(urlparse(url).path) for url in df.inputFiles()]


def make_unconfigured_session(master):
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    df = materialize(spark.range(5))
    assert df.count() == 5
    assert {
        path.is_relative_to(spark.conf.get(CHECKPOINT_DIR_KEY))
        for path in get_input_files(df)
    } == {True}


def test_materialized_deletes_files_on_exit(spark):
    with materialized(spark, spark.range(5)) as df:
        paths = get_input_files(df)
    assert {path.exists() for path in paths} == {False}


def test_workspace_deletes_only_its_own_unretained_files(spark):
    external_df = materialize(spark.range(1))
    with Workspace():
        with Workspace() as inner:
            temp_df = materialize(spark.range(2))
            retained_df = inner.keep(spark.range(3))
            inner.release(materialize(external_df))
        assert [
            get_input_files(df)[0].exists()
            for df in (external_df, temp_df, retained_df)
        ] == [True, False, True]
    assert [get_input_files(df)[0].exists() for df in (external_df, retained_df)] == [
        True,
        False,
    ]


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert Path(get_shared_folder(make_unconfigured_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(make_unconfigured_session("yarn"))
