"""Tests for path normalization and scratch tables in the shared checkpoint directory."""

import os
from types import SimpleNamespace

import pytest

from basketline.sources.scratch import materialize, new_scratch_path, scratch_scope
from basketline.sources.storage import qualify_path


@pytest.mark.parametrize(
    ("path", "qualified"),
    [
        ("/data//a b/", "file:/data/a b"),
        ("file:///data/old/../100%25", "file:/data/100%25"),
        ("hdfs://host:8020/data/", "hdfs://host:8020/data"),
        ("s3a://bucket", "s3a://bucket/"),
    ],
)
def test_qualify_path_returns_canonical_form(spark, path, qualified):
    assert qualify_path(spark, path) == qualified


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_first_file(df):
        return df.inputFiles()[0].removeprefix("file://")

    unscoped_file = get_first_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_file = get_first_file(materialize(spark.range(3)))
    assert unscoped_file.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert os.path.exists(unscoped_file) and not os.path.exists(scoped_file)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")
