from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from rollbook.errors import (
    ConstraintViolation,
    MissingTable,
    PublishConflict,
    RollbookError,
)
from rollbook.session import run_concurrently
from rollbook.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from rollbook.sources.store import Store
from tests.support import collect_multiset


def ids(release, table_name="numbers"):
    return sorted(row.id for row in release.read(table_name).collect())


def get_input_files(df):
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_tables_become_visible_atomically_on_publish(spark, store):
    reader = Store(spark, store.location)
    draft = store.draft()
    draft.replace("numbers", spark.range(2))
    draft.replace("more", spark.range(3))
    assert ids(draft) == [0, 1]
    with pytest.raises(MissingTable):
        reader.latest().read("numbers")
    draft.publish()
    assert (ids(reader.latest()), ids(reader.latest(), "more")) == ([0, 1], [0, 1, 2])


def test_overwriting_table_from_itself_preserves_snapshot_reads(spark, store):
    original_df = store.publish_table("numbers", spark.range(2))
    store.publish_table("numbers", original_df.selectExpr("id + 10 AS id"))
    assert ids(store.latest()) == [10, 11]
    assert (
        collect_multiset(original_df)
        == collect_multiset(store.release(1).read("numbers"))
        == {(0,): 1, (1,): 1}
    )


def test_append_preserves_existing_rows_and_tracks_added_rows(spark, store):
    store.publish_table("numbers", spark.range(2))
    draft = store.draft()
    assert not draft.has_added("numbers")
    draft.append("numbers", spark.range(5, 6))
    assert (ids(draft), draft.row_count("numbers")) == ([0, 1, 5], 3)
    assert collect_multiset(draft.read_added("numbers")) == {(5,): 1}


def test_create_and_drop_are_idempotent(spark, store):
    store.publish_table("numbers", spark.range(2))
    draft = store.draft()
    draft.drop("absent")
    draft.create("numbers", spark.range(0).schema)
    assert ids(draft) == [0, 1]
    draft.drop("numbers")
    draft.create("numbers", spark.range(0).schema)
    assert ids(draft.publish()) == []


def test_publishing_stale_draft_raises_conflict(spark, store):
    stale_draft = Store(spark, store.location).draft()
    stale_draft.replace("numbers", spark.range(1))
    store.publish_table("numbers", spark.range(2))
    with pytest.raises(PublishConflict):
        stale_draft.publish()
    assert ids(store.latest()) == [0, 1]


def test_null_in_required_column_raises_constraint_violation(spark, store):
    with pytest.raises(ConstraintViolation, match="nulls in id"):
        store.publish_table(
            "numbers", spark.range(3).selectExpr("nullif(id, 1) AS id"), required=["id"]
        )
    assert "numbers" not in store.latest()


def test_unused_folders_are_listed_but_not_deleted(spark, store, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "elsewhere"))
    draft = store.draft()
    draft.adopt("numbers", str(tmp_path / "elsewhere"), spark.range(0).schema)
    assert ids(draft.publish()) == [0]
    replaced_df = store.publish_table("numbers", spark.range(2))
    store.draft().replace("abandoned", spark.range(1))
    store.publish_table("numbers", spark.range(3))

    assert [
        Path(folder).name.rpartition("-")[0] for folder in store.unused_folders(1)
    ] == ["abandoned-3", "numbers-2"]
    assert len(store.unused_folders(2)) == 1
    assert replaced_df.count() == 2


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_files = get_input_files(materialize(spark.range(1), "kept"))
    with scratch_scope(spark):
        (scoped_files,) = run_concurrently(
            spark, [lambda: get_input_files(materialize(spark.range(1), "freed"))]
        )
        assert all(
            file.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
            and file.exists()
            for file in scoped_files
        )
    assert scoped_files and not any(file.exists() for file in scoped_files)
    assert all(file.exists() for file in unscoped_files)


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RollbookError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///checkpoints/"
    assert get_checkpoint_dir(cluster_session) == "hdfs:///checkpoints"
