"""Tests for the table store and materialized intermediate tables."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallygraph import scratch
from tallygraph.sources import store as store_module
from tallygraph.sources.store import DELETED, Store, Table
from tests.support import (
    assert_same_rows,
    get_final_plan,
    create_dataframe,
    count_scanned_rows,
    settings,
)

KEYED_TABLE = Table("keyed", "key long, value string", ("key",))
LOG_TABLE = Table("log", "entry long")


def test_compaction_preserves_upserts_deletes_and_appends(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    rng, expected = random.Random(1), {}
    for step in range(8):
        rows = [
            (key, rng.choice([None, f"v{step}"]), rng.random() < 0.3)
            for key in rng.sample(range(8), 4)
        ]
        changes_df = create_dataframe(
            spark, rows, f"{KEYED_TABLE.schema}, {DELETED} boolean"
        )
        Store(spark, str(tmp_path)).commit(
            {
                KEYED_TABLE: changes_df,
                LOG_TABLE: create_dataframe(spark, [(0,)], LOG_TABLE.schema),
            },
            step=step,
        )
        expected.update({key: (value, deleted) for key, value, deleted in rows})

        store = Store(spark, str(tmp_path))
        assert (store.version, store.notes) == (step + 1, {"step": step})
        assert_same_rows(
            store.read(KEYED_TABLE),
            [(key, value) for key, (value, deleted) in expected.items() if not deleted],
        )
        assert store.read(LOG_TABLE).count() == step + 1
        assert (
            len({Path(file).parent for file in store.read(KEYED_TABLE).inputFiles()})
            <= 3
        )


def test_small_key_lookup_in_large_table_avoids_shuffle(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.create(
        {
            KEYED_TABLE: spark.range(100_000).selectExpr(
                "id AS key", "md5(string(id)) AS value"
            )
        }
    )
    store.commit(
        {
            KEYED_TABLE: create_dataframe(
                spark, [(1, "new"), (2, "new")], KEYED_TABLE.schema
            )
        }
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        lookup_df = scratch.with_size_stats(store.read(KEYED_TABLE).filter("key = 1"))
        matched_df = store.read_matching(KEYED_TABLE, lookup_df)
        assert "Exchange hashpartitioning" not in get_final_plan(matched_df)
    assert_same_rows(matched_df, [(1, "new")])


@pytest.mark.parametrize("key_type", ["long", "timestamp"])
def test_small_batch_lookup_skips_most_of_sorted_table(spark, tmp_path, key_type):
    def materialize_keys(ids_df):
        return scratch.materialize(
            ids_df.selectExpr(f"cast(nullif(id, 7) AS {key_type}) AS key")
        )

    store = Store(spark, str(tmp_path))
    table = Table("ordered", f"key {key_type}", order=("key",))
    store.create({table: materialize_keys(spark.range(600_000).repartition(8))})
    assert (
        0
        < count_scanned_rows(
            store.read_near(table, materialize_keys(spark.range(345_678, 345_679)))
        )
        <= 30_000
    )
    assert store.absent(table, materialize_keys(spark.range(5, 9))).isEmpty()
    assert (
        store.absent(table, materialize_keys(spark.range(598_000, 600_003))).count()
        == 3
    )


def test_failed_commit_leaves_store_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert store.read(KEYED_TABLE).isEmpty()
    store.create(
        {KEYED_TABLE: create_dataframe(spark, [(1, "old")], KEYED_TABLE.schema)}
    )
    failing_df = spark.range(1).selectExpr("raise_error('stopped') AS entry")
    with pytest.raises(Exception, match="stopped"):
        store.commit(
            {
                KEYED_TABLE: create_dataframe(spark, [(1, "new")], KEYED_TABLE.schema),
                LOG_TABLE: failing_df,
            }
        )
    assert_same_rows(Store(spark, str(tmp_path)).read(KEYED_TABLE), [(1, "old")])


def test_rejects_concurrent_writer(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.create({LOG_TABLE: create_dataframe(spark, [(1,)], LOG_TABLE.schema)})
    with pytest.raises(FileExistsError):
        second_writer.create(
            {LOG_TABLE: create_dataframe(spark, [(2,)], LOG_TABLE.schema)}
        )
    with pytest.raises(ValueError, match="already holds"):
        first_writer.create({})
    assert_same_rows(Store(spark, str(tmp_path)).read(LOG_TABLE), [(1,)])


def test_temporary_scope_removes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.temporary(spark):
        inner_path = Path(
            urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path
        )
        assert inner_path.exists() and inner_path.is_relative_to(
            urlparse(scratch.get_shared_folder(spark)).path
        )
    assert not inner_path.exists() and outer_df.count() == 3


def test_cluster_mode_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_session)
