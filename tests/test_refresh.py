"""Tests that stored tables stay consistent across replays, incremental batches and interrupted runs."""

import pytest

from tallygraph.incremental import distances
from tallygraph.plans import graph, graph_sql
from tallygraph.sources.store import Store
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    write_input_tables,
    create_dataframe,
    stopping_at_commit,
)


def test_incremental_batch_expands_only_nodes_whose_distance_decreases(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path))
    frontier_sizes = []
    original_relax = distances._relax
    edges = [(0, leaf) for leaf in range(100, 200)] + [(0, 1), (1, 2), (2, 3), (3, 4)]
    distances.initialize(store, create_dataframe(spark, edges, "edges"), source=0)
    monkeypatch.setattr(
        distances,
        "_relax",
        lambda *args: frontier_sizes.append(args[2].count()) or original_relax(*args),
    )
    batch_df = create_dataframe(spark, [(0, 3), (0, 1), (4, 5)], "edges")
    assert_same_rows(
        distances.apply(store, batch_df), [(3, 3, 1), (4, 4, 2), (5, None, 3)]
    )
    assert frontier_sizes == [2, 2, 1, 1]
    assert distances.apply(store, batch_df).isEmpty() and len(frontier_sizes) == 4


def test_bfs_resumes_from_last_committed_level(spark, awkward_tables, tmp_path):
    with pytest.raises(Stopped), stopping_at_commit(5):
        graph.bfs_distances(spark, awkward_tables, tmp_path)
    manifest_mtimes = {
        path: path.stat().st_mtime_ns
        for path in (tmp_path / "manifests").glob("*.json")
    }
    assert len(manifest_mtimes) == 4

    assert_matches_sql(
        graph.bfs_distances(spark, awkward_tables, tmp_path),
        awkward_tables,
        graph_sql.BFS_DISTANCES,
    )
    assert Store(spark, str(tmp_path)).version == 11
    assert manifest_mtimes == {
        path: path.stat().st_mtime_ns for path in manifest_mtimes
    }


def test_bfs_rejects_resume_with_different_source_or_graph(spark, tmp_path):
    input_dir = write_input_tables(tmp_path, edges=[(1, 2)])
    output_dir = tmp_path / "out"
    for _ in range(2):
        assert_same_rows(
            graph.bfs_distances(spark, input_dir, output_dir, source=1),
            [(1, 0, 0), (2, 1, 1)],
        )
    with pytest.raises(ValueError, match="built with source 1, not 2"):
        graph.bfs_distances(spark, input_dir, output_dir, source=2)
    with pytest.raises(ValueError, match="built with graph"):
        graph.bfs_distances(
            spark, write_input_tables(tmp_path, edges=[(2, 3)]), output_dir, source=1
        )
