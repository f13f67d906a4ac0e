"""Tests that streaming output is independent of micro-batch boundaries, arrival order and restarts."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tallygraph.plans import streams, streams_sql
from tallygraph.sources.inputs import read_stream
from tallygraph.sources.store import Store
from tallygraph.streaming.aggregates import NODE_DEGREES
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    write_input_tables,
    number_lines,
    stopping_at_commit,
)

INPUT_TABLE_BY_STREAM = {
    "stream_ingest_ratings": "rating_lines",
    "stream_rating_histogram": "ratings",
    "stream_rating_sessions": "ratings",
    "stream_trending_items": "ratings",
    "stream_similar_items": "ratings",
    "stream_spend_per_customer": "purchases",
    "stream_min_temperature": "weather",
    "stream_daily_temperature_range": "weather",
    "stream_node_degrees": "edges",
}


@pytest.mark.parametrize(("name", "table"), INPUT_TABLE_BY_STREAM.items())
def test_processes_exactly_once_despite_failures_before_and_after_commit(
    spark, crowded, tmp_path, name, table
):
    job = getattr(streams, name)
    rows_by_table = awkward.generate_tables()
    output_path = tmp_path / "out"
    inputs = write_input_tables(tmp_path, item_names=rows_by_table["item_names"])
    for batch_index in range(3):
        write_input_tables(tmp_path, **{table: rows_by_table[table][batch_index::4]})
    with pytest.raises(StreamingQueryException, match="Stopped"), stopping_at_commit(2):
        job(spark, inputs, output_path, files_per_batch=1)
    with pytest.raises(StreamingQueryException, match="Stopped"), stopping_at_commit(
        1, after=True
    ):
        job(spark, inputs, output_path, files_per_batch=1)
    write_input_tables(tmp_path, **{table: rows_by_table[table][3::4]})
    assert assert_matches_sql(
        job(spark, inputs, output_path, files_per_batch=1),
        inputs,
        getattr(streams_sql, name.upper()),
    )


def test_ingest_deduplicates_across_restarts_and_quarantines_malformed_lines(
    spark, tmp_path
):
    output_path = tmp_path / "out"
    first_batch = number_lines(["1\t2\t3\t60", "1\t2\t0", "broken"], "a.tsv")
    second_batch = number_lines(
        ["1\t2\t3.0\t60\textra", "1\t2\t-0\tunknown", "1\t2\t3\t0", ""],
        "b.tsv",
        first=4,
    )
    streams.stream_ingest_ratings(
        spark, write_input_tables(tmp_path, rating_lines=first_batch), output_path
    )
    ratings_df = streams.stream_ingest_ratings(
        spark, write_input_tables(tmp_path, rating_lines=second_batch), output_path
    )
    assert_same_rows(
        ratings_df,
        [
            (1, 2, 0, None),
            (1, 2, 3, datetime(1970, 1, 1)),
            (1, 2, 3, datetime(1970, 1, 1, 0, 1)),
        ],
    )
    rejected_df = spark.read.parquet(f"{output_path}/rejected")
    assert_same_rows(
        rejected_df, [(3, "a.tsv", "broken", "short"), (7, "b.tsv", "", "blank")]
    )


def test_ingest_reads_plain_text(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("1\t2\t3\n1\t2\t3\n")
    assert_same_rows(
        streams.stream_ingest_ratings(spark, {"rating_lines": tmp_path}),
        [(1, 2, 3, None)],
    )


def test_late_rating_merges_two_sessions(spark, tmp_path):
    def timestamp_at(minute):
        return datetime(2023, 1, 1) + timedelta(minutes=minute)

    def process_batch(*minutes):
        inputs = write_input_tables(
            tmp_path,
            ratings=[(1, None, None, timestamp_at(minute)) for minute in minutes],
        )
        return streams.stream_rating_sessions(spark, inputs, tmp_path / "out")

    assert process_batch(10, 70, 100.001).count() == 3
    assert_same_rows(
        process_batch(40, 0, 70),
        [
            (1, timestamp_at(0), timestamp_at(70), 5),
            (1, timestamp_at(100.001), timestamp_at(100.001), 1),
        ],
    )


def test_similar_item_is_removed_when_score_drops_below_threshold(spark, tmp_path):
    def process_batch(*ratings):
        inputs = write_input_tables(
            tmp_path, ratings=[(*rating, None) for rating in ratings]
        )
        return streams.stream_similar_items(
            spark, inputs, tmp_path / "out", min_strength=0
        )

    assert process_batch((1, 8, 1.0), (2, 7, 1.0)).isEmpty()
    assert_same_rows(process_batch((1, 7, 5.0)), [(8, 1.0, 1)])
    assert process_batch((2, 8, 5.0)).isEmpty()
    with pytest.raises(ValueError, match="built with item_id 7, not 8"):
        streams.stream_similar_items(spark, tmp_path, tmp_path / "out", item_id=8)


def test_running_stream_picks_up_new_files(spark, tmp_path):
    original_conf = dict(spark.conf.getAll)
    edges_df = read_stream(spark, write_input_tables(tmp_path, edges=[(1, 2)]), "edges")
    query = NODE_DEGREES.maintain(edges_df, f"{tmp_path}/out", every="100 milliseconds")
    try:
        query.processAllAvailable()
        write_input_tables(tmp_path, edges=[(2, 2)])
        query.processAllAvailable()
        assert any(
            "rocksdb" in metric
            for metric in query.lastProgress.stateOperators[0].customMetrics
        )
    finally:
        query.stop()
    assert_same_rows(
        Store(spark, f"{tmp_path}/out").read(NODE_DEGREES.table), [(1, 1, 0), (2, 1, 2)]
    )
    assert dict(spark.conf.getAll) == original_conf
