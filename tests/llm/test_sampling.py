"""Tests for bounded-size key sampling."""

import pytest
from pyspark.sql import functions as F

from tallygraph.llm.sampling import sample_keys
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize("n_rows", [0, 9, 90_000])
def test_sample_matches_full_sort_by_key_hash(spark, n_rows):
    df = spark.range(n_rows).selectExpr("if(id % 3 = 0, 0, id) AS key")
    expected = df.groupBy("key").count().orderBy(F.xxhash64("key")).limit(50)
    assert_same_rows(
        sample_keys(df, "key", 50, F.count("*")), collect_sorted_rows(expected)
    )
