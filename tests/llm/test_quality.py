"""Tests for document quality metrics, filter policies and rule ablations."""

import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygraph.llm import batches, quality, queries, queries_sql
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_extra_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_final_plan,
    create_dataframe,
    query,
    collect_sorted_rows,
)

BASIC_MEASUREMENTS = quality.METRIC_COLUMNS[:5]


def reference_measurements(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None)
@given(st.lists(st.text("ab#é \n\r\x0b\xa0", max_size=40), min_size=1, max_size=5))
def test_metrics_match_reference_implementation(texts):
    metrics = quality._compute_text_metrics(pa.array(["skipped", *texts])[1:])
    assert list(zip(*(metrics[name] for name in BASIC_MEASUREMENTS))) == [
        reference_measurements(text) for text in texts
    ]


def test_metrics_match_hand_computed_values(spark):
    metrics_df = quality.add_quality_metrics(
        documents(spark, [(1, "a b c\n\n- A$ 12...\na b c\n \n")])
    )
    failed_bits = quality.BASE_POLICY.fatal | quality.rule_bitmask(
        "word_length", "repeated_lines", "some_symbols", "cut_off_lines"
    )
    assert_same_rows(
        metrics_df.select(*quality.METRIC_COLUMNS, "failed_bits"),
        [(9, 14, 1, 1, 6, 7, 1, 3, 1, 1, failed_bits)],
    )


def test_metrics_are_computed_per_row_for_edge_cases(spark):
    metrics_df = quality.add_quality_metrics(documents(spark, edge_case_rows()))
    assert_same_rows(
        metrics_df.select("doc_id", *BASIC_MEASUREMENTS),
        [(doc_id, *reference_measurements(text)) for doc_id, text in edge_case_rows()],
    )


def test_batches_are_sliced_by_size_without_dropping_rows(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 4)
    texts = pa.array(["ab", "c", "defghijkl", "", "m"])
    assert [
        texts[batch_slice].to_pylist() for batch_slice in batches.slices(texts)
    ] == [["ab", "c", "defghijkl"], ["", "m"]]


def test_filter_preserves_clean_rows_with_one_udf_pass_and_no_shuffle(spark):
    clean_rows = [
        (1, generate_text(1, 50)),
        (1, generate_text(1, 50)),
        (None, generate_text(2, 500)),
    ]
    low_quality_texts = [
        generate_text(3, 49),
        generate_text(4, 99).upper(),
        generate_text(5, 99).replace(" ", " | "),
        "buy it now " * 30,
        None,
    ]
    filtered_df = quality.filter_by_policy(
        documents(spark, [*clean_rows, *enumerate(low_quality_texts, 2)])
    )
    assert_same_rows(filtered_df, with_extra_columns(clean_rows))
    assert get_final_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_final_plan(filtered_df)


def test_policies_and_ablations_need_only_stored_metrics(spark):
    short_mask, lines_mask, bullets_mask = (
        quality.rule_bitmask(rule)
        for rule in ("too_short", "repeated_lines", "bullet_lines")
    )
    rows = [
        (0, 100),
        (lines_mask, 200),
        (lines_mask | bullets_mask, 300),
        (short_mask, 7),
        (short_mask | lines_mask, 9),
    ]
    metrics_df = create_dataframe(spark, rows, "failed_bits long, n_words long")
    assert collect_sorted_rows(
        quality.apply_policy(metrics_df).filter("kept").select("n_words")
    ) == [(100,), (200,)]
    ablations = {
        (policy, rule): stats
        for policy, rule, *stats in collect_sorted_rows(
            quality.compute_ablations(metrics_df)
        )
    }
    assert len(ablations) == 2 * len(quality.RULES)
    assert ablations["v1", "too_short"] == [2, 3, 2, 16, short_mask]
    assert ablations["v1", "bullet_lines"] == [1, 3, 0, 0, lines_mask | bullets_mask]
    assert ablations["v2", "repeated_lines"] == [3, 2, 1, 300, lines_mask]
    assert ablations["v2", "shouting"] == [0, 2, 0, 0, None]


def test_empty_input(spark):
    assert quality.compute_ablations(
        quality.add_quality_metrics(documents(spark, []))
    ).isEmpty()
    assert quality.filter_by_policy(documents(spark, [])).isEmpty()


def test_sample_data_matches_sql_and_labels(spark, sample_tables):
    metrics_df = queries.quality_ledger(spark, sample_tables)
    assert assert_matches_sql(metrics_df, sample_tables, queries_sql.QUALITY_LEDGER)
    kept_by_doc = dict(
        collect_sorted_rows(metrics_df.filter("n_words >= 50").select("doc_id", "kept"))
    )
    labels = query(
        sample_tables,
        "SELECT doc_id, quality = 1 FROM labels WHERE quality IS NOT NULL",
    )
    matches = [
        kept_by_doc[doc_id] == is_high_quality
        for doc_id, is_high_quality in labels
        if doc_id in kept_by_doc
    ]
    assert sum(matches) >= 0.99 * len(matches)
