"""Tests for parsing and loading raw input lines. All malformed text here is synthetic."""

import gzip
import re
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tallygraph.plans import ingest
from tallygraph.sources import layouts
from tallygraph.sources.inputs import read_lines
from tallygraph.sources.text import read_text_lines
from tests import support
from tests.support import (
    assert_same_rows,
    create_dataframe,
    number_lines,
    collect_sorted_rows,
)

LOADERS = {
    "rating_lines": ingest.read_ratings,
    "item_name_lines": ingest.read_item_names,
    "purchase_lines": ingest.read_purchases,
    "people_lines": ingest.read_people,
    "weather_lines": ingest.read_weather,
    "adjacency_lines": ingest.read_adjacency,
    "node_name_lines": ingest.read_quoted_names,
}

fast_settings = settings(
    max_examples=15,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def lines_strategy(*fragments):
    return st.lists(
        st.lists(st.sampled_from(fragments), max_size=9).map("".join),
        min_size=80,
        max_size=120,
    )


def parse_long(text):
    return (
        int(text)
        if re.fullmatch(r" *[+-]?[0-9]+ *", text) and -(2**63) <= int(text) < 2**63
        else None
    )


@fast_settings
@given(
    lines=lines_strategy(
        "7,1,", ",", " ", "-", "+", ".", "0", "5", "005", "9" * 14, "e", "\t", "\n"
    )
)
def test_purchase_parsing_matches_reference_parser(spark, lines):
    expected = []
    for line_id, _, line in number_lines(lines):
        customer, _, amount, *_ = [*line.split(","), "", ""]
        if parse_long(customer) is not None and re.fullmatch(
            r" *[+-]?[0-9]{1,15}(\.[0-9]+)? *", amount
        ):
            expected.append(
                (
                    line_id,
                    int(customer),
                    Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP),
                )
            )
    assert_same_rows(
        layouts.PURCHASES.records(
            create_dataframe(spark, number_lines(lines), "purchase_lines")
        ),
        expected,
    )


@fast_settings
@given(
    lines=lines_strategy(
        " ", " 4", "\t", "\x0b", "\r", "-", "+", "0", "12 ", str(2**63), " ", "\x1f"
    )
)
def test_adjacency_parsing_matches_reference_parser(spark, lines):
    expected = []
    for line_id, _, line in number_lines(lines):
        ids = [parse_long(token.decode()) for token in line.encode().split()]
        if ids and None not in ids:
            expected.append((line_id, ids[0], ids[1:]))
    assert_same_rows(
        layouts.ADJACENCY.records(
            create_dataframe(spark, number_lines(lines), "adjacency_lines")
        ),
        expected,
    )


def test_long_adjacency_line_is_not_truncated(spark):
    lines_df = create_dataframe(
        spark, number_lines([" ".join(map(str, range(200_000)))]), "adjacency_lines"
    )
    assert_same_rows(
        layouts.ADJACENCY.records(lines_df), [(1, 0, list(range(1, 200_000)))]
    )


def test_invalid_utf8_is_replaced_per_unicode_standard(spark, tmp_path):
    byte_values = bytes.fromhex("41 80 8f 90 9f a0 bf c0 c2 e0 e9 ed ef f0 f1 f4 f5 ff")
    titles = [
        bytes([a, b, c]) + end
        for a in byte_values
        for b in byte_values
        for c in byte_values
        for end in (b"", b"\x80")
    ]
    (tmp_path / "item_name_lines").write_bytes(
        b"".join(b"1|" + title + b"\n" for title in titles)
    )
    expected = [
        (line_id, 1, title.decode(errors="replace"))
        for line_id, title in enumerate(titles, 1)
    ]
    assert_same_rows(ingest.read_item_names(spark, tmp_path), expected)


@pytest.mark.parametrize("table", LOADERS)
def test_each_line_is_loaded_or_rejected(spark, awkward_tables, tmp_path, table):
    loaded_ids = {
        row.line_id
        for row in LOADERS[table](spark, awkward_tables, tmp_path)
        .select("line_id")
        .collect()
    }
    rejected_rows = [
        row
        for row in collect_sorted_rows(read_lines(spark, awkward_tables, table))
        if row[0] not in loaded_ids
    ]
    if table == "node_name_lines":
        rejected_rows = [row for row in rejected_rows if '"' in row[2].rstrip('"')]
    assert loaded_ids and rejected_rows
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rejected").drop("problem"), rejected_rows
    )
    with pytest.raises(PySparkException, match=r"Bad line in \w+.txt, line \d+"):
        LOADERS[table](spark, awkward_tables, strict=True)


@pytest.mark.parametrize("table", LOADERS)
def test_text_and_parquet_inputs_load_same_records(
    spark, sample_tables, tmp_path, table
):
    lines = collect_sorted_rows(spark.read.parquet(f"{sample_tables}/{table}.parquet"))
    for _, file_name, line in lines:
        with open(tmp_path / file_name, "ab") as file:
            file.write((line.encode() if isinstance(line, str) else line) + b"\n")
    line_numbers = {row[0]: number for number, row in enumerate(lines, 1)}
    expected = [
        (line_numbers[line_id], *values)
        for line_id, *values in collect_sorted_rows(
            LOADERS[table](spark, sample_tables)
        )
    ]
    assert_same_rows(LOADERS[table](spark, {table: tmp_path}), expected)


def test_lines_are_numbered_across_files_and_splits(spark, crowded, tmp_path):
    text_lines = [f"line {n}" * (n % 4) for n in range(300)]
    gzip_lines = ["zipped", "", "last"]
    (tmp_path / "a.txt").write_bytes(
        "".join(f"{line}\r\n" for line in text_lines).encode()
    )
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress("\n".join(gzip_lines).encode()))
    with support.settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        rows = collect_sorted_rows(read_text_lines(spark, str(tmp_path), numbered=True))
    assert [(n, Path(name).name, line) for n, name, line in rows] == [
        *number_lines(text_lines, "a.txt"),
        *number_lines(gzip_lines, "b.txt.gz", first=301),
    ]


def test_validation_quarantines_bad_lines_with_error_type(spark, tmp_path):
    input_dir = support.write_input_tables(
        tmp_path,
        rating_lines=number_lines(
            ["1\t2\t3", "  ", "\t", "1\t2\t", "1\t2\t\t4"], "r.tsv"
        ),
        purchase_lines=number_lines(["1,,2"], "p.csv"),
        people_lines=[],
        weather_lines=[],
    )
    assert_same_rows(
        ingest.validate_input_files(spark, input_dir, tmp_path / "out"),
        [
            ("rating_lines", "r.tsv", 1, 1, 2, 1, 2, False),
            ("purchase_lines", "p.csv", 1, 0, 0, 0, None, True),
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine").drop("line"),
        [
            ("rating_lines", n, "r.tsv", error_type)
            for n, error_type in enumerate(["blank", "short", "short", "bad_number"], 2)
        ],
    )
