"""Tests for WARC round trips and fixity audits. All pages are synthetic, and all corruption is deliberate."""

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from tallygraph.llm import queries
from tallygraph.llm.fixity import MerkleForest
from tallygraph.llm.warc import read_warc, write_warc
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, create_dataframe, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
DATE = "2024-01-01T00:00:00Z"


def record(record_id, content=b"page"):
    digest = hashlib.sha256(content).hexdigest()
    header = f"WARC/1.0\r\nWARC-Record-ID: <{record_id:03d}>\r\nWARC-Block-Digest: sha256:{digest}\r\n"
    return (
        f"{header}Content-Length: {len(content)}\r\n\r\n".encode()
        + content
        + b"\r\n\r\n"
    )


RECORD_SIZE = len(record(0))


def write_files(directory, **files):
    directory.mkdir()
    for name, records in files.items():
        (directory / f"{name}.warc").write_bytes(b"".join(records))
    return str(directory)


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [(1, "http://a.test/", "<p>梦\r\n\r\nWARC/1.1\r\n")] * 2 + [
        (None, None, None),
        (2, "http://b.test/", ""),
    ]
    rows += [
        (3, "http://c.test/é\r\nX: y", generate_text(1, 60_000)),
        (4, "http://d.test/", "last"),
    ]
    pages = (
        create_dataframe(spark, rows, PAGES_SCHEMA)
        .withColumn("file", F.lit("mine"))
        .coalesce(1)
    )
    output_dir = tmp_path / "a 100% crawl"
    manifest = collect_sorted_rows(
        write_warc(pages, str(output_dir), DATE, file_bytes=500)
    )
    assert len(manifest) > 1 and sum(n for _, n, _ in manifest) == len(rows)
    assert all(
        gzip.decompress((output_dir / name).read_bytes()).startswith(b"WARC/1.1\r\n")
        for name, *_ in manifest
    )

    records = read_warc(spark, str(output_dir))
    normalized_urls = {
        None: "about:blank",
        rows[4][1]: "http://c.test/%C3%A9%0D%0AX:%20y",
    }
    expected = [
        (normalized_urls.get(url, url), (html or "").encode()) for _, url, html in rows
    ]
    assert_same_rows(records.filter("sound").select("target_uri", "content"), expected)
    assert_same_rows(
        records.groupBy("file").agg(F.count_distinct("record_id"), F.sum("length")),
        manifest,
    )
    with pytest.raises(FileExistsError):
        write_warc(pages, str(output_dir), DATE)


def test_split_read_matches_unsplit_read(spark, tmp_path):
    def build_archive(encode):
        nested_archive = b"".join(encode(record(n)) for n in range(100, 108))
        records = [
            encode(record(n, nested_archive if n == 2 else b"page")) for n in range(9)
        ]
        return b"".join([*records[:5], records[5][:-9], b"junk" * 200, *records[6:]])[
            :-3
        ]

    (tmp_path / "plain.warc").write_bytes(build_archive(bytes))
    (tmp_path / "stored.warc.gz").write_bytes(
        build_archive(lambda data: gzip.compress(data, compresslevel=0, mtime=0))
    )
    (tmp_path / "small.warc").write_bytes(record(0))
    split_df = read_warc(
        spark, str(tmp_path), split_bytes=2 * RECORD_SIZE + 50
    ).withColumn("task", F.spark_partition_id())
    actual = split_df.collect()
    assert sorted(row[:-1] for row in actual) == sorted(
        map(tuple, read_warc(spark, str(tmp_path)).collect())
    )
    assert len({row.task for row in actual if row.file == "plain.warc"}) > 3


def test_audit_locates_each_fault_type(spark, tmp_path):
    intact = [record(n) for n in range(6)]
    first = write_files(
        tmp_path / "first",
        a=[*intact[:2], record(2, b"fake"), *intact[3:]],
        b=intact,
        c=intact[:1],
    )
    second = write_files(
        tmp_path / "second",
        a=[intact[0], intact[1].replace(b"page", b"pagE"), *intact[2:]],
        b=intact,
        c=intact[:1],
    )
    third = write_files(
        tmp_path / "third", a=[*intact, b"junk"], b=[*intact[:4], intact[5]]
    )
    forest = MerkleForest.build(
        spark,
        {"first": first, "second": second, "third": third},
        range_bytes=300,
        fan_out=2,
    )
    assert_same_rows(
        forest.audit().drop("target_uri"),
        [
            (
                "first",
                "a.warc",
                2 * RECORD_SIZE,
                RECORD_SIZE,
                "altered",
                "<002>",
                "second",
            ),
            ("second", "a.warc", RECORD_SIZE, RECORD_SIZE, "damaged", "<001>", "first"),
            ("third", "a.warc", 6 * RECORD_SIZE, 4, "damaged", None, None),
            (
                "third",
                "b.warc",
                4 * RECORD_SIZE,
                RECORD_SIZE,
                "missing",
                "<004>",
                "first",
            ),
            (
                "third",
                "b.warc",
                4 * RECORD_SIZE,
                RECORD_SIZE,
                "moved",
                "<005>",
                "first",
            ),
            ("third", "c.warc", 0, RECORD_SIZE, "missing", "<000>", "first"),
        ],
    )


def test_compares_only_differing_subtrees(spark, tmp_path, monkeypatch):
    intact = [record(n) for n in range(512)]
    compared_counts = []
    original_differing = MerkleForest._differing
    left = write_files(tmp_path / "left", a=intact, b=intact)
    right = write_files(
        tmp_path / "right",
        a=intact,
        b=[*intact[:300], record(300, b"fake"), *intact[301:]],
    )
    forest = MerkleForest.build(
        spark, {"left": left, "right": right}, range_bytes=RECORD_SIZE, fan_out=8
    )
    monkeypatch.setattr(
        MerkleForest,
        "_differing",
        lambda *args: compared_counts.append(args[1].count())
        or original_differing(*args),
    )
    assert_same_rows(forest.differing_leaves(), [("b.warc", 300)])
    assert compared_counts == [4, 16, 16, 16]
    assert_same_rows(
        forest.roots().groupBy("file").agg(F.count_distinct("hash")),
        [("a.warc", 1), ("b.warc", 2)],
    )


def test_detects_bit_flip_anywhere_in_compressed_record(spark, tmp_path):
    members = [gzip.compress(record(n), mtime=0) for n in range(3)]
    offsets = range(len(members[0]), len(members[0]) + len(members[1]), 3)
    for replica in ("primary", "mirror"):
        (tmp_path / replica).mkdir()
        for offset in offsets:
            content = bytearray(b"".join(members))
            content[offset] ^= replica == "mirror"
            (tmp_path / replica / f"{offset}.warc.gz").write_bytes(content)
    faults = queries.archive_faults(spark, tmp_path).select(
        "replica", "file", "offset", "length", "record_id"
    )
    assert_same_rows(
        faults,
        [
            ("mirror", f"{offset}.warc.gz", len(members[0]), len(members[1]), "<001>")
            for offset in offsets
        ],
    )


def test_empty_input_produces_no_files_or_faults(spark, tmp_path):
    assert write_warc(
        create_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path), DATE
    ).isEmpty()
    assert queries.archive_faults(
        spark, {"primary": tmp_path, "mirror": tmp_path}
    ).isEmpty()
