"""Read and write WARC files (ISO 28500), either uncompressed or with one gzip member per record.

Executors stream files directly through ``pyarrow.fs``, so a task holds one record at a time regardless of file size.
The reader accounts for every byte: anything that is not a valid record is reported as a corrupt byte range, and reading
resumes at the next valid record. Files well above the customary 1 GB are split across tasks at record boundaries.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallygraph import scratch
from tallygraph.llm.batches import SLICE_BYTES, Columns, map_batches
from tallygraph.shipping import ship_package
from tallygraph.sources import files

TARGET_FILE_BYTES = 1 << 30

_RECORD_END = b"\r\n\r\n"
_PLAIN_START = b"WARC/1."
_GZIP_START = b"\x1f\x8b\x08"
_READ_BYTES = 1 << 13
_BUFFER_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 24

_EXTENT_SCHEMA = """
    file string, offset long, length long, sha256 binary, sound boolean,
    record_id string, record_type string, target_uri string, content binary
"""


class _Record(NamedTuple):
    headers: dict[str, str]
    content: bytes
    end: int


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    capture_date: str,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write each ``page_id, url, html`` row as a compressed resource record, and return ``file, n_records, length``.

    ``capture_date`` is a timestamp such as ``2024-01-01T00:00:00Z``. Rows are not deduplicated. Null HTML is written as
    empty content, a null URL as ``about:blank``, and empty input produces no files. Each file is written atomically,
    and task retries are idempotent. Raises ``FileExistsError`` if ``output_dir`` is not empty.
    """
    spark = pages_df.sparkSession
    if files.exists(spark, output_dir) and not files.is_empty_folder(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    output_uri = files.qualify_path(spark, output_dir)
    filesystem, path = resolve_filesystem(output_uri)
    filesystem.create_dir(path)
    ship_package(spark)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        rows = (row for batch in batches for row in zip(*batch.columns))
        records = (
            _serialize_record(f"{partition_id}/{row_index}", capture_date, *row)
            for row_index, row in enumerate(rows)
        )
        for file_index, first_record in zip(count(), records):
            file_name = f"part-{partition_id:05d}-{file_index:03d}.warc.gz"
            n_records, length = _write_file(
                output_uri, file_name, chain([first_record], records), file_bytes
            )
            yield pa.record_batch(
                {"file": [file_name], "n_records": [n_records], "length": [length]}
            )

    columns = (
        F.col("page_id").cast("string"),
        F.col("url").cast("binary"),
        F.col("html").cast("binary"),
    )
    return scratch.materialize(
        pages_df.select(*columns).mapInArrow(
            write_partition, "file string, n_records long, length long"
        )
    )


def read_warc(
    spark: SparkSession,
    input_dir: str,
    with_content: bool = True,
    split_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Return one row per record or corrupt byte range in the ``.warc`` and ``.warc.gz`` files under ``input_dir``.

    ``file`` is relative to ``input_dir``. The ``offset`` and ``length`` ranges cover each file without gaps, and
    ``sha256`` hashes the stored bytes of each range. ``sound`` is true for well-formed records that pass the gzip and
    block digest checks. These have ``record_id``, ``record_type``, ``target_uri`` and, if requested, ``content``.
    Files of at least twice ``split_bytes`` are read in splits of about ``split_bytes``, which does not affect the result.
    """
    root = files.qualify_path(spark, input_dir)

    def read_splits(splits: pa.RecordBatch) -> Iterator[Columns]:
        for path, start, end in zip(*splits.to_pydict().values()):
            with _open_buffered(path) as stream:
                yield from _batch_extents(
                    _scan_extents(
                        stream, path.removeprefix(f"{root}/"), start, end, with_content
                    )
                )

    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return map_batches(
        _plan_splits(reader.load(input_dir), split_bytes), read_splits, _EXTENT_SCHEMA
    )


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path (with a scheme, but not URL-encoded) to a PyArrow filesystem and a path within it."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def _serialize_record(
    row_key: str, capture_date: str, page_id: pa.Scalar, url: pa.Scalar, html: pa.Scalar
) -> bytes:
    content = html.as_py() or b""
    target_uri = quote(url.as_py() or "about:blank", safe="%:/?#[]@!$&'()*+,;=")
    digest = base64.b32encode(hashlib.sha1(content).digest()).decode()
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri} {capture_date} {digest} {page_id} {row_key}').urn}>",
        "WARC-Date": capture_date,
        "WARC-Target-URI": target_uri,
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(content),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return gzip.compress(
        header_text.encode() + _RECORD_END + content + _RECORD_END,
        compresslevel=4,
        mtime=0,
    )


def _write_file(
    output_dir: str, file_name: str, records: Iterable[bytes], target_bytes: int
) -> tuple[int, int]:
    """Write records until the file reaches ``target_bytes``, and return the number of records and bytes written."""
    filesystem, path = resolve_filesystem(output_dir)
    temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}"
    n_records = 0
    length = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for record in records:
            n_records, length = n_records + 1, length + stream.write(record)
            if length >= target_bytes:
                break
    filesystem.move(temp_path, f"{path}/{file_name}")
    return n_records, length


def _open_buffered(path: str) -> BinaryIO:
    filesystem, fs_path = resolve_filesystem(path)
    return io.BufferedReader(filesystem.open_input_file(fs_path), _BUFFER_BYTES)


def _plan_splits(files_df: DataFrame, split_bytes: int) -> DataFrame:
    """Return ``path, start, end`` input splits: one per small file, and several record-aligned splits per large file.

    A large file is first scanned in fixed-size ranges, each from its first valid record to the end of its last. That
    first record may be nested in an earlier record's content (e.g. an archived WARC file), so split boundaries use the
    running maximum of the end offsets.
    """
    is_large = F.col("length") >= 2 * split_bytes
    whole_files_df = files_df.filter(~is_large).selectExpr(
        "path", "0L AS start", "length AS end"
    )
    start_offsets = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    ).alias("start")
    ranges_df = files_df.filter(is_large).select("path", start_offsets)
    n_ranges = ranges_df.count()
    if not n_ranges:
        return whole_files_df

    def scan_ranges(batch: pa.RecordBatch) -> Iterator[Columns]:
        for path, start in zip(*batch.to_pydict().values()):
            with _open_buffered(path) as stream:
                extents = _scan_extents(
                    stream, path, start, start + split_bytes, with_content=False
                )
                yield {
                    "path": [path],
                    "start": [start],
                    "end": [
                        max(extent["offset"] + extent["length"] for extent in extents)
                    ],
                }

    scanned_df = scratch.materialize(
        map_batches(
            ranges_df.repartition(n_ranges),
            scan_ranges,
            "path string, start long, end long",
        )
    )
    file_window = Window.partitionBy("path").orderBy("start")
    splits_df = scanned_df.withColumn("end", F.max("end").over(file_window)).withColumn(
        "start", F.lag("end", 1, 0).over(file_window)
    )
    return whole_files_df.unionByName(
        splits_df.filter("start < end").repartition(n_ranges)
    )


def _scan_extents(
    stream: BinaryIO, file_name: str, offset: int, stop_offset: int, with_content: bool
) -> Iterator[dict]:
    """Yield consecutive extents (records or corrupt byte ranges) from ``offset`` that start before ``stop_offset``."""
    read_record, marker = (
        (_read_compressed_record, _GZIP_START)
        if file_name.endswith(".gz")
        else (_read_plain_record, _PLAIN_START)
    )
    file_size = stream.seek(0, io.SEEK_END)
    while offset < min(stop_offset, file_size):
        record = read_record(stream, offset)
        end = (
            record.end
            if record
            else next(
                (
                    pos
                    for pos in _find_marker_offsets(stream, marker, offset + 1)
                    if read_record(stream, pos)
                ),
                file_size,
            )
        )
        headers = record.headers if record else {}
        yield {
            "file": file_name,
            "offset": offset,
            "length": end - offset,
            "sha256": _hash_range(stream, offset, end),
            "sound": record is not None,
            "record_id": headers.get("warc-record-id"),
            "record_type": headers.get("warc-type"),
            "target_uri": headers.get("warc-target-uri"),
            "content": record.content if record and with_content else None,
        }
        offset = end


def _batch_extents(extents: Iterator[dict]) -> Iterator[Columns]:
    for first_extent in extents:
        batch, batch_bytes = [first_extent], 0
        while batch_bytes < SLICE_BYTES and (extent := next(extents, None)):
            batch.append(extent)
            batch_bytes += extent["length"] + len(extent["content"] or b"")
        yield {column: [extent[column] for extent in batch] for column in first_extent}


def _read_plain_record(stream: BinaryIO, offset: int) -> _Record | None:
    """Parse the uncompressed record at ``offset``, or return None if no valid record starts there."""
    stream.seek(offset)
    if not re.fullmatch(rb"WARC/1\.\d\r\n", stream.readline(16)):
        return None
    headers = {}
    while (line := stream.readline(_MAX_HEADER_BYTES)) != b"\r\n":
        if (
            not line.endswith(b"\r\n")
            or line.startswith(_PLAIN_START)
            or stream.tell() - offset > _MAX_HEADER_BYTES
        ):
            return None
        name, _, value = line.decode(errors="replace").partition(":")
        headers[name.lower()] = value.strip()
    if not re.fullmatch("[0-9]{1,12}", headers.get("content-length", "")):
        return None
    start = stream.tell()
    length = int(headers["content-length"])
    content = b"".join(_read_chunks(stream, start, start + length))
    if stream.read(len(_RECORD_END)) != _RECORD_END or not _digest_matches(
        headers.get("warc-block-digest", ""), content
    ):
        return None
    return _Record(headers, content, stream.tell())


def _read_compressed_record(stream: BinaryIO, offset: int) -> _Record | None:
    """Parse the record in the gzip member at ``offset``, or return None if no valid record starts there."""
    stream.seek(offset)
    decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
    decompressed = io.BytesIO()
    try:
        while not decompressor.eof and (chunk := stream.read(_READ_BYTES)):
            decompressed.write(decompressor.decompress(chunk))
    except zlib.error:
        return None
    length = decompressed.tell()
    record = _read_plain_record(decompressed, 0) if decompressor.eof else None
    return (
        record._replace(end=stream.tell() - len(decompressor.unused_data))
        if record and record.end == length
        else None
    )


def _digest_matches(expected_digest: str, content: bytes) -> bool:
    """Check ``content`` against a base32 or hex digest. Unknown algorithms cannot be verified, so they pass."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )


def _read_chunks(stream: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    stream.seek(start)
    while chunk := stream.read(min(_BUFFER_BYTES, end - start)):
        start += len(chunk)
        yield chunk


def _hash_range(stream: BinaryIO, start: int, end: int) -> bytes:
    digest = hashlib.sha256()
    for chunk in _read_chunks(stream, start, end):
        digest.update(chunk)
    return digest.digest()


def _find_marker_offsets(stream: BinaryIO, marker: bytes, offset: int) -> Iterator[int]:
    """Yield the byte offset of each occurrence of ``marker`` at or after ``offset``."""
    while True:
        stream.seek(offset)
        window = stream.read(_READ_BYTES + len(marker) - 1)
        yield from (
            offset + match.start() for match in re.finditer(re.escape(marker), window)
        )
        if len(window) <= _READ_BYTES:
            return
        offset += _READ_BYTES
