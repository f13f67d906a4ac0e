"""Merge-on-read Parquet tables with atomic commits.

A commit writes only the changed rows to new folders (parts), then publishes a small versioned manifest listing the
parts of every table. A run that stops before publishing has no visible effect, and files are never rewritten or
deleted. A store supports one writer at a time.
"""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from tallygraph.session import default_settings
from tallygraph.sources import files
from tallygraph.sources.sinks import range_partition_and_sort, write_table_with_metrics

DELETED = "_deleted"

# Compact a table's newest parts once it has more than this many, to bound read amplification.
MAX_PARTS = 12
# Lookups push down an IN filter for up to this many values, and a min/max range filter beyond that.
MAX_LISTED_VALUES = 1000

# Parquet has no min/max statistics for timestamps in Spark's default encoding (INT96).
_COMPARABLE_TIMES = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Files are never deleted, so stronger compression pays off.
_SMALL_FILES = {"spark.sql.parquet.compression.codec": "zstd"}


@dataclass(frozen=True)
class Table:
    """A stored table definition. Rows are upserted by ``keys``, or appended if there are no keys.

    Files are sorted by the ``order`` columns, enabling data skipping on the first one (an integer or timestamp).
    ``remarks`` lists extra columns on change rows that ``commit`` returns but that are not in the table schema.
    Changes to a ``presorted`` table must already be sorted, and are written without another shuffle or sort.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    remarks: tuple[str, ...] = ()
    presorted: bool = False


class _Part(NamedTuple):
    folder: str
    n_rows: int


class Store:
    """A snapshot of the tables under one folder, as of when this instance was opened or last committed."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self.version = self._latest_version()
        manifest = (
            json.loads(files.read_text(spark, self._manifest_path(self.version)))
            if self.version
            else {}
        )
        self._parts = {
            name: [_Part(*part) for part in parts]
            for name, parts in manifest.get("parts", {}).items()
        }
        self.notes: dict[str, Any] = manifest.get("notes", {})

    @property
    def is_empty(self) -> bool:
        """Whether the store has no commits."""
        return self.version == 0

    def read(self, table: Table) -> DataFrame:
        """Return a snapshot of the table's current rows, unaffected by later commits."""
        return (
            self._merge(table, self._parts.get(table.name, []))
            .filter(~F.col(DELETED))
            .drop(DELETED)
        )

    def read_near(self, table: Table, lookup_df: DataFrame) -> DataFrame:
        """Return a superset of the current rows that match ``lookup_df`` on the table's first sort column.

        Files and pages that cannot contain a match are skipped. ``lookup_df`` should be materialized.
        """
        if not (table.order and table.name in self._parts):
            return self.read(table)
        column = F.col(table.order[0])
        # Collect timestamps as epoch microseconds, since Python would convert them to its local time zone.
        is_timestamp = isinstance(
            lookup_df.schema[table.order[0]].dataType, TimestampType
        )
        encoded, decode = (
            (F.unix_micros(column), F.timestamp_micros)
            if is_timestamp
            else (column, F.lit)
        )
        values = [
            value
            for (value,) in lookup_df.select(encoded)
            .distinct()
            .limit(MAX_LISTED_VALUES + 1)
            .collect()
        ]
        if len(values) <= MAX_LISTED_VALUES and not is_timestamp:
            predicate = column.isin([value for value in values if value is not None])
            has_null = None in values
        else:
            *bounds, has_null = lookup_df.agg(
                F.min(encoded), F.max(encoded), F.bool_or(column.isNull())
            ).first()
            predicate = column.between(
                *(decode(F.lit(bound).cast("long")) for bound in bounds)
            )
        return self.read(table).filter(
            predicate | column.isNull() if has_null else predicate
        )

    def read_matching(self, table: Table, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows whose keys are in ``lookup_df``. A small lookup avoids shuffling the table."""
        return self.read_near(table, lookup_df).join(
            lookup_df, list(table.keys), "left_semi"
        )

    def absent(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` not yet in the table (null-safe). ``rows`` must be deduplicated and materialized."""
        condition = F.expr(
            " AND ".join(
                f"held.`{column}` <=> offered.`{column}`" for column in rows.columns
            )
        )
        existing = (
            self.read_near(table, rows)
            .alias("held")
            .join(rows.alias("offered"), condition, "left_semi")
        )
        return rows.alias("offered").join(existing, condition, "left_anti")

    def require(self, **notes: Any) -> None:
        """Raise ``ValueError`` if the store was built with settings that conflict with ``notes``."""
        for name, value in notes.items():
            if self.notes.get(name, value) != value:
                raise ValueError(
                    f"{self._path} was built with {name} {self.notes[name]}, not {value}"
                )

    def create(self, tables: Mapping[Table, DataFrame], **notes: Any) -> None:
        """Make the initial ``commit``. Raise ``ValueError`` if the store already has one."""
        if not self.is_empty:
            raise ValueError(f"{self._path} already holds tables")
        self.commit(tables, **notes)

    def commit(
        self, changes: Mapping[Table, DataFrame], **notes: Any
    ) -> dict[Table, DataFrame]:
        """Atomically apply changes to multiple tables and record ``notes`` as job progress metadata.

        Changes to a keyed table must have at most one row per key; a row with ``DELETED`` set to true deletes its key.
        Returns the changes as written. A no-op commit does not create a new version.
        """
        parts, written = dict(self._parts), {}
        for table, rows in changes.items():
            part, written[table] = self._write(
                table, rows, table.name not in parts, table.presorted
            )
            if part.n_rows:
                parts[table.name] = self._compact(
                    table, [*parts.get(table.name, []), part]
                )
        notes = {**self.notes, **notes}
        if parts != self._parts or notes != self.notes or self.is_empty:
            manifest = json.dumps({"parts": parts, "notes": notes})
            files.publish_text(
                self._spark, self._manifest_path(self.version + 1), manifest
            )
            self.version, self._parts, self.notes = self.version + 1, parts, notes
        return written

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        by_range: bool = True,
        presorted: bool = False,
    ) -> tuple[_Part, DataFrame]:
        """Write a new part. Only large parts (initial and compacted) justify the range-partitioning shuffle."""
        folder = f"{table.name}/{uuid.uuid4().hex}"
        columns = [
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(table.schema)
        ]
        columns += [
            extra_column
            for extra_column in table.remarks
            if extra_column in rows.columns
        ]
        rows = rows.select(
            *columns,
            F.col(DELETED) if DELETED in rows.columns else F.lit(False).alias(DELETED),
        )
        if table.order and not presorted:
            rows = (
                range_partition_and_sort(rows, *table.order)
                if by_range
                else rows.sortWithinPartitions(*table.order)
            )
        with default_settings(rows.sparkSession, _COMPARABLE_TIMES | _SMALL_FILES):
            written, metrics = write_table_with_metrics(
                rows, f"{self._path}/{folder}", n=F.count("*")
            )
        return _Part(folder, metrics["n"]), written.drop(DELETED)

    def _merge(self, table: Table, parts: list[_Part]) -> DataFrame:
        """Return the latest row per key. The base part holds most rows, so it is anti-joined rather than aggregated."""
        if not table.keys or len(parts) < 2:
            return self._scan(table, parts)
        base, *updates = (self._scan(table, [part]) for part in parts)
        latest = updates[0]
        if len(updates) > 1:
            history = reduce(
                DataFrame.union,
                (rows.withColumn("_n", F.lit(n)) for n, rows in enumerate(updates)),
            )
            latest_row = F.max_by(F.struct(*base.columns), "_n").alias("_newest")
            latest = history.groupBy(*table.keys).agg(latest_row).select("_newest.*")
        return latest.unionByName(base.join(latest, list(table.keys), "left_anti"))

    def _compact(self, table: Table, parts: list[_Part]) -> list[_Part]:
        """Compact from the first part no larger than all later parts combined, so large parts are rarely rewritten."""
        if len(parts) <= MAX_PARTS:
            return parts
        sizes = [part.n_rows for part in parts]
        start_index = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(parts) - 2,
        )
        merged = self._merge(table, parts[start_index:])
        part, _ = self._write(
            table, merged if start_index else merged.filter(~F.col(DELETED))
        )
        return [*parts[:start_index], part]

    def _scan(self, table: Table, parts: list[_Part]) -> DataFrame:
        reader = self._spark.read.schema(f"{table.schema}, {DELETED} boolean")
        rows = reader.parquet(*(f"{self._path}/{part.folder}" for part in parts))
        return rows if parts else rows.limit(0)

    def _manifest_path(self, version: int) -> str:
        return f"{self._path}/manifests/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no manifest listing is needed."""
        version, stride = 0, 1
        while stride:
            if files.exists(self._spark, self._manifest_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version
