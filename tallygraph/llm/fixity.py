"""Integrity checks for WARC archive replicas using Merkle trees.

Each file is split into byte ranges. A leaf hashes the ordered offsets and digests of the records that start in its
range, and each parent hashes its children, up to one root per file. Comparison starts at the roots and descends only
into mismatched subtrees, so auditing an intact archive compares one hash per file.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallygraph import scratch
from tallygraph.llm.warc import read_warc

RANGE_BYTES = 1 << 16
FAN_OUT = 32


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees for every file in all ``replicas``.

    ``levels`` holds one ``replica, file, node, hash`` table per level, from leaves to roots. The children of node ``n``
    start at ``n * fan_out``. ``extents`` holds the ``read_warc`` rows with their replica and leaf ``node``.
    """

    replicas: tuple[str, ...]
    extents: DataFrame
    levels: tuple[DataFrame, ...]
    fan_out: int

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        replica_dirs: Mapping[str, str],
        range_bytes: int = RANGE_BYTES,
        fan_out: int = FAN_OUT,
    ) -> "MerkleForest":
        """Build the trees, reading each file once. ``replica_dirs`` maps replica names to paths, most trusted first."""
        scans = (
            read_warc(spark, path, with_content=False).withColumn(
                "replica", F.lit(replica)
            )
            for replica, path in replica_dirs.items()
        )
        bucketed = (
            reduce(DataFrame.union, scans)
            .drop("content")
            .withColumn("node", F.expr(f"offset div {range_bytes}"))
        )
        extents = scratch.save(bucketed, last=F.coalesce(F.max("node"), F.lit(0)))
        levels = [
            _build_parent_level(
                extents.rows, F.col("node"), "leaf", F.col("offset"), F.hex("sha256")
            )
        ]
        while fan_out ** (len(levels) - 1) <= extents.measures["last"]:
            levels.append(
                _build_parent_level(
                    levels[-1],
                    F.expr(f"node div {fan_out}"),
                    "branch",
                    F.col("node"),
                    F.col("hash"),
                )
            )
        return cls(tuple(replica_dirs), extents.rows, tuple(levels), fan_out)

    def roots(self) -> DataFrame:
        """Return ``replica, file, hash`` for each root. A root hash covers every byte of its file."""
        return self.levels[-1].drop("node")

    def differing_leaves(self) -> DataFrame:
        """Traverse the trees top-down and return ``file, node`` for leaves that differ between replicas."""
        mismatches = self._differing(self.levels[-1])
        for level in reversed(self.levels[:-1]):
            if not mismatches.measures["n"]:
                break
            children = level.withColumn("parent", F.expr(f"node div {self.fan_out}"))
            candidates = children.join(
                mismatches.rows.toDF("file", "parent"), ["file", "parent"], "left_semi"
            )
            mismatches = self._differing(candidates)
        return mismatches.rows

    def audit(self) -> DataFrame:
        """Return ``replica, file, offset, length, problem, record_id, target_uri, restore_from`` for every fault.

        A valid record in any replica is expected in all of them. The canonical version is the one held by the most
        replicas, with ties broken by trust order, and ``restore_from`` names a replica that has it. Other copies may be
        ``altered``, ``moved`` to another offset, or ``missing``. Bytes that do not form a valid record are ``damaged``;
        if a record is expected at that offset, the row has its id and at least its length. Records with duplicate ids
        are matched in offset order. Identical replicas produce no rows, even if all are empty or identically corrupted.
        """
        candidates = self.extents.join(
            self.differing_leaves(), ["file", "node"], "left_semi"
        )
        with_counts = candidates.withColumn(
            "holders", F.count("*").over(Window.partitionBy("file", "offset", "sha256"))
        )
        mismatches = scratch.materialize(
            with_counts.filter(F.col("holders") < len(self.replicas))
        )
        location_cols = ["replica", "file", "offset"]
        damaged = mismatches.filter("NOT sound").selectExpr(
            *location_cols, "'missing' AS problem", "length AS damaged_length"
        )
        faults = self._record_faults(mismatches.filter("sound")).join(
            damaged, [*location_cols, "problem"], "full"
        )
        return faults.select(
            *location_cols,
            F.greatest("damaged_length", "length").alias("length"),
            F.when(F.isnull("damaged_length"), F.col("problem"))
            .otherwise("damaged")
            .alias("problem"),
            "record_id",
            "target_uri",
            "restore_from",
        )

    def _differing(self, nodes: DataFrame) -> scratch.MaterializedTable:
        is_consistent = (F.count("*") == len(self.replicas)) & (
            F.min("hash") == F.max("hash")
        )
        compared = nodes.groupBy("file", "node").agg(is_consistent.alias("agreed"))
        return scratch.save(
            compared.filter("NOT agreed").drop("agreed"), n=F.count("*")
        )

    def _record_faults(self, records: DataFrame) -> DataFrame:
        """Compare each replica's version of each record with the canonical version."""
        replicas = F.lit(list(self.replicas))
        occurrence = F.row_number().over(
            Window.partitionBy("file", "record_id", "replica").orderBy("offset")
        )
        sort_keys = (-F.col("holders")).alias("dissent"), F.array_position(
            replicas, F.col("replica")
        ).alias("trust")
        version = F.struct(
            *sort_keys, "replica", "offset", "length", "sha256", "target_uri"
        )
        versions_by_replica = F.map_from_entries(
            F.collect_list(F.struct("replica", version))
        )
        expected = (
            records.withColumn("occurrence", occurrence)
            .groupBy("file", "record_id", "occurrence")
            .agg(F.min(version).alias("right"), versions_by_replica.alias("versions"))
            .withColumn("replica", F.explode(replicas))
        )
        canonical = F.col("right")
        actual = F.try_element_at("versions", "replica")
        problem = (
            F.when(actual.isNull(), "missing")
            .when(actual["sha256"] != canonical["sha256"], "altered")
            .when(actual["offset"] != canonical["offset"], "moved")
        )
        return expected.filter(problem.isNotNull()).select(
            "replica",
            "file",
            *(
                F.coalesce(actual, canonical)[name].alias(name)
                for name in ("offset", "length")
            ),
            problem.alias("problem"),
            "record_id",
            canonical["target_uri"].alias("target_uri"),
            canonical["replica"].alias("restore_from"),
        )


def _build_parent_level(
    children: DataFrame,
    parent: Column,
    node_type: str,
    position: Column,
    digest: Column,
) -> DataFrame:
    """Materialize the tree level above ``children``. The range size or fan-out bounds the rows collected per node."""
    sorted_children = F.array_sort(
        F.collect_list(F.struct(position.alias("position"), digest.alias("digest")))
    )
    serialized = F.transform(
        sorted_children,
        lambda child: F.concat_ws(":", child["position"], child["digest"]),
    )
    grouped = children.groupBy("replica", "file", parent.alias("parent"))
    hashed = grouped.agg(
        F.sha2(F.concat_ws(" ", F.lit(node_type), serialized), 256).alias("hash")
    )
    return scratch.materialize(hashed.withColumnRenamed("parent", "node"))
