"""An exact Jaccard self-join on word shingles, using the grouped prefix join (Bouros, Ge and Mamoulis, 2012).

With shingles ordered from rare to common, two similar sets must share one of their first few tokens, the *prefix*.

1. Sets with the same prefix and size are collapsed into a group.
2. Similar groups are packed into blocks of bounded size. Two blocks are compared only if they share a prefix token,
   so a large *family* (a bucket of near-duplicates with the same MinHash) is spread over many tasks and unrelated
   documents are never compared.
3. Within each block pair, candidate group pairs are pruned by the size and prefix filters.
4. The remaining pairs are expanded to their members and verified by computing exact intersection sizes.

Links (similar pairs) are counted in the task that finds them, and only a spanning forest is written, so the row count
is not quadratic in family size. Quadratic work is also avoided for members of a large family that are close to its
*core*, the tokens that most members contain: verifying each against the core proves that they form a *clique*.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygraph import scratch
from tallygraph.llm.batches import (
    Columns,
    map_batches,
    lengths_to_offsets,
    temp_column_name,
)
from tallygraph.llm.shingles import POSTINGS_PER_BUCKET, ShingleSets, row_key
from tallygraph.operators.graph.structure import connected_components
from tallygraph.operators.skew import join_dimension, self_join_within_groups
from tallygraph.operators.summaries import count_by_key
from tallygraph.session import default_settings

# Every step writes its result to a table, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# A member occupies one slot in a block, plus one more per this many tokens.
_TOKENS_PER_SLOT = 512
_TOKENS_PER_MATMUL = 4096
# A near-duplicate that lacks a core's lowest token falls into the family keyed by one of the next few tokens.
_FAMILIES_PER_CORE = 8


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``width`` words becomes
    a single shingle. A text that is null or has no words has no shingles and matches nothing.
    Texts are never truncated and are scanned twice, so the input should be a materialized table. ``block_size`` and
    ``postings_per_bucket`` bound per-task memory and do not affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    block_size: int = 512
    postings_per_bucket: int = POSTINGS_PER_BUCKET

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "The width must be at least 1, and the threshold above 0 and at most 1"
            )

    def components(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Return ``doc_id, n_shingles, component_id, n_links`` for every row. Empty input gives empty output.

        ``component_id`` is the minimum id in the document's connected component, and ``n_links`` is the number of
        other rows linked to it. Every row counts as a document, even with a duplicate text or id. Rows with a null
        id are matched, but a null is never chosen as the minimum id. Other columns are ignored.
        """
        labelled = self._labelled(docs, text)
        component_ids = labelled.groupBy("label").agg(
            F.min("doc_id").alias("component_id")
        )
        return join_dimension(labelled, component_ids, "label").select(
            "doc_id", "n_shingles", "component_id", "n_links"
        )

    def deduplicate(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Keep the row with the lowest id in each connected component, with all its columns unchanged.

        Rows with the same id and text are reduced to one, even if the text is empty.
        """
        key_col = temp_column_name()
        row_num_col = temp_column_name()
        canonical_key = F.min_by(
            "row_key", F.struct(F.isnull("doc_id"), "doc_id", "row_key")
        ).alias(key_col)
        retained = self._labelled(docs, text).groupBy("label").agg(canonical_key)
        numbered = docs.withColumn(key_col, row_key(text)).withColumn(
            row_num_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        return (
            numbered.filter(F.col(row_num_col) == 1)
            .join(retained.select(key_col), key_col, "left_semi")
            .drop(key_col, row_num_col)
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _labelled(self, docs: DataFrame, text: str) -> DataFrame:
        """Return each row's ``doc_id, row_key, n_shingles, n_links`` and its connected component ``label``."""
        with default_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
            sets = ShingleSets(docs, self.width, text, self.postings_per_bucket)
            doc_counts = (
                sets.documents.filter(F.isnotnull("set_id"))
                .groupBy("set_id")
                .agg(F.count("*").alias("copies"))
            )
            # Equal-sized sets that differ only in shingles unique to them link to the same sets, so share a twin_id.
            twin_id = F.unhex(
                F.sha2(
                    F.concat_ws(" ", "size", F.col("tokens").cast("array<string>")), 256
                )
            )
            shared_tokens = sets.shared_tokens(
                partial(_min_overlap, self._ratio)
            ).withColumn("twin_id", twin_id)
            saved_sets = scratch.save(shared_tokens)
            grouped = scratch.save(
                self._members(saved_sets.rows.join(doc_counts, "set_id"))
            )
            members = scratch.save(self._with_cliques(grouped.rows))
            grouped.discard()
            linked = join_dimension(
                saved_sets.rows.select("set_id", "twin_id"),
                self._linked(members.rows),
                "twin_id",
            )
            inner_links = (
                F.when(F.col("twins_link"), F.col("weight")).otherwise(F.col("copies"))
                - 1
            )
            set_labels = doc_counts.join(linked, "set_id", "left").filter(
                "copies > 1 OR twin_id IS NOT NULL"
            )
            set_labels = scratch.materialize(
                set_labels.select(
                    "set_id",
                    F.coalesce(
                        F.col("component").cast("string"), F.hex("set_id")
                    ).alias("label"),
                    (inner_links + F.coalesce("outer_links", F.lit(0))).alias(
                        "n_links"
                    ),
                )
            )
        saved_sets.discard()
        members.discard()
        labelled = join_dimension(sets.documents, set_labels, "set_id", "left").fillna(
            {"n_links": 0}
        )
        return labelled.withColumn("label", F.coalesce("label", "row_key"))

    def _members(self, sets: DataFrame) -> DataFrame:
        """Aggregate to one member row per ``twin_id``, with its document count (``weight``), prefix and group."""
        num, den = self._ratio.as_integer_ratio()
        members = sets.groupBy("twin_id", "size", "tokens").agg(
            F.sum("copies").alias("weight")
        )
        # Shingles unique to a set are its rarest, so they fill the start of its prefix and are omitted here.
        min_overlap = F.expr(f"int(({num} * size + {den - 1}) div {den})")
        prefix = F.slice("tokens", 1, F.size("tokens") - min_overlap + 1)
        return members.withColumns(
            {
                "member": F.monotonically_increasing_id(),
                "twins_link": F.expr(
                    f"{num + den}L * size(tokens) >= {2 * num} * size"
                ),
                "prefix": prefix,
                "group": F.xxhash64("size", prefix),
                # Similar sets usually have the same MinHash, especially once their rarest tokens are excluded.
                "family": F.array_min(F.slice("tokens", -min_overlap, min_overlap)),
            }
        )

    def _with_cliques(self, members: DataFrame) -> DataFrame:
        """Assign a ``clique`` to members that are close to a core. Each clique becomes a separate family.

        Sets that contain ``a`` and ``b`` of a core's ``c`` tokens share at least ``a + b - c``. A member is close
        if its half of that bound, ``a - c / 2``, covers its half of the overlap required for a link.
        """
        num, den = self._ratio.as_integer_ratio()
        core_overlap = "size(array_intersect(tokens, core))"
        is_close = F.expr(
            f"{num + den}L * (2 * {core_overlap} - size(core)) >= {2 * num} * size"
        )
        with_cores = join_dimension(
            members, scratch.materialize(self._cores(members)), "family", "left"
        )
        assigned = with_cores.withColumn(
            "clique", F.when(is_close, F.col("clique"))
        ).drop("core")
        return assigned.withColumn("family", F.coalesce("clique", "family"))

    def _cores(self, members: DataFrame) -> DataFrame:
        """Return ``family, clique, core`` for families larger than a block and for their related families.

        A core has at most twice as many tokens as the average member. A family with several candidate cores uses
        the one from the largest family.
        """
        families = members.groupBy("family").agg(
            F.count("*").alias("n_members"), _count_slots()
        )
        oversized = scratch.materialize(
            families.filter(F.col("places") > self.block_size)
        )
        family_tokens = join_dimension(members, oversized, "family").select(
            "family", "n_members", F.explode("tokens").alias("token")
        )
        majority_tokens = count_by_key(
            family_tokens, "family", "n_members", "token"
        ).filter("2 * n > n_members")
        cores = majority_tokens.groupBy("family", "n_members").agg(
            F.sort_array(F.collect_list("token")).alias("core")
        )
        target_families = F.array_union(
            F.array("family"), F.slice("core", 1, _FAMILIES_PER_CORE)
        )
        candidate = F.struct("n_members", F.xxhash64("family").alias("clique"), "core")
        candidates = cores.select(
            candidate.alias("offer"), F.explode(target_families).alias("taker")
        )
        best_cores = candidates.groupBy(F.col("taker").alias("family")).agg(
            F.max("offer").alias("offer")
        )
        return best_cores.select("family", "offer.clique", "offer.core")

    def _linked(self, members: DataFrame) -> DataFrame:
        """Return ``twin_id, twins_link, weight, component, outer_links`` for members with at least one link."""
        blocks = scratch.save(self._blocks(members))
        verify = partial(_verify_candidates, self._ratio)
        verified = map_batches(
            self._meetings(blocks.rows), verify, "src long, dst long, n long"
        )
        edges = scratch.materialize(verified.unionByName(_build_clique_links(members)))
        blocks.discard()
        counts = edges.groupBy(F.col("src").alias("member")).agg(
            F.sum("n").alias("outer_links")
        )
        labels = connected_components(edges.drop("n")).select(
            F.col("node_id").alias("member"), "component_id"
        )
        joined = members.join(counts.join(labels, "member"), "member", "left").filter(
            "twins_link OR outer_links > 0"
        )
        component = F.coalesce("component_id", "member").alias("component")
        return joined.select(
            "twin_id", "twins_link", "weight", component, "outer_links"
        )

    def _blocks(self, members: DataFrame) -> DataFrame:
        """Return ``block, clique, groups``. Large families are hash-partitioned by group, after salting large groups."""
        group_slots = members.groupBy("family", "group").agg(_count_slots())
        group_splits = group_slots.select(
            "family",
            "group",
            F.ceil(4 * F.col("places") / self.block_size).alias("parts"),
        )
        family_splits = group_slots.groupBy("family").agg(
            F.ceil(F.sum("places") / self.block_size).alias("shares")
        )
        with_splits = join_dimension(
            members,
            scratch.materialize(group_splits.filter("parts > 1")),
            ["family", "group"],
            "left",
        )
        with_splits = join_dimension(
            with_splits,
            scratch.materialize(family_splits.filter("shares > 1")),
            "family",
            "left",
        )
        salt = F.pmod(F.xxhash64("twin_id"), F.coalesce("parts", F.lit(1)))
        block = F.xxhash64(
            "family", F.pmod(F.xxhash64("group", salt), F.coalesce("shares", F.lit(1)))
        )
        return (
            with_splits.withColumn("block", block)
            .repartition("block")
            .groupBy("block", "clique", "size", "prefix")
            .agg(
                F.collect_list(F.struct("member", "weight", "tokens")).alias("members")
            )
            .groupBy("block", "clique")
            .agg(F.collect_list(F.struct("size", "prefix", "members")).alias("groups"))
        )

    def _meetings(self, blocks: DataFrame) -> DataFrame:
        """Return the ``left, right`` block pairs to verify. A null ``right`` means a self-join of a non-clique block.

        For two distinct blocks, only the groups with a shared token in their prefix are included.
        """
        block_cols = {"left": "left_block", "right": "right_block"}
        pairs = (
            self._block_pairs(blocks)
            .groupBy(*block_cols.values())
            .agg(F.collect_list("token").alias("shared"))
        )
        matching_groups = F.filter(
            "groups", lambda group: F.arrays_overlap(group["prefix"], "shared")
        )
        for side, block_col in block_cols.items():
            block_groups = blocks.select(F.col("block").alias(block_col), "groups")
            pairs = (
                join_dimension(pairs, block_groups, block_col)
                .withColumn(side, matching_groups)
                .drop("groups")
            )
        self_pairs = blocks.filter(F.isnull("clique")).select(
            F.col("groups").alias("left"), F.lit(None).alias("right")
        )
        return (
            pairs.repartition(*block_cols.values())
            .select(*block_cols)
            .unionByName(self_pairs)
        )

    def _block_pairs(self, blocks: DataFrame) -> DataFrame:
        """Return ``token, left_block, right_block`` for each prefix token shared by blocks that pass the size filter.

        All blocks of a clique share one ``party`` id in the self-join, so they are never paired with each other.
        """
        num, den = self._ratio.as_integer_ratio()
        index = blocks.select(
            "block",
            F.coalesce("clique", "block").alias("party"),
            F.array_min("groups.size").alias("least"),
            F.array_max("groups.size").alias("most"),
            F.array_distinct(F.flatten("groups.prefix")).alias("tokens"),
        ).select(F.explode("tokens").alias("token"), "party", "block", "least", "most")
        clique_index = scratch.materialize(index.filter("party <> block"))
        cliques = clique_index.groupBy("token", "party").agg(
            F.min("least").alias("least"), F.max("most").alias("most")
        )
        postings = index.filter("party = block").drop("block").unionByName(cliques)
        pairs = (
            self_join_within_groups(postings, ["token"], "party")
            .filter(
                f"{num} * greatest(a.least, b.least) <= {den} * least(a.most, b.most)"
            )
            .selectExpr("token", "a.party AS left_block", "b.party AS right_block")
        )
        for block_col in ("left_block", "right_block"):
            clique_blocks = clique_index.select(
                "token", F.col("party").alias(block_col), "block"
            )
            pairs = join_dimension(pairs, clique_blocks, ["token", block_col], "left")
            pairs = pairs.withColumn(block_col, F.coalesce("block", block_col)).drop(
                "block"
            )
        return pairs


def _count_slots() -> Column:
    """Return an aggregate expression, aliased ``places``, for the number of block slots that the members occupy."""
    return F.sum(1 + F.floor(F.size("tokens") / _TOKENS_PER_SLOT)).alias("places")


def _build_clique_links(members: DataFrame) -> DataFrame:
    """Link each clique member ``src`` to the lowest member ``dst``. ``n`` counts the other members' documents."""
    clique_members = members.filter(F.isnotnull("clique"))
    cliques = clique_members.groupBy("clique").agg(
        F.min("member").alias("dst"), F.sum("weight").alias("total")
    )
    return join_dimension(clique_members, cliques, "clique").selectExpr(
        "member AS src", "dst", "total - weight AS n"
    )


def _min_overlap(ratio: Fraction, sizes: np.ndarray) -> np.ndarray:
    """Return the minimum number of shingles that a set of each size must share with any similar set."""
    return -(-sizes * ratio.numerator // ratio.denominator)


class _Block:
    """A block's groups and their members, flattened into arrays."""

    def __init__(self, groups: pa.StructArray):
        self.sizes = groups.field("size").to_numpy()
        self.prefixes = groups.field("prefix")
        members = groups.field("members")
        self.group = np.repeat(
            np.arange(len(groups)), np.diff(members.offsets.to_numpy())
        )
        ids, weights, self.tokens = members.flatten().flatten()
        self.ids = ids.to_numpy()
        self.weights = weights.to_numpy()


def _verify_candidates(ratio: Fraction, meetings: pa.RecordBatch) -> Iterator[Columns]:
    """Verify each block pair, yielding every linked member ``src``, its local root ``dst`` and its link count ``n``."""
    results = []
    for left_groups, right_groups in zip(meetings["left"], meetings["right"]):
        left = _Block(left_groups.values)
        right = _Block(right_groups.values) if right_groups.is_valid else left
        if right is not left or len(left.ids) > 1:
            results.append(_summarize_links(left, right, *_links(ratio, left, right)))
    if results:
        yield dict(zip(("src", "dst", "n"), map(np.concatenate, zip(*results))))


def _links(
    ratio: Fraction, left: _Block, right: _Block
) -> tuple[np.ndarray, np.ndarray]:
    """Return each similar pair of members once, as indices into the two blocks."""
    num, den = ratio.as_integer_ratio()
    size_mask = num * np.maximum.outer(
        left.sizes, right.sizes
    ) <= den * np.minimum.outer(left.sizes, right.sizes)
    group_pairs = size_mask & (_compute_overlaps(left.prefixes, right.prefixes) > 0)
    candidates = group_pairs[np.ix_(left.group, right.group)]
    if right is left:
        candidates = np.triu(candidates, 1)
    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    overlap = _compute_overlaps(left.tokens.take(rows), right.tokens.take(columns))
    union = (
        np.add.outer(left.sizes[left.group[rows]], right.sizes[right.group[columns]])
        - overlap
    )
    row_idx, column_idx = np.nonzero(
        candidates[np.ix_(rows, columns)] & (den * overlap >= num * union)
    )
    return rows[row_idx], columns[column_idx]


def _compute_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices, in chunks to bound memory."""
    lengths = np.concatenate(
        [np.diff(side.offsets.to_numpy()) for side in (left, right)]
    )
    tokens = np.concatenate([side.flatten().to_numpy() for side in (left, right)])
    order = np.argsort(tokens)
    tokens = tokens[order]
    set_indices = np.repeat(np.arange(len(lengths)), lengths)[order]
    codes = lengths_to_offsets(tokens[1:] != tokens[:-1])[: len(tokens)]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for first_code in range(0, codes.max(initial=-1) + 1, _TOKENS_PER_MATMUL):
        start, stop = np.searchsorted(
            codes, [first_code, first_code + _TOKENS_PER_MATMUL]
        )
        incidence = np.zeros(
            (len(lengths), codes[stop - 1] - first_code + 1), np.float32
        )
        incidence[set_indices[start:stop], codes[start:stop] - first_code] = 1
        overlaps += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return overlaps


def _summarize_links(
    left: _Block, right: _Block, rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Reduce a block pair's links to each linked member's id, union-find root and number of linked documents."""
    ids, inverse = np.unique(np.concatenate([left.ids, right.ids]), return_inverse=True)
    src = inverse[rows]
    dst = inverse[len(left.ids) + columns]
    counts = np.bincount(src, right.weights[columns], len(ids)) + np.bincount(
        dst, left.weights[rows], len(ids)
    )
    roots = np.arange(len(ids))
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_linked = counts > 0
    return ids[is_linked], ids[roots[is_linked]], counts[is_linked].astype(np.int64)
