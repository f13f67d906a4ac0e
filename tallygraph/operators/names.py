"""Id-to-name lookups.

A name table has an id column, a name column and ``line_order``. An id may have no name or several, and the operators
differ in how they handle those cases.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.operators.ranking import Order, top_k
from tallygraph.operators.skew import join_dimension
from tallygraph.operators.summaries import count_by_key, last_value_by_key
from tallygraph.scratch import materialize


@dataclass(frozen=True)
class Names:
    """A name lookup table, along with the names of its id and name columns."""

    rows: DataFrame
    key: str = "item_id"
    name: str = "item_name"

    def called(self, key: str, name: str) -> "Names":
        """Return the same table with its id and name columns renamed, for use with a different join key."""
        return Names(
            self.rows.withColumnsRenamed({self.key: key, self.name: name}), key, name
        )

    def latest(self) -> DataFrame:
        """Return the latest name for each id, along with its ``line_order``."""
        return last_value_by_key(self.rows, self.key, self.name, "line_order")

    def of(self, identifier: int, strict: bool = False) -> DataFrame:
        """Return one row with the id and its latest name, or null. With ``strict``, a missing name fails the job."""
        matches = self.rows.filter(
            (F.col(self.key) == identifier) & F.isnotnull(self.name)
        )
        named = matches.agg(
            F.lit(identifier).alias(self.key),
            F.max_by(self.name, "line_order").alias(self.name),
        )
        return self._require_names(named) if strict else named

    def attach(self, facts: DataFrame, strict: bool = False) -> DataFrame:
        """Left join the latest name onto ``facts`` without dropping or duplicating rows.

        With ``strict``, an id without a name fails the job.
        """
        named = join_dimension(
            facts, self.latest().drop("line_order"), self.key, "left"
        )
        return self._require_names(named) if strict else named

    def rank_then_name(
        self, facts: DataFrame, order: Order, k: int, strict: bool = False
    ) -> DataFrame:
        """Return the top ``k`` rows of ``facts`` with their latest names. Names do not affect the ranking.

        Only the names of those rows are shuffled, and both broadcasts hold at most ``k`` rows.
        """
        top_facts = materialize(top_k(facts, order, k))
        matching_names = self.rows.join(
            F.broadcast(top_facts.select(self.key)), self.key, "left_semi"
        )
        latest_names = (
            Names(matching_names, self.key, self.name).latest().drop("line_order")
        )
        named = top_facts.join(F.broadcast(latest_names), self.key, "left")
        return self._require_names(named) if strict else named

    def name_then_rank(self, totals: DataFrame, order: Order, k: int) -> DataFrame:
        """Inner join names to ``totals`` and return the top ``k`` rows. Unnamed ids are dropped; others may repeat."""
        candidates = join_dimension(
            self.rows.select(self.key, self.name), totals, self.key
        )
        return top_k(candidates, [*order, self.name], k)

    def _require_names(self, df: DataFrame) -> DataFrame:
        """Fail the job on an unnamed id. The check is a filter so that it still runs if the name column is pruned."""
        is_unnamed = F.isnotnull(self.key) & F.isnull(self.name)
        missing_name_error = F.raise_error(
            F.format_string(f"No name for {self.key} %d", self.key)
        )
        return df.filter(F.when(is_unnamed, missing_name_error).otherwise(True))


def audit_item_names(ratings: DataFrame, names: DataFrame) -> DataFrame:
    """Return the items that are unnamed, have conflicting or duplicate names, or are named but never rated."""
    rating_counts = count_by_key(
        ratings.dropna(subset="item_id"), "item_id"
    ).withColumnRenamed("n", "n_ratings")
    name_counts = (
        count_by_key(
            names.dropna(subset=["item_id", "item_name"]), "item_id", "item_name"
        )
        .groupBy("item_id")
        .agg(F.sum("n").alias("name_rows"), F.count("*").alias("distinct_names"))
    )
    problem = (
        F.when(F.col("name_rows") == 0, "unnamed")
        .when(F.col("distinct_names") > 1, "conflicting")
        .when(F.col("name_rows") > 1, "repeated")
        .when(F.col("n_ratings") == 0, "unrated")
    )
    return (
        rating_counts.join(name_counts, "item_id", "full")
        .fillna(0)
        .withColumn("problem", problem)
        .dropna(subset="problem")
    )
