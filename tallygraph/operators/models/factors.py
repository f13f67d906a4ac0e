"""Latent factor models of users and items, trained with alternating least squares."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph import scratch
from tallygraph.functions.measures import dot_product
from tallygraph.operators.models.alternating import fit_als_factors
from tallygraph.operators.models.biases import BiasModel
from tallygraph.operators.models.search import top_k_unseen_items, find_nearest_items
from tallygraph.operators.ratings import (
    USER_ITEM_KEYS,
    actual_ratings,
    select_user_item_pairs,
)
from tallygraph.operators.skew import KeySalter, join_dimension
from tallygraph.operators.summaries import count_by_key
from tallygraph.sources.sinks import write_table

RANK = 8
ITERATIONS = 6
SEED = 1


def factorize(
    cells: DataFrame,
    regularization: float,
    implicit: bool,
    rank: int = RANK,
    iterations: int = ITERATIONS,
) -> tuple[DataFrame, DataFrame]:
    """Factorize a materialized table of ``user_id, item_id, value`` into ``user_id, factors`` and ``item_id, factors``.

    An id's normal equations are sums over its cells. For a hot key they are aggregated across tasks and then solved
    once, so the model does not depend on how the cells are partitioned. MLlib would process a hot key in a single task.
    """
    return fit_als_factors(cells, regularization, implicit, rank, iterations, SEED)


def _gram_upper_triangle(rank: int) -> Column:
    """Aggregate ``factors`` into the upper triangle of their Gram matrix (the sum of their outer products)."""
    products = (
        f"zeroifnull(sum(factors[{i}] * factors[{j}]))"
        for i in range(rank)
        for j in range(i, rank)
    )
    return F.expr(f"array({', '.join(products)})")


def _to_symmetric_matrix(upper_triangle: Sequence[float], rank: int) -> np.ndarray:
    matrix = np.zeros((rank, rank))
    upper_indices = np.triu_indices(rank)
    matrix[upper_indices] = matrix.T[upper_indices] = upper_triangle
    return matrix


@dataclass(frozen=True)
class FactorModel:
    """Predicts a rating as the bias baseline plus the dot product of the user and item factors."""

    baseline: BiasModel
    users: DataFrame
    items: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, path: str, regularization: float = 0.15
    ) -> "FactorModel":
        """Fit the baseline, factorize its residuals, and save both under ``path``."""
        baseline = BiasModel.fit(ratings, path)
        residuals = baseline.predict(actual_ratings(ratings)).selectExpr(
            *USER_ITEM_KEYS, "actual - predicted AS value"
        )
        user_factors, item_factors = factorize(
            scratch.materialize(residuals), regularization, implicit=False
        )
        return cls(
            baseline,
            write_table(user_factors, f"{path}/user_factors"),
            write_table(item_factors, f"{path}/item_factors"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Load a saved model from ``path``."""
        user_factors, item_factors = (
            spark.read.parquet(f"{path}/{entity}_factors")
            for entity in ("user", "item")
        )
        return cls(BiasModel.load(spark, path), user_factors, item_factors)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted``, clipped to the range of the training ratings. Unknown ids fall back to the baseline."""
        with_factors = join_dimension(
            self.baseline.predict(df),
            self.users.toDF("user_id", "tastes"),
            "user_id",
            "left",
        )
        with_factors = join_dimension(
            with_factors, self.items.toDF("item_id", "traits"), "item_id", "left"
        )
        estimate = F.col("predicted") + F.zeroifnull(dot_product("tastes", "traits"))
        clipped = F.least(
            F.greatest(estimate, F.lit(self.baseline.lowest)),
            F.lit(self.baseline.highest),
        )
        return with_factors.select(*df.columns, clipped.alias("predicted"))


def recommend_by_factors(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return ``user_id, place, item_id, affinity`` for each user's top ``k`` unrated items.

    ``affinity`` is the dot product of the factors plus the fraction of users who rated the item. This popularity prior
    stabilizes results for users with few ratings and stops an account that rates everything from promoting obscure items.
    """
    interactions = _to_implicit_feedback(ratings)
    user_factors, item_factors = factorize(
        interactions, regularization=0.3, implicit=True
    )
    n_users, mean_norm = user_factors.agg(
        F.count("*"), F.avg(F.sqrt(dot_product("factors", "factors")))
    ).first()
    # Append the prior as an extra factor. Using the mean user norm on the user side keeps the search bound tight.
    scale = mean_norm or 1.0
    prior = F.col("n") / (max(n_users, 1) * scale)
    item_factors = item_factors.join(count_by_key(interactions, "item_id"), "item_id")
    return top_k_unseen_items(
        user_factors.withColumn("factors", F.array_append("factors", scale)),
        item_factors.select(
            "item_id", F.array_append("factors", prior).alias("factors")
        ),
        interactions,
        k,
    )


def neighbors_by_factors(
    ratings: DataFrame, k: int = 10, n_orderings: int = 8
) -> DataFrame:
    """Return each item's ``k`` nearest neighbours by latent factors. Any item with at least one rater is included."""
    user_factors, item_factors = factorize(
        _to_implicit_feedback(ratings), regularization=0.02, implicit=True
    )
    return find_nearest_items(
        _rescale_item_factors(item_factors, user_factors), k, n_orderings
    )


def _to_implicit_feedback(ratings: DataFrame) -> DataFrame:
    """Convert ratings to implicit feedback: distinct user-item pairs with value 1 (Hu, Koren and Volinsky, 2008)."""
    pairs = select_user_item_pairs(ratings)
    distinct_pairs = KeySalter(pairs, "user_id").per_key(
        pairs, lambda df: df.distinct().sortWithinPartitions(*USER_ITEM_KEYS)
    )
    return scratch.materialize(distinct_pairs).withColumn("value", F.lit(1.0))


def _rescale_item_factors(
    item_factors: DataFrame, user_factors: DataFrame
) -> DataFrame:
    """Rescale item factors so that two items' cosine similarity equals that of their predicted affinities over all users.

    Factorization can shift a dimension's scale arbitrarily between users and items, so raw factors would weight a
    noise dimension as heavily as one that explains preferences across all users.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        _to_symmetric_matrix(
            user_factors.agg(_gram_upper_triangle(RANK)).first()[0], RANK
        )
    )
    gram_sqrt = (eigenvectors * np.sqrt(eigenvalues.clip(0)) @ eigenvectors.T).tolist()
    return item_factors.withColumn(
        "factors", F.array(*(dot_product("factors", F.lit(row)) for row in gram_sqrt))
    )
