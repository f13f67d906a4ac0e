"""Baseline rating predictor: global mean plus item bias plus user bias."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.operators.ratings import is_valid_rating
from tallygraph.operators.skew import join_dimension
from tallygraph.sources.sinks import write_table


@dataclass(frozen=True)
class BiasModel:
    """The mean and range of the training ratings (None if there are none), and the item and user bias tables."""

    mean: float | None
    lowest: float | None
    highest: float | None
    items: DataFrame
    users: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame, path: str, damping: float = 5) -> "BiasModel":
        """Fit the model and save it under ``path``. Each bias is a mean deviation shrunk by ``damping`` zero-valued rows."""

        def damped_mean(deviation: Column) -> Column:
            return F.sum(deviation) / (F.count("*") + damping)

        ratings = ratings.filter(is_valid_rating())
        rating_stats = ratings.agg(
            F.avg("rating"), F.min("rating"), F.max("rating")
        ).toDF("mean", "lowest", "highest")
        mean, min_rating, max_rating = write_table(
            rating_stats, f"{path}/scale"
        ).first()
        deviation = F.col("rating") - F.lit(mean)
        item_biases = write_table(
            ratings.groupBy("item_id").agg(damped_mean(deviation).alias("item_bias")),
            f"{path}/item_biases",
        )
        by_user = join_dimension(ratings, item_biases, "item_id").groupBy("user_id")
        user_biases = write_table(
            by_user.agg(damped_mean(deviation - F.col("item_bias")).alias("user_bias")),
            f"{path}/user_biases",
        )
        return cls(mean, min_rating, max_rating, item_biases, user_biases)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BiasModel":
        """Load a saved model from ``path``."""
        rating_stats, item_biases, user_biases = (
            spark.read.parquet(f"{path}/{table}")
            for table in ("scale", "item_biases", "user_biases")
        )
        return cls(*rating_stats.first(), item_biases, user_biases)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add an unclipped ``predicted`` column to rows with ``user_id`` and ``item_id``. Unknown ids get zero bias."""
        with_biases = join_dimension(
            join_dimension(df, self.items, "item_id", "left"),
            self.users,
            "user_id",
            "left",
        )
        predicted = (
            F.lit(self.mean) + F.zeroifnull("item_bias") + F.zeroifnull("user_bias")
        )
        return with_biases.select(*df.columns, predicted.alias("predicted"))
