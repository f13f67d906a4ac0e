"""Model training jobs.

Predictors and recommenders hold out the pairs whose two ids end in the same decimal digit and train on the rest, so
that their output can be evaluated on unseen rows. With ``train_on_all``, a recommender trains on every row.
"""

from pyspark.sql import DataFrame, SparkSession

from tallygraph.functions.measures import has_same_last_digit
from tallygraph.operators.models import factors, links, regression, segments
from tallygraph.operators.models.biases import BiasModel
from tallygraph.operators.ratings import actual_ratings, split_train_test
from tallygraph.plans.common import TOP, Output, item_names, resolve_output_folder
from tallygraph.sources import layouts
from tallygraph.sources.inputs import Inputs, read_records, read_table
from tallygraph.sources.sinks import write_table


def rating_bias_model(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Fit item and user biases and predict the held-out ratings.

    Writes the model to ``output/model`` and the predictions to ``output/table``.

    Reads ``ratings``.
    """
    return _fit_and_predict(BiasModel, spark, inputs, output)


def predict_ratings_by_factors(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Fit user and item latent factors and predict the held-out ratings.

    Writes the model to ``output/model`` and the predictions to ``output/table``.

    Reads ``ratings``.
    """
    return _fit_and_predict(factors.FactorModel, spark, inputs, output)


def learned_recommendations(
    spark: SparkSession, inputs: Inputs, *, k: int = TOP, train_on_all: bool = False
) -> DataFrame:
    """Train a latent factor model on user-item interactions and recommend unseen items to every user.

    Reads ``ratings``.
    """
    ratings = read_table(spark, inputs, "ratings")
    return factors.recommend_by_factors(
        ratings if train_on_all else split_train_test(ratings)[0], k
    )


def learned_item_neighbors(
    spark: SparkSession, inputs: Inputs, *, k: int = TOP, orderings: int = 8
) -> DataFrame:
    """Find each item's nearest neighbors by latent factors, including items with too few ratings for pair similarity.

    The search is approximate, with at least 95% recall on a catalog of up to 200,000 items. Increasing ``orderings``
    improves recall at a proportional cost.

    Reads ``ratings`` and ``item_names``.
    """
    neighbors = factors.neighbors_by_factors(
        read_table(spark, inputs, "ratings"), k, orderings
    )
    named_neighbors = (
        item_names(spark, inputs)
        .called("neighbor_id", "neighbor_name")
        .attach(neighbors)
    )
    return named_neighbors.select(
        "item_id", "place", "neighbor_id", "neighbor_name", "similarity"
    )


def friends_by_age_regression(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Fit a linear regression of friend count on age, and return the observed mean and fitted value for each age.

    Reads ``people_lines``.
    """
    return regression.fit_friends_by_age(read_records(spark, inputs, layouts.PEOPLE))


def customer_segments(
    spark: SparkSession, inputs: Inputs, *, n_segments: int = 4
) -> DataFrame:
    """Segment customers by purchase frequency and spend per purchase.

    Reads ``purchases``.
    """
    return segments.segment_customers(
        read_table(spark, inputs, "purchases"), n_segments
    )


def station_seasonal_model(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Fit an annual seasonal model to each station's daily minimum temperatures and count the outliers.

    Reads ``weather``.
    """
    return regression.fit_seasonal_cycles(read_table(spark, inputs, "weather"))


def link_prediction(
    spark: SparkSession, inputs: Inputs, *, k: int = TOP, train_on_all: bool = False
) -> DataFrame:
    """Train a link prediction model and suggest missing edges for each node.

    Candidates come from a sample of each node's two-hop paths and are scored on all their common neighbors.

    Reads ``edges``.
    """
    edges = read_table(spark, inputs, "edges")
    return links.suggest_links(
        edges if train_on_all else edges.filter(~has_same_last_digit("src", "dst")), k
    )


def _fit_and_predict(
    model: type[BiasModel] | type[factors.FactorModel],
    spark: SparkSession,
    inputs: Inputs,
    output: Output,
) -> DataFrame:
    output_dir = resolve_output_folder(spark, output)
    train, test = split_train_test(read_table(spark, inputs, "ratings"))
    return write_table(
        model.fit(train, f"{output_dir}/model").predict(actual_ratings(test)),
        f"{output_dir}/table",
    )
