"""Customer segmentation by purchase frequency and average purchase amount."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygraph import scratch
from tallygraph.operators.spending import customer_totals

_FEATURE_COLUMNS = ("frequency", "ticket")

# A standard deviation of the log features below this is only floating-point noise.
_MIN_STDDEV = 1e-12


def segment_customers(
    purchases: DataFrame, n_segments: int = 4, n_init: int = 3
) -> DataFrame:
    """Cluster customers by their positive-amount purchases, returning ``customer_id, n, total, segment``.

    K-means runs on the standardised logarithms of the purchase count and mean amount. It can converge to a poor local
    optimum, so ``n_init`` initialisations run in parallel and the model with the lowest training cost is used.
    Segments are numbered by ascending purchase frequency.
    """
    log_features = {
        "frequency": F.log("n"),
        "ticket": F.log(F.col("total").cast("double") / F.col("n")),
    }
    customers = scratch.save(
        customer_totals(purchases.filter(F.col("amount") > 0)).withColumns(
            log_features
        ),
        count=F.count("*"),
        **{f"mean_{feature}": F.avg(feature) for feature in _FEATURE_COLUMNS},
        **{f"spread_{feature}": F.stddev_pop(feature) for feature in _FEATURE_COLUMNS},
    )
    segment = F.lit(0)
    if customers.measures["count"]:
        scaled = [
            _standardise_feature(feature, customers.measures)
            for feature in _FEATURE_COLUMNS
        ]
        features = array_to_vector(F.array(*scaled)).alias("features")
        centroids = _fit_best_centroids(
            customers.rows.select(features), n_segments, n_init
        )
        distances = F.array(
            *(
                sum((x - c) * (x - c) for x, c in zip(scaled, centroid))
                for centroid in centroids
            )
        )
        segment = (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    return customers.rows.select("customer_id", "n", "total", segment.alias("segment"))


def _standardise_feature(feature: str, stats: dict[str, float]) -> Column:
    stddev = stats[f"spread_{feature}"]
    return (
        (F.col(feature) - stats[f"mean_{feature}"]) / stddev
        if stddev > _MIN_STDDEV
        else F.lit(0.0)
    )


def _fit_best_centroids(features: DataFrame, k: int, n_init: int) -> list[list[float]]:
    @inheritable_thread_target(features.sparkSession)
    def fit(seed: int):
        return KMeans(k=k, seed=seed, initSteps=k, maxIter=100, tol=0.002).fit(features)

    with ThreadPoolExecutor(n_init) as pool:
        best_model = min(
            pool.map(fit, range(n_init)), key=lambda model: model.summary.trainingCost
        )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())
