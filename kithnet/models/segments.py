"""Behavioural segmentation: cluster users by connections, posts, and reactions given and received."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit, log1p, stddev_pop

from kithnet.functions.hashing import SEED
from kithnet.functions.scores import or_zero
from kithnet.graph.edges import degrees
from kithnet.sources.scratch import Saved

COUNT_COLUMNS = [
    "out_degree",
    "in_degree",
    "post_count",
    "reactions_given",
    "reactions_received",
]

# K-means can converge to a poor local optimum, so restart it while the unexplained variance ratio exceeds this value.
GOOD_FIT_THRESHOLD = 0.35
MAX_STARTS = 8


def behaviour_counts(
    users: DataFrame, edges: DataFrame, posts: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Compute the five activity counts in `COUNT_COLUMNS` for each user."""
    reactions_given = interactions.groupBy("user_id").agg(
        count("*").alias("reactions_given")
    )
    author_stats = (
        posts.join(interactions.groupBy("post_id").count(), "post_id", "left")
        .groupBy("user_id")
        .agg(count("*").alias("post_count"), F.sum("count").alias("reactions_received"))
    )
    joined = users.select("user_id")
    for counts in (degrees(edges), author_stats, reactions_given):
        joined = joined.join(counts, "user_id", "left")
    return joined.select("user_id", *map(or_zero, COUNT_COLUMNS))


def _fit_best_kmeans(
    points: DataFrame, k: int, total_sum_of_squares: float, seed: int
) -> KMeansModel:
    models = []
    for attempt in range(MAX_STARTS):
        estimator = KMeans(
            k=k,
            weightCol="count",
            predictionCol="segment",
            maxIter=50,
            tol=0.01,
            seed=seed + attempt,
        )
        models.append(estimator.fit(points))
        if models[-1].summary.trainingCost <= GOOD_FIT_THRESHOLD * total_sum_of_squares:
            break
    return min(models, key=lambda model: model.summary.trainingCost)


def segment_users(counts: DataFrame, k: int = 6, seed: int = SEED) -> DataFrame:
    """Assign a `segment` from 0 to k - 1 using k-means on the standardised log counts.

    Users with identical counts are aggregated into one weighted point, which greatly reduces the rows per iteration.
    """
    users = Saved(
        counts,
        **{f"mean {name}": avg(log1p(name)) for name in COUNT_COLUMNS},
        **{f"spread {name}": stddev_pop(log1p(name)) for name in COUNT_COLUMNS},
    )
    non_constant_cols = [name for name in COUNT_COLUMNS if users[f"spread {name}"]]
    if not non_constant_cols:
        return users.rows.withColumn("segment", lit(0))

    def standardise(name: str) -> Column:
        return (log1p(name) - users[f"mean {name}"]) / users[f"spread {name}"]

    features = array_to_vector(array(*map(standardise, non_constant_cols))).alias(
        "features"
    )
    model = _fit_best_kmeans(
        users.rows.groupBy(*non_constant_cols).count().select(features, "count"),
        k,
        users.count * len(non_constant_cols),
        seed,
    )
    return model.transform(users.rows.select("*", features)).drop("features")
