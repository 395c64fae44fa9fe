"""Feature engineering and training helpers shared by several models."""

from collections.abc import Iterable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    stddev_samp,
    struct,
    zeroifnull,
)

from marketlens.functions.numbers import share
from marketlens.operators.summaries import aggregate_groups
from marketlens.session import get_shuffle_partitions
from marketlens.sources.scratch import checkpoint_partitions

SEED = 42
# A small ridge penalty, which keeps fits on small or perfectly separable data from diverging.
REG_PARAM = 1e-4

# Far more than any fit needs. Reaching it raises an error instead of returning an unconverged model.
MAX_ITERATIONS = 2000

_CENTROID_TOLERANCE = 2e-3


class ConvergenceError(RuntimeError):
    """Raised when a model does not converge within `MAX_ITERATIONS`."""


def build_feature_vector(features: Iterable[Column]) -> Column:
    """Assemble numeric or boolean features into an MLlib vector, replacing nulls with 0."""
    return array_to_vector(
        array(*(zeroifnull(feature.cast("double")) for feature in features))
    )


def standardise_features(rows: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance over `rows`; constant features become 0."""
    moments = rows.agg(
        *(struct(avg(feature), stddev_samp(feature)) for feature in features)
    )
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, moments.first())
    ]


def fit_target_encoding(
    train_df: DataFrame, key: str, target: Column, prior_rows: float
) -> DataFrame:
    """Target-encode a category as the difference between its mean `target` and the global mean.

    Returns `<key>_effect`, smoothed as if each level had `prior_rows` extra rows at the global
    mean, and `<key>_share`, the level's fraction of the rows. Unlike one-hot encoding, this stays
    compact at any cardinality.
    """
    level_stats = aggregate_groups(
        train_df, [key], {"rows": count("*"), "total": F.sum(target)}
    )
    total_rows, global_mean = level_stats.agg(
        F.sum("rows"), share(F.sum("total"), F.sum("rows"))
    ).first()
    level_rows = col("rows")
    return level_stats.select(
        key,
        ((col("total") - level_rows * global_mean) / (level_rows + prior_rows)).alias(
            f"{key}_effect"
        ),
        (level_rows / total_rows).alias(f"{key}_share"),
    )


def with_probability(
    scoring_df: DataFrame, train_df: DataFrame, features: Iterable[Column], label: str
) -> DataFrame:
    """Add the logistic regression `probability` that `label` is 1; null if `train_df` is empty."""
    if train_df.isEmpty():
        return scoring_df.withColumn("probability", lit(None).cast("double"))
    feature_vector = build_feature_vector(features)
    examples = train_df.select(feature_vector.alias("features"), label)
    regression = LogisticRegression(
        labelCol=label, family="binomial", regParam=REG_PARAM, maxIter=MAX_ITERATIONS
    )
    model = regression.fit(examples)
    _require_convergence("Logistic regression", model.summary.totalIterations)
    return model.transform(scoring_df.withColumn("features", feature_vector)).select(
        *scoring_df.columns, vector_to_array(col("probability"))[1].alias("probability")
    )


def with_cluster(points: DataFrame, identifier: str, num_clusters: int) -> DataFrame:
    """Add each row's zero-based k-means `cluster`, using `features` of roughly unit scale.

    MLlib samples its initial centroids by row position and fails if two of them coincide. So
    identical points are deduplicated into one weighted point, and rows are partitioned and sorted
    deterministically.
    """
    distinct_points = checkpoint_partitions(
        points.groupBy("features")
        .agg(count("*").alias("weight"), F.min(identifier).alias(identifier))
        .repartition(get_shuffle_partitions(points.sparkSession), identifier)
        .sortWithinPartitions(identifier)
    )
    num_clusters = min(num_clusters, distinct_points.count())
    if num_clusters < 2:
        return points.withColumn("cluster", lit(0))
    kmeans = KMeans(
        k=num_clusters,
        initMode="random",
        maxIter=MAX_ITERATIONS,
        tol=_CENTROID_TOLERANCE,
        seed=SEED,
        weightCol="weight",
        predictionCol="cluster",
    )
    model = kmeans.fit(distinct_points)
    _require_convergence("K-means", model.summary.numIter)
    return model.transform(points)


def _require_convergence(algorithm: str, iterations: int) -> None:
    if iterations >= MAX_ITERATIONS:
        raise ConvergenceError(
            f"{algorithm} has not converged in {iterations} iterations"
        )
