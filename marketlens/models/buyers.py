"""Buyer models: payer propensity, lapse risk and clustering."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    lit,
    ln,
    log1p,
    when,
    xxhash64,
)

from marketlens.functions.conditions import filled
from marketlens.functions.numbers import share
from marketlens.models.fitting import (
    SEED,
    build_feature_vector,
    fit_target_encoding,
    standardise_features,
    with_cluster,
    with_probability,
)
from marketlens.operators.joins import join_null_safe
from marketlens.operators.ordering import build_ordered_groups
from marketlens.operators.ranking import with_ntile
from marketlens.operators.summaries import global_aggregate
from marketlens.purchases.terms import (
    get_buyer_transactions,
    is_buyer_purchase,
    is_paid,
    purchased_on,
    transactions,
    aggregate_user_totals,
)
from marketlens.session import run_concurrently
from marketlens.sources.scratch import materialize

_SEGMENT_PRIOR_ROWS = 20
_RECENT_PERIODS = (30, 90, 365)


def predict_payer_propensity(
    players: DataFrame, purchases: DataFrame, num_folds: int = 4
) -> DataFrame:
    """Predict each labelled buyer's probability of being a payer from segment and behaviour.

    Predictions are out-of-fold: each fold is scored by a model trained on the others, so a
    buyer's own label never leaks into their score.
    """
    behaviour = _aggregate_buyer_behaviour(
        transactions(purchases.filter(is_paid() & filled("user_id")))
    )
    labelled = materialize(
        players.filter(col("payer").isin(0, 1)).join(behaviour, "user_id")
    )
    shuffled = build_ordered_groups(
        labelled, [], [xxhash64(lit(SEED), "user_id"), "user_id"]
    )
    buyers = materialize(with_ntile(shuffled, num_folds, "fold"))
    features = [col("segment_id_effect"), *_behaviour_features()]

    def score_fold(fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        segment_encoding = fit_target_encoding(
            buyers.filter(~is_held_out), "segment_id", col("payer"), _SEGMENT_PRIOR_ROWS
        )
        encoded = join_null_safe(buyers, segment_encoding, ["segment_id"], "left")
        train_df = encoded.filter(~is_held_out)
        return with_probability(
            encoded.filter(is_held_out), train_df, features, "payer"
        )

    scored_folds = run_concurrently(
        players.sparkSession, score_fold, range(1, num_folds + 1)
    )
    return reduce(DataFrame.unionByName, scored_folds.values()).select(
        "user_id", "payer", "probability"
    )


def lapse_risk(purchases: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Predict the probability that a buyer makes no purchase in the log's last `horizon_days`.

    The model is trained on a snapshot from one horizon earlier, whose labels are known at the
    cutoff. Purchases after the cutoff therefore determine only the `lapsed` outcome.
    """
    last_day = global_aggregate(
        purchases.filter(is_buyer_purchase()), F.max(purchased_on())
    )
    cutoff = date_sub(last_day, col("horizons_back") * horizon_days)
    age = col("age")
    recent_windows = {
        f"last_{days}": age.between(0, days - 1) for days in _RECENT_PERIODS
    }
    snapshots = materialize(
        get_buyer_transactions(purchases)
        .withColumn("horizons_back", explode(lit([1, 2])))
        .withColumn("age", datediff(cutoff, purchased_on()))
        .groupBy("user_id", "horizons_back")
        .agg(
            (count_if(age.between(-horizon_days, -1)) == 0).cast("int").alias("lapsed"),
            F.min(when(age >= 0, age)).alias("recency"),
            F.max(age).alias("tenure"),
            count_if(age >= 0).alias("purchases"),
            *(
                count_if(in_window).alias(name)
                for name, in_window in recent_windows.items()
            ),
        )
        .filter(col("purchases") > 0)
    )
    log_scaled_cols = ["recency", "tenure", "purchases", *recent_windows]
    features = [col("recency"), *(log1p(column) for column in log_scaled_cols)]
    scoring_df, train_df = (
        snapshots.filter(col("horizons_back") == offset) for offset in (1, 2)
    )
    scored = with_probability(scoring_df, train_df, features, "lapsed")
    return scored.select("user_id", "lapsed", "probability")


def cluster_buyers(purchases: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster buyers with k-means on purchase count, average amount and active time span."""
    buyers = materialize(_aggregate_buyer_behaviour(get_buyer_transactions(purchases)))
    points = buyers.withColumn(
        "features",
        build_feature_vector(standardise_features(buyers, _behaviour_features())),
    )
    clustered = with_cluster(points, "user_id", num_clusters)
    return clustered.select(*buyers.columns, (col("cluster") + 1).alias("cluster_no"))


def _aggregate_buyer_behaviour(paid_transactions: DataFrame) -> DataFrame:
    return aggregate_user_totals(paid_transactions).select(
        "user_id",
        "purchases",
        share(col("spend"), col("purchases")).alias("amount_avg"),
        datediff("last_on", "first_on").alias("span_days"),
    )


def _behaviour_features() -> list[Column]:
    return [ln("purchases"), ln("amount_avg"), log1p("span_days")]
