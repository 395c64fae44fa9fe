"""Item recommendations based on buyer preference clusters and purchase transitions."""

from pyspark.ml.feature import IDF, CountVectorizerModel, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    count_if,
    date_sub,
    explode,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from marketlens.functions.conditions import filled
from marketlens.models.fitting import with_cluster
from marketlens.operators.graphs import page_rank
from marketlens.operators.ordering import build_ordered_groups
from marketlens.operators.ranking import with_row_number
from marketlens.operators.sequences import with_lag
from marketlens.operators.summaries import global_aggregate
from marketlens.purchases.terms import is_buyer_purchase, purchased_on, user_timelines
from marketlens.sources.scratch import materialize

# Prior weight, in users, for smoothing a cluster's ownership rates towards the global rates.
_PRIOR_USERS = 20


def recommend_items(
    purchases: DataFrame,
    shop_items: DataFrame,
    count: int = 10,
    holdout_days: int = 90,
    num_clusters: int = 24,
) -> DataFrame:
    """Recommend to each buyer the `count` unpurchased items most often owned in their cluster.

    `score` is the item's smoothed ownership rate in the cluster. The last `holdout_days` of
    purchases are held out for evaluation. Buyers are clustered by k-means on IDF-weighted baskets,
    so rare items weigh more. Ranking items once per cluster avoids a user-item cross join.
    """
    sales = purchases.filter(is_buyer_purchase()).join(
        shop_items, "item_id", "left_semi"
    )
    training_end = global_aggregate(
        sales, date_sub(F.max(purchased_on()), holdout_days)
    )
    # Baskets are deduplicated, so their size is bounded by the shop's catalogue.
    baskets = materialize(
        sales.filter(purchased_on() <= training_end)
        .select("user_id", "item_id")
        .distinct()
        .groupBy("user_id")
        .agg(collect_list("item_id").alias("basket"))
    )
    users = materialize(_with_preference_cluster(baskets, num_clusters))
    user_items = users.select("user_id", "taste", explode("basket").alias("item_id"))
    rankings = materialize(_rank_items(users, user_items, num_clusters))

    # Take the top positions of the user's cluster ranking, excluding items they already own.
    candidate_positions = sequence(lit(1).cast("bigint"), size("owned") + count)
    recommendations = (
        user_items.join(rankings, ["taste", "item_id"])
        .groupBy("user_id", "taste")
        .agg(collect_list("position").alias("owned"))
        .withColumn(
            "free", F.slice(array_except(candidate_positions, "owned"), 1, count)
        )
        .select("user_id", "taste", posexplode("free").alias("index", "position"))
    )
    return recommendations.join(rankings, ["taste", "position"]).select(
        "user_id", (col("index") + 1).alias("place"), "item_id", "score"
    )


def compute_item_page_rank(purchases: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each item's PageRank in the graph of consecutive purchases, ignoring self-loops."""
    # No deduplication is needed: a duplicate row follows its original, so it only adds a self-loop.
    item_purchases = purchases.filter(is_buyer_purchase() & filled("item_id"))
    edges = materialize(
        with_lag(user_timelines(item_purchases), "item_id", "source")
        .groupBy("source", col("item_id").alias("target"))
        .agg(count_if(col("source") != col("item_id")).alias("weight"))
    )
    endpoint, weight = col("end"), col("weight")
    nodes = materialize(
        edges.unpivot("weight", ["source", "target"], "end", "node")
        .filter(filled("node"))
        .groupBy("node")
        .agg(
            F.sum(when(endpoint == "target", weight).otherwise(0)).alias("moves_in"),
            F.sum(when(endpoint == "source", weight).otherwise(0)).alias("moves_out"),
        )
    )
    scores = page_rank(nodes, edges.filter(weight > 0), damping)
    return nodes.join(scores, "node").withColumnRenamed("node", "item_id")


def _with_preference_cluster(baskets: DataFrame, num_clusters: int) -> DataFrame:
    # Each item is one feature. The catalogue size bounds the vocabulary collected to the driver.
    items = baskets.select(explode("basket")).distinct().collect()
    if not items:
        return baskets.withColumn("taste", lit(0))
    vocabulary = [str(item) for (item,) in sorted(items)]
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "names", "items")
    vectorized = vectorizer.transform(
        baskets.withColumn("names", col("basket").cast("array<string>"))
    )
    weighted = (
        IDF(inputCol="items", outputCol="weights").fit(vectorized).transform(vectorized)
    )
    normalized = Normalizer(inputCol="weights", outputCol="features").transform(
        weighted
    )
    clustered = with_cluster(normalized, "user_id", num_clusters)
    return clustered.select(*baskets.columns, col("cluster").alias("taste"))


def _rank_items(
    users: DataFrame, user_items: DataFrame, num_clusters: int
) -> DataFrame:
    """Return the `score` and `position` of every item in every cluster."""
    owner_counts = user_items.groupBy("item_id", "taste").agg(
        F.count("*").alias("owners")
    )
    items = owner_counts.groupBy("item_id").agg(
        map_from_entries(collect_list(struct("taste", "owners"))).alias("owners"),
        F.sum("owners").alias("all_owners"),
    )
    prior_owners = (
        col("all_owners") / global_aggregate(users, F.count("*")) * _PRIOR_USERS
    )
    observed_owners = zeroifnull(try_element_at("owners", "taste"))
    scores = materialize(
        items.withColumn("taste", explode(sequence(lit(0), lit(num_clusters - 1))))
        .join(users.groupBy("taste").count(), "taste")
        .withColumn(
            "score", (observed_owners + prior_owners) / (col("count") + _PRIOR_USERS)
        )
        .select("taste", "item_id", "score")
    )
    ordered_scores = build_ordered_groups(scores, ["taste"], [-col("score"), "item_id"])
    return with_row_number(ordered_scores).drop("group_rows")
