"""Incrementally maintain city statistics from the listings change feed.

Spark's state store holds two versions of each listing: `latest`, the newest one received, and
`counted`, the one included in the city totals. When they differ after a micro-batch, the `counted`
version is subtracted from the totals and `latest` is added. The new version is then fed back into
the stream as an acknowledgement and becomes `counted` from the next batch on. Both are plain max
aggregates, so late, duplicate and frequent updates need no special handling, and a batch reads
only the listings it touches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log10,
    struct,
    when,
)

from marketlens.functions.numbers import share
from marketlens.listings.terms import is_closed, is_delete
from marketlens.sources.files import make_folder
from marketlens.sources.stored import StoredTable
from marketlens.streaming.runner import run_stream, read_parquet_stream

_COUNT_COLUMNS = ("open_listings", "closed_listings", "priced")
_BAND_DIGITS = 10
_MIN_BAND = -30
# Versions are ordered by their leading fields, which are null for `listings` rows, so those sort first.
_VERSION_TYPE = (
    "struct<changed_at timestamp_ntz, update_id bigint, deleted boolean, "
    "days_listed double, price double>"
)


def stream_city_listing_stats(
    listing_updates: DataFrame, listings: DataFrame, units: DataFrame, folder: str
) -> DataFrame:
    """Maintain open and closed listing counts and the mean asking price per city.

    `listings` and `units` provide the initial snapshot and are read only on the first run in
    `folder`.
    """
    spark = listings.sparkSession
    acks_path = f"{folder}/receipts"
    snapshot, totals, published = (
        StoredTable(spark, f"{folder}/{name}")
        for name in ("start", "totals", "published")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        if (changed := batch.select("listing.*")).isEmpty():
            return
        deltas = _compute_contributions(changed, "latest", 1).union(
            _compute_contributions(changed, "counted", -1)
        )
        totals.replace(
            _sum_contributions(totals.read().unionByName(deltas)), batch_id + 1
        )
        published.replace(_aggregate_city_stats(totals.read()), batch_id + 1)
        acks = changed.select("listing_id", "city_id", col("latest").alias("counted"))
        acks.write.parquet(acks_path, "append")

    if not published.batches():
        initial_version = _build_version_struct(lit(None), lit(None), lit(False)).alias(
            "counted"
        )
        versions = listings.select("listing_id", initial_version)
        snapshot.replace(
            units.select("listing_id", "city_id").join(versions, "listing_id", "full"),
            0,
        )
        make_folder(spark, acks_path)
        totals.replace(
            _sum_contributions(_compute_contributions(snapshot.read(), "counted", 1)), 0
        )
        published.replace(_aggregate_city_stats(totals.read()), 0)

    snapshot_stream, ack_stream = (
        read_parquet_stream(spark, path, snapshot.read().schema.toDDL())
        for path in (*snapshot.folders(), acks_path)
    )
    update_version = _build_version_struct(
        col("changed_at"), col("update_id"), is_delete()
    ).alias("change")
    changed = (
        listing_updates.select("listing_id", update_version)
        .unionByName(snapshot_stream.union(ack_stream), allowMissingColumns=True)
        .groupBy("listing_id")
        .agg(
            F.max("city_id").alias("city_id"),
            F.max("counted").alias("counted"),
            F.max(coalesce("change", "counted")).alias("latest"),
        )
        .filter(~col("latest").eqNullSafe(col("counted")))
        # The struct hides the output ordering, which makes Spark 4.1 fail to cache some batches.
        .select(struct("*").alias("listing"))
    )
    run_stream(changed, publish, folder, feeds_back=True)
    return published.read()


def _build_version_struct(
    changed_at: Column, update_id: Column, deleted: Column
) -> Column:
    return struct(changed_at, update_id, deleted, "days_listed", "price").cast(
        _VERSION_TYPE
    )


def _compute_contributions(
    listings: DataFrame, version_col: str, sign: int
) -> DataFrame:
    """Return each listing's contribution to its city totals for `version_col`, times `sign`.

    Prices are cast to decimals so that subtracting one exactly reverses adding it. To fit any
    double without overflow, they are summed per magnitude `band` and scaled to that band.
    """
    price = when(~is_closed() & (col("price") > 0), col("price"))
    band = greatest(floor(log10(price) / _BAND_DIGITS), lit(_MIN_BAND))
    scaled_price = (price * sign / F.pow(10.0, band * _BAND_DIGITS)).cast(
        "decimal(26,15)"
    )
    count_conditions = zip(
        _COUNT_COLUMNS, [~is_closed(), is_closed(), price.isNotNull()]
    )
    state = listings.select("city_id", f"{version_col}.*")
    return state.filter(~col("deleted")).select(
        "city_id",
        band.alias("band"),
        *(
            (condition.cast("bigint") * sign).alias(name)
            for name, condition in count_conditions
        ),
        scaled_price.alias("asked"),
    )


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, "asked"))
    band_totals = contributions.groupBy("city_id", "band").agg(*sums)
    return band_totals.filter(col("open_listings") + col("closed_listings") > 0)


def _aggregate_city_stats(totals: DataFrame) -> DataFrame:
    price_sum = col("asked").cast("double") * F.pow(10.0, col("band") * _BAND_DIGITS)
    return totals.groupBy("city_id").agg(
        F.sum("open_listings").alias("open_listings"),
        F.sum("closed_listings").alias("closed_listings"),
        share(F.sum(price_sum), F.sum("priced")).alias("open_price_avg"),
    )
