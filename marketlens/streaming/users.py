"""Per-user metrics over the purchase stream.

To avoid skew from very active accounts, each batch is pre-aggregated before the shuffle. Only
these small partial aggregates are merged with the existing state of the same users.
"""

from collections.abc import Iterable, Iterator
from datetime import date, timedelta
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    count,
    count_if,
    every,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketlens.functions.conditions import filled
from marketlens.functions.dates import mean_gap_days, month_index, time_bucket
from marketlens.purchases.terms import (
    MIN_REGULAR_PURCHASES,
    SESSION_GAP,
    is_paid,
    sum_money,
    paid_amount,
)
from marketlens.session import (
    get_local_settings,
    preferred_settings,
    get_shuffle_partitions,
)
from marketlens.sources.files import list_folder, write_text
from marketlens.sources.stored import KeyedTable
from marketlens.streaming.runner import deduplicate_stream, run_stream

# Timestamps are passed to tasks as integer microseconds to avoid time zone conversion.
_ONE_MICROSECOND = timedelta(microseconds=1)
# An event has a user, a timestamp (`tick`) and these counts of the purchases it represents.
_COUNT_COLUMNS = ["purchases", "positive_purchases"]
_CADENCE_SCHEMA = (
    "purchases bigint, positive_purchases bigint, first bigint, last bigint, "
    "is_regular boolean, qualified bigint"
)
_GROUPS_PER_PARTITION = 8


def compute_buyer_gaps(
    purchases: DataFrame, folder: str, min_purchases: int = MIN_REGULAR_PURCHASES
) -> DataFrame:
    """Compute each user's mean days between purchases and when they became a regular buyer.

    Purchase cadences are kept in Spark's state store, keyed by hashed groups of users, because the
    overhead of one Python call per user would far exceed the work itself. A batch reads only the
    groups of its users and publishes only the users it contains.
    """
    published = KeyedTable(purchases.sparkSession, f"{folder}/published", ["user_id"])

    def micros_to_timestamp(micros: Column) -> Column:
        return (
            lit(date.min.isoformat()).cast("timestamp_ntz")
            + lit(_ONE_MICROSECOND) * micros
        )

    events = purchases.where(filled("user_id", "purchased_at")).select(
        "user_id",
        time_bucket(col("purchased_at"), _ONE_MICROSECOND).alias("tick"),
        lit(1).cast("bigint").alias("purchases"),
        is_paid().eqNullSafe(True).cast("bigint").alias("positive_purchases"),
    )
    first_date, last_date = (
        micros_to_timestamp(col(name)).cast("date") for name in ("first", "last")
    )
    num_groups = _get_user_group_count(purchases.sparkSession, folder)
    updates = _merge_cadences(
        _preaggregate_cadences(events, min_purchases), min_purchases, num_groups
    ).select(
        "user_id",
        "positive_purchases",
        when(col("is_regular"), micros_to_timestamp(col("qualified"))).alias(
            "qualified_at"
        ),
        last_date.alias("last_on"),
        mean_gap_days(first_date, last_date, col("purchases")).alias("gap_days"),
    )
    run_stream(updates, published.upsert, folder)
    return published.read()


def sessionize_purchases(
    purchases: DataFrame, folder: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Group each user's purchases into sessions. A late purchase can extend a session or merge two.

    Sessions are partitioned by user and end month, so a batch skips the months that precede its
    purchases.
    """
    keys = ["user_id", "ended_at"]
    end_month = month_index(col("ended_at"))
    published = KeyedTable(
        purchases.sparkSession, f"{folder}/published", keys, period=end_month
    )
    first_month = month_index(col("purchased_at") - gap)

    def drop_replaced(stored: DataFrame) -> DataFrame:
        return stored.where(~col("replaced")).drop("replaced")

    def publish(batch: DataFrame, batch_id: int) -> None:
        spans = _aggregate_time_slots(batch, gap).withColumn("stored", lit(False))
        if published.batches():
            candidates = published.read_near(
                batch, first_month, partial(_find_candidate_sessions, batch, gap)
            )
            spans = spans.unionByName(
                drop_replaced(candidates).withColumn("stored", lit(True))
            )
        published.upsert(_merge_spans(spans, gap), batch_id)

    valid_purchases = purchases.where(filled("user_id", "purchased_at"))
    run_stream(
        deduplicate_stream(valid_purchases.drop("item_id")).drop("txn_id"),
        publish,
        folder,
    )
    return drop_replaced(published.read())


def _get_user_group_count(spark: SparkSession, folder: str) -> int:
    """Return the number of user groups. Like the state partition count, it is fixed on first run."""
    if recorded := list_folder(spark, f"{folder}/user_groups"):
        return int(recorded[0])
    with preferred_settings(spark, get_local_settings(spark)):
        num_groups = _GROUPS_PER_PARTITION * get_shuffle_partitions(spark)
    write_text(spark, f"{folder}/user_groups/{num_groups}")
    return num_groups


def _preaggregate_cadences(events: DataFrame, min_purchases: int) -> DataFrame:
    """Compact each user's events within each Arrow batch, without a shuffle."""

    def compact_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            yield _compact_events([batch], min_purchases)

    return events.mapInPandas(compact_batches, events.schema)


def _merge_cadences(
    compacted_events: DataFrame, min_purchases: int, num_groups: int
) -> DataFrame:
    """Merge new events into the state and emit the cumulative cadence of each user in the batch."""

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        incoming = []
        for batch in batches:
            incoming.append(batch.drop(columns="group"))
            if sum(map(len, incoming)) > 4 * len(incoming[0]):
                incoming = [_compact_events(incoming, min_purchases)]
        existing = (
            [pa.ipc.deserialize_pandas(*state.get, use_threads=False)]
            if state.exists
            else []
        )
        events = _compact_events([*existing, *incoming], min_purchases)
        serialized = pa.ipc.serialize_pandas(events, nthreads=1, preserve_index=False)
        state.update((serialized.to_pybytes(),))
        is_updated = events["user_id"].isin(
            pd.concat(chunk["user_id"] for chunk in incoming)
        )
        yield _summarize_cadences(events[is_updated], min_purchases)

    output_schema = (
        f"user_id {dict(compacted_events.dtypes)['user_id']}, {_CADENCE_SCHEMA}"
    )
    grouped = compacted_events.withColumn(
        "group", pmod(xxhash64("user_id"), lit(num_groups))
    )
    return grouped.groupBy("group").applyInPandasWithState(
        update_state,
        output_schema,
        "marks binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )


def _compact_events(chunks: Iterable[pd.DataFrame], min_purchases: int) -> pd.DataFrame:
    """Keep each user's first event, last event and earliest paid events, in time order.

    The counts of dropped events are added to the next retained event. Later paid events can be
    dropped because only the earliest `min_purchases` can determine when a user qualifies.
    """
    events = pd.concat(chunks, ignore_index=True)
    events = events.take(
        np.lexsort((events["tick"], pd.factorize(events["user_id"])[0]))
    )
    first_idx, last_idx, paid, paid_before = _places(events)
    keep_mask = (paid > 0) & (paid_before < min_purchases)
    keep_mask[first_idx] = keep_mask[last_idx] = True
    counts = {
        name: np.diff(events[name].to_numpy().cumsum()[keep_mask], prepend=0)
        for name in _COUNT_COLUMNS
    }
    return events[keep_mask].assign(**counts)


def _summarize_cadences(events: pd.DataFrame, min_purchases: int) -> pd.DataFrame:
    """Aggregate compacted events into one cadence row per user."""
    first_idx, last_idx, paid, paid_before = _places(events)
    micros = events["tick"].to_numpy()
    qualifies = (paid_before < min_purchases) & (paid_before + paid >= min_purchases)
    return pd.DataFrame(
        {
            "user_id": events["user_id"].to_numpy()[first_idx],
            **{
                name: np.add.reduceat(events[name].to_numpy(), first_idx)
                for name in _COUNT_COLUMNS
            },
            "first": micros[first_idx],
            "last": micros[last_idx],
            "is_regular": np.logical_or.reduceat(qualifies, first_idx),
            "qualified": np.add.reduceat(micros * qualifies, first_idx),
        }
    )


def _places(
    events: pd.DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return user boundaries and paid purchase counts for events sorted by user and time.

    The arrays hold each user's first index, each user's last index, each event's paid count, and
    the user's cumulative paid count before each event.
    """
    user_ids = events["user_id"].to_numpy()
    paid = events["positive_purchases"].to_numpy()
    boundaries = np.flatnonzero(np.r_[True, user_ids[1:] != user_ids[:-1], True])
    first_idx = boundaries[:-1]
    prefix_sum = paid.cumsum() - paid
    return (
        first_idx,
        boundaries[1:] - 1,
        paid,
        prefix_sum - np.repeat(prefix_sum[first_idx], np.diff(boundaries)),
    )


def _aggregate_time_slots(batch: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate each user's purchases into slots of length `gap`, too short to hold two sessions."""
    return (
        batch.groupBy("user_id", time_bucket(col("purchased_at"), gap).alias("slot"))
        .agg(
            F.min("purchased_at").alias("started_at"),
            F.max("purchased_at").alias("ended_at"),
            count("*").alias("transactions"),
            sum_money(paid_amount()).alias("spend"),
        )
        .drop("slot")
    )


def _find_candidate_sessions(
    batch: DataFrame, gap: timedelta, stored: DataFrame
) -> DataFrame:
    """Return stored sessions that overlap their user's time range in the batch, padded by `gap`."""
    time_ranges = batch.groupBy("user_id").agg(
        (F.min("purchased_at") - gap).alias("reach_from"),
        (F.max("purchased_at") + gap).alias("reach_to"),
    )
    return (
        stored.join(time_ranges, "user_id")
        .where(col("ended_at") >= col("reach_from"))
        .where(col("started_at") <= col("reach_to"))
        .select(*stored.columns)
    )


def _merge_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Return new and updated sessions, plus a `replaced` tombstone for each superseded session.

    The window processes at most two rows per user and time slot, regardless of purchase volume.
    """
    user_window = Window.partitionBy("user_id").orderBy("started_at", "stored")
    previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        spans.withColumn("starts", col("started_at") > previous_end + gap)
        .withColumn("session", count_if("starts").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("end"),
            F.sum("transactions").alias("transactions"),
            sum_money("spend").alias("spend"),
            every("stored").alias("untouched"),
            collect_list(when(col("stored"), col("ended_at"))).alias("stored_ends"),
        )
        .where(~col("untouched"))
    )
    end_times = explode(array_union(array("end"), "stored_ends"))
    return merged.withColumn("ended_at", end_times).select(
        "user_id",
        "started_at",
        "ended_at",
        "transactions",
        "spend",
        (col("ended_at") != col("end")).alias("replaced"),
    )
