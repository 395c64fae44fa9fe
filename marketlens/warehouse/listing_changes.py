"""Apply the change data capture (CDC) feed to build listing state and version history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    inline,
    last_day,
    least,
    lit,
    sequence,
    struct,
    when,
)

from marketlens.functions.conditions import filled
from marketlens.functions.dates import month_index, month_start
from marketlens.functions.numbers import share
from marketlens.listings.terms import is_closed, is_delete
from marketlens.operators.ordering import OrderedGroups, build_ordered_groups
from marketlens.operators.ranking import top_per_group
from marketlens.operators.sequences import with_lag, with_running_total
from marketlens.operators.summaries import global_aggregate
from marketlens.sources.scratch import materialize
from marketlens.sources.stored import KeyedTable

_VALUE_COLUMNS = ["published_on", "days_listed", "price"]


def build_initial_state(listings: DataFrame) -> DataFrame:
    """Convert the listings to state table rows with no changes applied.

    The state table tracks each listing's latest change and keeps tombstones, flagged as `deleted`,
    so that a late-arriving older change can neither overwrite a listing nor restore a deleted one.
    """
    return listings.select(
        "listing_id",
        *_VALUE_COLUMNS,
        lit(None).cast("bigint").alias("last_update_id"),
        lit(None).cast("timestamp_ntz").alias("changed_at"),
        lit(False).alias("deleted"),
    )


def get_latest_unapplied_changes(
    listing_updates: DataFrame, state: DataFrame
) -> DataFrame:
    """Return each listing's latest change as a state row, if newer than the version in `state`."""
    newest_first = [desc("changed_at"), desc("update_id")]
    latest_changes = top_per_group(
        listing_updates, ["listing_id"], newest_first, 1
    ).select(
        "listing_id",
        *_VALUE_COLUMNS,
        col("update_id").alias("last_update_id"),
        "changed_at",
        is_delete().alias("deleted"),
    )
    version = struct("changed_at", "last_update_id")
    stored_versions = state.filter(filled("changed_at")).select(
        "listing_id", version.alias("known")
    )
    return (
        latest_changes.join(stored_versions, "listing_id", "left")
        .filter(col("known").isNull() | (version > col("known")))
        .drop("known")
    )


def merge_changes(
    listings: DataFrame, listing_updates: DataFrame, folder: str
) -> DataFrame:
    """Upsert changes into the state table in `folder`, which is initialized from `listings`.

    Only changed listings are written. Returns the stored listings, excluding deleted ones.
    """
    state_table = KeyedTable(listings.sparkSession, folder, ["listing_id"])
    state_table.replace(build_initial_state(listings), batch_no=0)
    changes = materialize(
        get_latest_unapplied_changes(
            listing_updates, state_table.read_keys(listing_updates)
        )
    )
    if not changes.isEmpty():
        state_table.upsert(changes)
    return state_table.read().filter(~col("deleted")).drop("changed_at", "deleted")


def build_version_history(listings: DataFrame, listing_updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: one numbered row per listing version, with its validity period.

    The initial row from `listings` has a null `valid_from`; a current version has a null `valid_to`.
    """
    changed_ids = listing_updates.select("listing_id").distinct()
    transitions = _find_state_transitions(
        listings.join(changed_ids, "listing_id"), listing_updates
    )
    opens_version = filled("state").cast("int")
    numbered_transitions = with_running_total(
        _build_timelines(transitions), opens_version, "opened", "versions"
    )
    # A transition closes the previous version, if any, and opens a new one unless it is a delete.
    version_start = struct(
        col("opened").alias("version_no"),
        col("changed_at").alias("valid_from"),
        lit(None).alias("valid_to"),
        col("state").alias("values"),
    )
    version_end = struct(
        (col("opened") - opens_version).alias("version_no"),
        lit(None).alias("valid_from"),
        col("changed_at").alias("valid_to"),
        col("previous").alias("values"),
    )
    boundaries = numbered_transitions.select(
        "listing_id", inline(array(version_start, version_end))
    )
    versions = (
        boundaries.filter(filled("values"))
        .groupBy("listing_id", col("version_no").cast("int"))
        .agg(
            F.max("valid_from").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
            *(first(f"values.{name}").alias(name) for name in _VALUE_COLUMNS),
        )
    )
    unchanged_listings = listings.join(
        changed_ids, "listing_id", "left_anti"
    ).withColumn("version_no", lit(1))
    return versions.unionByName(unchanged_listings, allowMissingColumns=True)


def compute_month_end_listing_stats(history: DataFrame) -> DataFrame:
    """Compute the count and mean positive price of open listings as of each month end.

    The months run from the first change in the stored `history` to the last. Versions with the
    same month range are pre-aggregated before the range is exploded into one row per month.
    """
    from_month = month_start(col("valid_from"))
    to_month = month_start(col("valid_to"))
    first_month = coalesce(
        from_month, global_aggregate(history, F.min(least(from_month, to_month)))
    )
    last_month = coalesce(
        add_months(to_month, -1),
        global_aggregate(history, F.max(greatest(from_month, to_month))),
    )
    positive_price = when(col("price") > 0, col("price"))
    range_totals = (
        history.filter(~is_closed())
        .withColumns({"first": first_month, "last": last_month})
        .filter(col("first") <= col("last"))
        .groupBy("first", "last")
        .agg(
            count("*").alias("open"),
            count(positive_price).alias("priced"),
            F.sum(positive_price).alias("asked"),
        )
    )
    month_offsets = sequence(
        lit(0), month_index(col("last")) - month_index(col("first"))
    )
    return (
        range_totals.withColumn("later", explode(month_offsets))
        .groupBy(last_day(add_months("first", "later")).alias("month_end"))
        .agg(
            F.sum("open").alias("open_listings"),
            share(F.sum("asked"), F.sum("priced")).alias("open_price_avg"),
        )
    )


def _find_state_transitions(
    listings: DataFrame, listing_updates: DataFrame
) -> DataFrame:
    """Return rows where `state` differs from `previous`; null means the listing does not exist."""
    values = struct(*_VALUE_COLUMNS)
    change_key = ["listing_id", "changed_at"]
    changes = top_per_group(listing_updates, change_key, [desc("update_id")], 1)
    states = changes.select(
        *change_key, when(~is_delete(), values).alias("state")
    ).unionByName(
        listings.select("listing_id", values.alias("state")), allowMissingColumns=True
    )
    lagged_states = with_lag(_build_timelines(states), "state", "previous")
    return lagged_states.filter(~col("state").eqNullSafe(col("previous")))


def _build_timelines(df: DataFrame) -> OrderedGroups:
    return build_ordered_groups(materialize(df), ["listing_id"], ["changed_at"])
