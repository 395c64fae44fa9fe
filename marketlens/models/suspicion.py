"""Anomaly scores for detecting automated or abusive accounts."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    ln,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from marketlens.functions.conditions import filled
from marketlens.functions.numbers import share
from marketlens.quality.cheating import (
    aggregate_account_days,
    get_account_transactions,
    count_evidence,
    poisson_z_score,
)
from marketlens.sources.scratch import materialize, scratch_tables

# Signal name -> (metric column, column with the number of observations behind the metric).
_BEHAVIOUR_METRICS = {
    "volume": ("transactions", "active_days"),
    "pace": ("daily_transactions", "active_days"),
    "hours": ("daily_hours", "active_days"),
    "amount": ("amount_avg", "transactions"),
}
# Signal name -> column with the number of anomalous transactions.
_EVIDENCE_COLUMNS = {
    "pace": "even_pauses",
    "amount": "mispriced",
    "free": "unearned",
    "refunds": "negative_amounts",
}

# The distance from the median to this percentile gives a robust estimate of a metric's spread.
_SPREAD_PERCENTILE = 0.95
# Lower bound on the log-scale spread, so that a near-uniform population does not inflate z-scores.
_MIN_SPREAD = 0.25
# Prior weight, in observations, for shrinking an account's metric towards the median.
_PRIOR_OBSERVATIONS = 2


def compute_suspicion_scores(
    purchases: DataFrame, players: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Return each account's `score`, `suspicious` flag and, if flagged, the main `reason`.

    Six z-score signals measure how far an account exceeds the baseline:

    - `volume`: transaction count,
    - `pace`: transactions per active day, or consecutive intervals of equal length,
    - `hours`: distinct hours with a purchase, per active day,
    - `amount`: mean paid amount, or amounts far from the item's usual price,
    - `free`: zero-amount purchases outside giveaways,
    - `refunds`: negative amounts.

    Behaviour metrics are compared with percentiles over all accounts, which are robust to outliers,
    and anomalous transaction counts with the mean rate per account. All signals grow with the
    evidence, so a single busy day or anomalous purchase does not flag an account. The score is the
    L2 norm of the signals.
    """
    with scratch_tables() as store:
        account_days = aggregate_account_days(
            store(get_account_transactions(purchases)), store
        )
        evidence = count_evidence(account_days, store).drop("transactions")
        accounts = materialize(
            _aggregate_accounts(account_days).join(evidence, "user_id")
        )
    signals = _build_signals(accounts)
    score = sqrt(sum(col(f"{name}_z") ** 2 for name in signals))
    strongest_signal = greatest(*map(_signal_struct, signals))
    registered_players = players.select(
        "user_id", "payer", lit(True).alias("registered")
    )
    return (
        accounts.join(registered_players, "user_id", "left")
        .fillna({"registered": False})
        .withColumns(
            {f"{name}_z": greatest(z, lit(0.0)) for name, z in signals.items()}
        )
        .withColumn("score", score)
        .withColumn("suspicious", col("score") >= threshold)
        .withColumn("reason", when(col("suspicious"), strongest_signal["name"]))
    )


def _aggregate_accounts(account_days: DataFrame) -> DataFrame:
    return account_days.groupBy("user_id").agg(
        F.sum("transactions").alias("transactions"),
        count("day").alias("active_days"),
        avg(when(filled("day"), col("transactions"))).alias("daily_transactions"),
        avg("hours").alias("daily_hours"),
        share(F.sum("spend"), F.sum("paid")).alias("amount_avg"),
        F.sum("zero_amounts").alias("zero_amounts"),
        F.sum("negative_amounts").alias("negative_amounts"),
    )


def _build_signals(accounts: DataFrame) -> dict[str, Column]:
    baselines = accounts.agg(
        *(
            percentile_approx(ln(metric_col), [0.5, _SPREAD_PERCENTILE]).alias(name)
            for name, (metric_col, _) in _BEHAVIOUR_METRICS.items()
        ),
        *(
            avg(col(count_col) / col("transactions")).alias(count_col)
            for count_col in _EVIDENCE_COLUMNS.values()
        ),
    ).first()
    signals = {
        name: _behaviour_z_score(*columns, baselines[name])
        for name, columns in _BEHAVIOUR_METRICS.items()
    }
    for name, count_col in _EVIDENCE_COLUMNS.items():
        signals[name] = greatest(
            signals.get(name, lit(0.0)),
            poisson_z_score(count_col, baselines[count_col]),
        )
    return signals


def _behaviour_z_score(
    metric_col: str, count_col: str, percentiles: list[float] | None
) -> Column:
    median, upper = percentiles or (0.0, 0.0)
    spread = (upper - median) / NormalDist().inv_cdf(_SPREAD_PERCENTILE)
    shrinkage_factor = col(count_col) / (col(count_col) + _PRIOR_OBSERVATIONS)
    return shrinkage_factor * (ln(metric_col) - median) / max(spread, _MIN_SPREAD)


def _signal_struct(name: str) -> Column:
    return struct(col(f"{name}_z").alias("z"), lit(name).alias("name"))
