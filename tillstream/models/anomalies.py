"""Detect outcome windows that deviate from the baseline for their city and time of day."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.choices import first_matching_label
from tillstream.functions.times import (
    DAY_MS,
    MINUTE_MS,
    floor_to,
    local_date,
    local_time_of_day,
)
from tillstream.operators.decisions import NEXT_ACTIONS, READY, decision_time
from tillstream.operators.groups import sum_where
from tillstream.operators.outcomes import outcome_sums
from tillstream.plans.history import History
from tillstream.policy import DEFAULT_POLICY, Policy
from tillstream.schemas import EVENT_KINDS
from tillstream.sources.tables import ResultTable
from tillstream.sources.workspace import materialize, output_folder

_DECISIONS = list(NEXT_ACTIONS)
_SLOT_MS = 30 * MINUTE_MS

# Prior weight, in pairs, for smoothing a slot's decision mix towards its city's overall mix.
_MIX_PRIOR_PAIRS = 50

# Isolated early runs with fewer orders than this are test traffic from before the shop opened.
_MIN_OPENING_ORDERS = 8

# A date is confirmed if its arrival delay is at most this tolerance plus twice the typical delay.
_ARRIVAL_SLACK_MS = 2 * DAY_MS

# This many consecutive days are valid regardless of arrival delay. Timestamps mistakenly sent in
# seconds take 1,000 days to span a single day.
_MIN_TRUSTED_RUN_DAYS = 7

# A longer gap is not filled with empty windows; it starts a new observation period.
_MAX_GAP_MS = 366 * DAY_MS


@dataclass(frozen=True)
class AnomalyThresholds:
    """Significance and effect size thresholds. Both apply, or busy cities would be flagged all day.

    Attributes:
        least_score: Minimum anomaly score, in standard deviations.
        least_pairs: Minimum deviation in pairs, since one customer's retries can produce a few.
        least_volume_ratio: Minimum factor by which the volume must rise or fall.
        least_share_rise: Minimum increase in one decision's share of the window.
    """

    least_score: float = 4.0
    least_pairs: int = 8
    least_volume_ratio: float = 2.0
    least_share_rise: float = 0.15


def count_windows(outcomes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate outcomes to one row per city and window, with a count column per decision."""
    return outcomes.groupBy("shipping_city", "window_start").agg(
        F.sum("order_count").alias("order_count"),
        *(
            sum_where(F.col("decision") == name, "order_count").alias(name)
            for name in _DECISIONS
        ),
        *extra_aggs,
    )


def _windows_with_arrivals(decisions: DataFrame, policy: Policy) -> DataFrame:
    """Return `count_windows` plus the `orders` started that day and the minimum arrival `delay`."""
    decision_ts = decision_time()
    started_same_day = F.least("checkout_ts", "payment_ts") >= floor_to(
        decision_ts, DAY_MS
    )
    delays = [
        F.abs(F.unix_millis(f"{kind}_received_at") - decision_ts)
        for kind in EVENT_KINDS
    ]
    outcomes = outcome_sums(
        decisions,
        policy,
        F.count_distinct(F.when(started_same_day, F.col("order_id"))).alias("orders"),
        F.min(F.least(*delays)).alias("delay"),
    )
    return count_windows(
        outcomes, F.sum("orders").alias("orders"), F.min("delay").alias("delay")
    )


def _slot(policy: Policy) -> Column:
    time_of_day = local_time_of_day(F.col("window_start"), policy.time_zone)
    return F.floor(time_of_day / _SLOT_MS).alias("slot")


def _day(policy: Policy) -> Column:
    return local_date(F.col("window_start"), policy.time_zone).alias("day")


def _trading_days(windows: DataFrame) -> DataFrame:
    """Return `day_start` and the `first` window of each valid trading day since the shop opened.

    Runs of consecutive days are validated as a unit, regardless of volume. A short run with no day
    confirmed by its arrival time is invalid (e.g. timestamps in the wrong unit). The typical delay
    is a median over days, so a high-volume day cannot skew it and backfilled history is kept.
    Windows without arrival times, such as those of the live table, are treated as arriving now.
    """
    start, day, orders, delay = map(
        F.col, ["window_start", "day_start", "orders", "delay"]
    )
    if "delay" not in windows.columns:
        windows = windows.withColumns(
            {"orders": F.col("order_count"), "delay": F.lit(None)}
        )
    age = F.abs(F.unix_millis(F.current_timestamp()) - start)
    daily_stats = windows.groupBy(floor_to(start, DAY_MS).alias("day_start")).agg(
        F.min(start).alias("first"),
        F.sum(orders).alias("orders"),
        F.min(F.coalesce(delay, age)).alias("delay"),
    )
    # A single partition is safe here: these window functions see only one row per day.
    all_days = Window.partitionBy(F.lit(0))
    by_run = Window.partitionBy("run")
    median_delay = F.percentile_approx(
        F.when(orders >= _MIN_OPENING_ORDERS, delay), 0.5
    ).over(all_days)
    typical_delay = F.coalesce(median_delay, F.min(delay).over(all_days))
    is_valid = F.bool_or("is_confirmed").over(by_run) | (
        F.count("*").over(by_run) >= _MIN_TRUSTED_RUN_DAYS
    )
    opening_day = F.min(F.when(F.col("could_open"), day)).over(all_days)
    return (
        daily_stats.filter(orders > 0)
        .withColumn(
            "run",
            day - F.row_number().over(all_days.orderBy(day)).cast("long") * DAY_MS,
        )
        .withColumn("is_confirmed", delay <= 2 * typical_delay + _ARRIVAL_SLACK_MS)
        .withColumns(
            {
                "is_real": is_valid,
                "could_open": F.sum(orders).over(by_run) >= _MIN_OPENING_ORDERS,
            }
        )
        .filter("is_real")
        .withColumn("opening", F.coalesce(opening_day, day))
        .filter(day >= F.col("opening"))
        .select(day, "first")
    )


def _observed_period(windows: DataFrame, policy: Policy) -> DataFrame:
    """Generate every window from the shop's first decision to the end of its last trading day.

    Empty windows are included, and windows that have not ended yet are excluded. Neither invalid
    dates nor pairs completed just after the last midnight extend the period.
    """
    start = F.col("window_start")
    day = F.col("day_start")
    previous_day = F.lag(day).over(Window.partitionBy(F.lit(0)).orderBy(day))
    is_same_period = day - previous_day <= _MAX_GAP_MS
    range_start = F.when(is_same_period, previous_day + DAY_MS).otherwise(
        F.col("first")
    )
    trading_days = _trading_days(windows).withColumn("since", range_start)
    first_window = floor_to(F.col("since") + policy.window_ms - 1, policy.window_ms)
    window_starts = F.sequence(first_window, day + DAY_MS - 1, F.lit(policy.window_ms))
    return (
        trading_days.select(F.explode(window_starts).alias("window_start"))
        .filter(start + policy.window_ms <= F.unix_millis(F.current_timestamp()))
        .select("*", _day(policy), _slot(policy))
    )


def compute_baseline(windows: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute `expected_count` and each decision's share per city and half-hour `slot` of the day.

    With three or more days of data, the volume excludes the slot's busiest day, so a single spike
    does not inflate the baseline. Pairs outside the observed period do not count towards volume.
    """
    period = _observed_period(windows, policy)
    exposure = period.groupBy("slot").agg(
        F.count("*").alias("open_windows"), F.count_distinct("day").alias("open_days")
    )
    sums = [F.sum(name).alias(name) for name in ["order_count", "volume", *_DECISIONS]]
    slot_stats = (
        windows.join(
            period.select("window_start", F.lit(1).alias("open")),
            "window_start",
            "left",
        )
        .withColumn("volume", F.col("order_count") * F.coalesce("open", F.lit(0)))
        .groupBy("shipping_city", _slot(policy), _day(policy))
        .agg(*sums)
        .groupBy("shipping_city", "slot")
        .agg(*sums, F.max("volume").alias("busiest_day"))
        .join(exposure, "slot")
    )
    total = F.col("order_count")
    days = F.col("open_days")
    open_windows = F.col("open_windows")
    # Replace the excluded day with a pseudocount of one to keep the rate above zero.
    trimmed_rate = (F.col("volume") - F.col("busiest_day") + 1) / (
        open_windows * (days - 1) / days
    )
    untrimmed_rate = F.greatest("volume", F.lit(1)) / open_windows
    by_city = Window.partitionBy("shipping_city")

    def estimate_share(name: str) -> Column:
        city_share = (F.sum(name).over(by_city) + 1) / (
            F.sum(total).over(by_city) + len(_DECISIONS)
        )
        return (F.col(name) + _MIX_PRIOR_PAIRS * city_share) / (
            total + _MIX_PRIOR_PAIRS
        )

    return slot_stats.select(
        "shipping_city",
        "slot",
        F.when(days >= 3, trimmed_rate)
        .otherwise(untrimmed_rate)
        .alias("expected_count"),
        *(estimate_share(name).alias(f"{name}_share") for name in _DECISIONS),
    )


def _poisson_deviance(observed: Column, expected: Column) -> Column:
    """Return the Poisson deviance of a count, which approximates its squared z-score."""
    log_ratio = F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
        0.0
    )
    return F.greatest(2 * (log_ratio - observed + expected), F.lit(0.0))


def flag_anomalous_windows(
    windows: DataFrame,
    baseline: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    sensitivity: AnomalyThresholds = AnomalyThresholds(),
) -> DataFrame:
    """Return windows flagged as VOLUME_SPIKE, VOLUME_DROP (including empty) or DECISION_MIX."""
    observed = F.col("order_count")
    expected = F.col("expected_count")
    # An empty window can only be anomalous if its expected count is high enough.
    busy_slots = baseline.filter(2 * expected >= sensitivity.least_score**2)
    monitored = busy_slots.join(_observed_period(windows, policy), "slot")
    join_keys = ["shipping_city", "window_start"]
    with_baseline = (
        windows.join(
            monitored.select(*join_keys, F.lit(True).alias("is_watched")),
            join_keys,
            "full",
        )
        .fillna(0)
        .select("*", _slot(policy))
        .join(baseline, ["shipping_city", "slot"])
    )

    def score_excess(name: str) -> Column:
        count = F.col(name)
        baseline_count = observed * F.col(f"{name}_share")
        deviance = _poisson_deviance(count, baseline_count) + _poisson_deviance(
            observed - count, observed - baseline_count
        )
        return F.struct(
            F.when(count > baseline_count, F.sqrt(deviance))
            .otherwise(0.0)
            .alias("score"),
            (count - baseline_count).alias("surplus"),
            F.when(count > baseline_count, name).alias("decision"),
        )

    volume_score = F.signum(observed - expected) * F.sqrt(
        _poisson_deviance(observed, expected)
    )
    scored = with_baseline.withColumns(
        {
            "volume_score": volume_score,
            "mix": F.greatest(*map(score_excess, _DECISIONS)),
        }
    )

    def is_anomalous(score: Column, deviation: Column, min_deviation: Column) -> Column:
        is_large = deviation >= F.greatest(
            min_deviation, F.lit(sensitivity.least_pairs)
        )
        return (score >= sensitivity.least_score) & is_large

    mix = F.col("mix")
    volume_z = F.col("volume_score")
    min_change = sensitivity.least_volume_ratio - 1
    min_surplus = sensitivity.least_share_rise * observed
    is_low = is_anomalous(-volume_z, expected - observed, min_change * observed)
    anomaly_type = first_matching_label(
        {
            "DECISION_MIX": is_anomalous(mix["score"], mix["surplus"], min_surplus),
            "VOLUME_SPIKE": is_anomalous(
                volume_z, observed - expected, min_change * expected
            ),
            "VOLUME_DROP": F.col("is_watched") & is_low,
        }
    )
    return scored.select(
        "window_start",
        (F.col("window_start") + policy.window_ms).alias("window_end"),
        "shipping_city",
        anomaly_type.alias("finding"),
        observed,
        expected,
        "volume_score",
        F.try_divide(READY, observed).alias("ready_share"),
        F.col(f"{READY}_share").alias("expected_ready_share"),
        F.col("mix.score").alias("mix_score"),
        F.col("mix.decision").alias("excess_decision"),
    ).filter(F.col("finding").isNotNull())


def unusual_outcome_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    sensitivity: AnomalyThresholds = AnomalyThresholds(),
) -> DataFrame:
    """Compute each city's baseline volume and decision mix by time of day, and flag anomalies.

    The baseline is saved to `normal_outcomes`, so `flag_anomalous_windows` can also apply it to the
    live table.
    """
    decisions = History(spark, data_dir, policy).decisions()
    windows = materialize(_windows_with_arrivals(decisions, policy))
    table = ResultTable(output_folder(spark, output_dir) / "normal_outcomes")
    return flag_anomalous_windows(
        windows, table.replace(compute_baseline(windows, policy)), policy, sensitivity
    )
