"""Hourly decision volume forecast per city.

The forecast is the product of the city's traffic share, the typical total daily volume (weekday or
weekend) and the hour's typical share of a day. Pooling across cities reduces noise for low-volume
cities, and trimmed means keep outliers such as a one-off sale from skewing the forecast.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import DAY_MS, HOUR_MS
from tillstream.models.training import DEFAULT_HOLDOUT_FROM_MS, report_metrics
from tillstream.operators.decisions import decision_time
from tillstream.plans.history import History
from tillstream.policy import DEFAULT_POLICY, Policy
from tillstream.sources.tables import ResultTable
from tillstream.sources.workspace import materialize, output_folder

_HOURS_A_DAY = 24


def _trimmed_mean(values: np.ndarray) -> np.ndarray:
    """Return the mean along axis 0, trimming an eighth of the values (rounded up) from each end."""
    trim_count = -(-len(values) // 8) if len(values) > 2 else 0
    return np.sort(values, axis=0)[trim_count : len(values) - trim_count].mean(axis=0)


def _is_weekend(day_starts_ms: np.ndarray) -> np.ndarray:
    middays = (day_starts_ms + DAY_MS // 2).astype("datetime64[ms]")
    return ~np.is_busday(middays.astype("datetime64[D]"))


def _forecast_total_volume(
    days: np.ndarray, counts: np.ndarray, cutoff_ms: int, hours: int
) -> list[float]:
    """Forecast total decisions per hour from the hourly `counts` of past `days` with activity."""
    if not len(days):
        return [0.0] * hours
    daily_totals = counts.sum(axis=1)
    shares = counts / daily_totals[:, None]
    hourly_profile = (
        _trimmed_mean(shares) if _trimmed_mean(shares).any() else shares.mean(axis=0)
    )
    past_is_weekend = _is_weekend(cutoff_ms + DAY_MS * days)

    def estimate_daily_total(weekend: bool) -> float:
        same_day_type = past_is_weekend == weekend
        return _trimmed_mean(
            daily_totals[same_day_type] if same_day_type.any() else daily_totals
        )

    future_is_weekend = _is_weekend(
        cutoff_ms + DAY_MS * np.arange(-(-hours // _HOURS_A_DAY))
    )
    volumes = np.outer(
        [estimate_daily_total(weekend) for weekend in future_is_weekend],
        hourly_profile / hourly_profile.sum(),
    )
    return volumes.ravel()[:hours].tolist()


def forecast_volume(decisions: DataFrame, cutoff_ms: int, hours: int) -> DataFrame:
    """Return forecast and actual counts over the next `hours` for each city seen before the cutoff.

    `flat_count` is the baseline: the city's mean hourly count over the training days.
    """
    hour, pair_count = F.col("hour"), F.col("pairs")
    hourly_counts = materialize(
        decisions.filter(F.col("shipping_city").isNotNull())
        .groupBy(
            "shipping_city",
            F.floor((decision_time() - cutoff_ms) / HOUR_MS).alias("hour"),
        )
        .agg(F.count("*").alias("pairs"))
    )
    train_df = hourly_counts.filter(hour < 0)
    # Safe to collect: one row per hour with activity, regardless of traffic volume.
    hourly_totals = train_df.groupBy(hour).agg(F.sum(pair_count)).toArrow()
    day, hour_of_day = np.divmod(hourly_totals[0].to_numpy(), _HOURS_A_DAY)
    days, day_index = np.unique(day, return_inverse=True)
    counts = np.zeros((len(days), _HOURS_A_DAY))
    counts[day_index, hour_of_day] = hourly_totals[1].to_numpy()
    total_forecast = F.lit(_forecast_total_volume(days, counts, cutoff_ms, hours))

    city_total = F.col("learned_pairs")
    return (
        train_df.groupBy("shipping_city")
        .agg(F.sum(pair_count).alias("learned_pairs"))
        .select("*", F.posexplode(total_forecast).alias("hour", "shop_count"))
        .join(
            hourly_counts.filter(hour.between(0, hours - 1)),
            ["shipping_city", "hour"],
            "left",
        )
        .select(
            "shipping_city",
            (cutoff_ms + hour.cast("long") * HOUR_MS).alias("hour_start"),
            F.coalesce(pair_count, F.lit(0)).alias("actual_count"),
            (F.col("shop_count") * city_total / max(float(counts.sum()), 1.0)).alias(
                "forecast_count"
            ),
            (city_total / max(counts.size, 1)).alias("flat_count"),
        )
    )


def city_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    holdout_from_ms: int = DEFAULT_HOLDOUT_FROM_MS,
    hours: int = 72,
) -> DataFrame:
    """Forecast each city's hourly decisions three days ahead, for warehouse and review staffing.

    Writes the forecast to `forecast` and its holdout error metrics to `quality`.
    """
    folder = output_folder(spark, output_dir)
    decisions = History(spark, data_dir, policy).decisions()
    forecast_df = ResultTable(folder / "forecast").replace(
        forecast_volume(decisions, holdout_from_ms, hours)
    )
    rmse_exprs = (
        F.sqrt(F.avg((F.col("actual_count") - F.col(f"{name}_count")) ** 2)).alias(
            f"{name}_rmse"
        )
        for name in ("forecast", "flat")
    )
    report_metrics(
        forecast_df.agg(F.sum("actual_count").alias("held_out_pairs"), *rmse_exprs),
        folder,
    )
    return forecast_df.drop("flat_count")
