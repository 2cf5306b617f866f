"""Forecast one week of hourly traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    timestamp_millis,
    try_divide,
)

from footfall.functions.clock import HOUR_MS, WEEK_MS, Instant, epoch_ms

_WEEK_HOURS = WEEK_MS // HOUR_MS
_MEASURES = ("pv", "visitors")
# Fraction of the total weight that the trimmed mean drops from each tail.
_TRIM_FRACTION = 0.4


def forecast_week(
    hits: DataFrame, start: Instant, half_life_days: float = 56
) -> DataFrame:
    """Return actual and forecast ``pv`` and ``visitors`` for the 168 hours from ``start``, fitted on all earlier hours.

    Each forecast is the weekday's mean total times the hour's mean share of daily traffic. Both are trimmed
    means, so past spikes and outages are not projected forward. A day's weight decays with a half-life of
    ``half_life_days`` and is proportional to the fraction of its hours that have hits. This downweights days
    with little recorded data, or whose only hits come from skewed clocks.
    """
    start_ms, hour = epoch_ms(start), col("hour")
    hourly_counts = (
        hits.where(col("sstime") < start_ms + WEEK_MS)
        .groupBy(floor((col("sstime") - start_ms) / HOUR_MS).alias("hour"))
        .agg(count("*").alias("pv"), count_distinct("uvid").alias("visitors"))
    )
    # From here on there is one row per calendar hour, regardless of traffic volume.
    days = (
        hourly_counts.select(floor(hour / 24).alias("day"))
        .union(hits.sparkSession.range(7))
        .distinct()
    )
    calendar = days.withColumn(
        "hour", explode(sequence(24 * col("day"), 24 * col("day") + 23))
    )
    day_window = Window.partitionBy("day")
    hour_of_day = pmod(hour, lit(24))
    weight = F.pow(2, col("day") / half_life_days) * count_if(
        (hour < 0) & (col("pv") > 0)
    ).over(day_window)
    hourly = (
        calendar.join(hourly_counts, "hour", "left")
        .fillna(0)
        .repartition(1)
        .withColumn("weight", weight)
    )
    for measure in _MEASURES:
        hourly = hourly.withColumn("total", F.sum(measure).over(day_window))
        hourly = _with_seasonal_mean(
            hourly, "usual_total", col("total"), pmod("day", lit(7))
        )
        hourly = _with_seasonal_mean(
            hourly,
            "usual_share",
            try_divide(measure, "total"),
            hour_of_day,
            _TRIM_FRACTION / 4,
        )
        forecast = coalesce(col("usual_total") * col("usual_share"), lit(0.0))
        hourly = hourly.withColumn(f"{measure}_forecast", forecast)
    return hourly.where(hour.between(0, _WEEK_HOURS - 1)).select(
        timestamp_millis(hour * HOUR_MS + start_ms).alias("hour_start"),
        *_MEASURES,
        *[f"{measure}_forecast" for measure in _MEASURES],
    )


def _with_seasonal_mean(
    df: DataFrame,
    output_col: str,
    value: Column,
    season: Column,
    trim: float = _TRIM_FRACTION,
) -> DataFrame:
    """Add the weighted trimmed mean per season, dropping the fraction ``trim`` of the weight from each tail."""
    window = Window.partitionBy(season)
    total_weight = F.sum("weight").over(window)
    cum_weight = F.sum("weight").over(window.orderBy(value, "hour"))
    retained_weight = least(cum_weight, (1 - trim) * total_weight) - greatest(
        cum_weight - col("weight"), trim * total_weight
    )
    mean = try_divide(
        F.sum(col("inside") * value).over(window), F.sum("inside").over(window)
    )
    return df.withColumn("inside", greatest(retained_weight, lit(0))).withColumn(
        output_col, mean
    )
