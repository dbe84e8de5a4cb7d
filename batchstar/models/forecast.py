"""Forecast each hospital's daily admissions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchstar.runtime import materialise

# Recent admission volume at which a hospital's own trend and the network trend get equal weight.
_CREDIBLE_ADMISSIONS = 2000


def forecast_admissions(
    admissions: DataFrame,
    cutoff: Column,
    horizon_days: int = 28,
    half_life_weeks: float = 6,
) -> DataFrame:
    """Return daily `predicted` and `actual` admissions per hospital for the horizon after `cutoff`.

    `admissions` is the output of `stays.daily_admissions`. Training uses all days up to the
    cutoff and none after it, so a past cutoff gives a backtest. Weekly weights decay exponentially
    with a half-life of `half_life_weeks`. A prediction is the hospital's weighted mean,
    extrapolated along its least-squares trend, times the network-wide weekday factor. Trends for
    small hospitals are noisy, so they are shrunk towards the network trend.
    """
    daily = materialise(
        admissions.withColumn("day", F.date_diff("admission_date", cutoff))
    )
    history = daily.where(F.col("day") <= 0)
    first_day = history.agg(F.coalesce(F.min("day"), F.lit(0))).first()[0]

    # Place each day at its week's midpoint so weekday seasonality cannot bias the trend. Missing
    # days count as zero, so the weights are summed over all calendar days.
    decay = 0.5 ** (1 / half_life_weeks)
    ages = np.arange(1 - first_day) // 7
    weighted_weeks = float(np.sum(decay**ages)) / 7
    mean_age = float(np.average(ages, weights=decay**ages))
    week_variance = float(np.average((ages - mean_age) ** 2, weights=decay**ages))

    age = F.floor(-F.col("day") / 7)
    centred_week = mean_age - age
    weighted_admissions = F.col("admissions") * F.pow(decay, age)
    volume = F.sum(weighted_admissions)
    moment = F.sum(weighted_admissions * centred_week)

    network_moment = history.agg(
        F.coalesce(F.try_divide(moment, volume), F.lit(0.0))
    ).scalar()
    shrunk_moment = (F.col("moment") + _CREDIBLE_ADMISSIONS * network_moment) / (
        F.col("volume") + _CREDIBLE_ADMISSIONS
    )
    weekly_growth = shrunk_moment / week_variance if week_variance else F.lit(0.0)
    weeks_ahead = (F.col("day") + 3) / 7 + mean_age
    trend = F.greatest(F.lit(0.0), 1 + weekly_growth * weeks_ahead)

    weekday = F.pmod("day", F.lit(7))
    weekday_totals = history.groupBy(weekday.alias("weekday")).agg(
        volume.alias("on_weekday")
    )
    weekday_share = (F.coalesce("on_weekday", F.lit(0)) + 1) / (
        history.agg(volume).scalar() + 7
    )

    return (
        history.groupBy("hospital_sk")
        .agg(volume.alias("volume"), moment.alias("moment"))
        .withColumn("day", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))
        .withColumn("weekday", weekday)
        .join(weekday_totals, "weekday", "left")
        .join(daily.where(F.col("day") > 0), ["hospital_sk", "day"], "left")
        .select(
            "hospital_sk",
            F.date_add(cutoff, "day").alias("forecast_date"),
            F.coalesce("admissions", F.lit(0)).alias("actual"),
            (F.col("volume") / weighted_weeks * trend * weekday_share).alias(
                "predicted"
            ),
        )
    )
