"""Top-down forecasts of daily admissions per facility.

Each forecast is the facility's share of recent admissions times the network-wide forecast, which is
the product of a recent baseline level, a weekday factor and a seasonal factor. These three
components are estimated from pooled data because individual facilities are too noisy.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.sources.scratch import stage

# Use whole weeks so that every weekday is weighted equally.
YEAR_DAYS = 364
LEVEL_DAYS = 56

SHARE_HALF_LIFE_DAYS = 364

# Pseudocount added to observed and expected admissions to shrink factors towards 1.
PRIOR_ADMISSIONS = 50


def forecast_admissions(
    encounters: DataFrame, cutoff_date: date, horizon: int = 28
) -> DataFrame:
    """Return predicted and actual admissions per facility for ``horizon`` days after the cutoff.

    The forecast uses only admissions on or before ``cutoff_date``. Facilities with none are omitted.
    """
    daily_counts = stage(
        encounters.filter(F.col("admit_date") <= cutoff_date + timedelta(horizon))
        .groupBy(
            "facility_id", F.datediff("admit_date", F.lit(cutoff_date)).alias("day")
        )
        .agg(F.count("*").alias("admissions"))
    )
    history = daily_counts.filter(F.col("day") <= 0)
    weighted_admissions = F.sum(
        F.col("admissions") * F.pow(2.0, F.col("day") / SHARE_HALF_LIFE_DAYS)
    )
    facility_share = F.zeroifnull(
        F.try_divide("weight", history.agg(weighted_admissions).scalar())
    )
    network_forecast = F.element_at(
        _forecast_network_admissions(history, horizon).scalar(), F.col("day")
    )
    return (
        history.groupBy("facility_id")
        .agg(weighted_admissions.alias("weight"))
        .withColumn("day", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .join(daily_counts, ["facility_id", "day"], "left")
        .select(
            "facility_id",
            F.date_add(F.lit(cutoff_date), "day").alias("forecast_date"),
            F.zeroifnull("admissions").alias("actual_admissions"),
            (facility_share * network_forecast).alias("predicted_admissions"),
        )
    )


def _forecast_network_admissions(history: DataFrame, horizon: int) -> DataFrame:
    """Return one row with an array of network-wide forecasts for days 1 to ``horizon``."""
    day = F.col("day")

    def sum_admissions(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("admissions"))))

    def smoothed_ratio(observed: Column, expected: Column) -> Column:
        return (observed + PRIOR_ADMISSIONS) / (expected + PRIOR_ADMISSIONS)

    # Estimate seasonality by comparing the forecast window with the preceding baseline window in
    # prior years. Include a year only if the history fully covers both windows.
    season_day = F.pmod(day + LEVEL_DAYS - 1, F.lit(YEAR_DAYS))
    in_complete_season = (day <= -LEVEL_DAYS) & (day - season_day >= F.col("first_day"))
    seasonal_factor = smoothed_ratio(
        sum_admissions(
            in_complete_season
            & season_day.between(LEVEL_DAYS, LEVEL_DAYS + horizon - 1)
        ),
        sum_admissions(in_complete_season & (season_day < LEVEL_DAYS))
        * horizon
        / LEVEL_DAYS,
    )
    level = sum_admissions(day > -LEVEL_DAYS) / F.least(
        1 - F.min(day), F.lit(LEVEL_DAYS)
    )
    weekday_factors = [
        smoothed_ratio(
            sum_admissions(F.pmod(day, F.lit(7)) == weekday), F.sum("admissions") / 7
        )
        for weekday in range(7)
    ]
    days_ahead = F.sequence(F.lit(1), F.lit(horizon))
    return (
        history.withColumn("first_day", history.agg(F.min(day)).scalar())
        .agg(
            (level * seasonal_factor).alias("level"),
            F.array(*weekday_factors).alias("weekdays"),
        )
        .select(
            F.transform(
                days_ahead,
                lambda offset: F.col("level") * F.col("weekdays")[offset % 7],
            )
        )
    )
