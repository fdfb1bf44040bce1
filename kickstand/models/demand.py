"""Daily departure forecasts per station."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.aggregates import sum_if
from kickstand.functions.times import date_of
from kickstand.schema import ORIGIN
from kickstand.sources.cleaned import load_cleaned
from kickstand.sources.scratch import materialize

# Pseudocount added to each weekday to smooth low-volume stations towards a uniform week.
_WEEKDAY_PRIOR = 10


def forecast_departures(
    rides: DataFrame,
    cutoff: date,
    horizon_days: int = 14,
    min_rides: int = 20,
    station_half_life: float = 14,
    global_half_life: float = 4,
) -> DataFrame:
    """Return forecast and actual departures per station for `horizon_days` days from `cutoff`.

    The forecast is the station's exponentially weighted daily average times its day-of-week factor.
    A single station needs a long averaging period, which lags seasonal changes. The system-wide
    total supports a shorter one, so the ratio of its short-term to long-term average is used to
    adjust every station. Half-lives are in days. Forecasts use only rides before the cutoff.
    """
    age_days = F.datediff(F.lit(cutoff), "ride_date") - 1
    in_history = age_days >= 0
    in_horizon = age_days.between(-horizon_days, -1)
    weekday = F.weekday("ride_date")

    def ewma(half_life: float) -> Column:
        decay = 0.5 ** (1 / half_life)
        # Decimal sums are order-independent, which keeps the forecast deterministic.
        weighted_sum = F.sum(
            F.when(in_history, F.col("count") * decay**age_days).cast("decimal(24,9)")
        )
        days_open = F.greatest(F.max(age_days + 1), F.lit(7))
        return weighted_sum.cast("double") * (1 - decay) / (1 - decay**days_open)

    daily_counts = materialize(
        rides.groupBy(ORIGIN, date_of("started_at").alias("ride_date")).count()
    )
    trend_ratio = F.try_divide(ewma(global_half_life), ewma(station_half_life))
    seasonal_factor = daily_counts.agg(F.coalesce(trend_ratio, F.lit(1.0))).scalar()
    station_stats = (
        daily_counts.groupBy(ORIGIN)
        .agg(
            sum_if(in_history, "count").alias("history"),
            ewma(station_half_life).alias("level"),
            F.array(
                *(sum_if(in_history & (weekday == d), "count") for d in range(7))
            ).alias("week"),
            F.collect_list(F.when(in_horizon, F.struct("ride_date", "count"))).alias(
                "actuals"
            ),
        )
        .filter(F.col("history") >= min_rides)
    )
    weekday_factor = (F.get("week", weekday) + _WEEKDAY_PRIOR) / (
        F.col("history") / 7 + _WEEKDAY_PRIOR
    )
    actual = F.map_from_entries("actuals")[F.col("ride_date")]
    forecast_dates = F.sequence(
        F.lit(cutoff), F.date_add(F.lit(cutoff), horizon_days - 1)
    )
    return station_stats.withColumn("ride_date", F.explode(forecast_dates)).select(
        ORIGIN,
        "ride_date",
        F.coalesce(actual, F.lit(0)).alias("actual_rides"),
        (F.col("level") * seasonal_factor * weekday_factor).alias("forecast_rides"),
    )


def station_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 7, 18)
) -> DataFrame:
    """Return a two-week departure forecast per station alongside the actual counts."""
    return forecast_departures(load_cleaned(spark, data_dir), cutoff)
