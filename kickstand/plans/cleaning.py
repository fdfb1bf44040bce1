"""Build the cleaned table, and quarantine and report on rejected rides."""

from dataclasses import replace
from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.aggregates import total, sum_if, total_minutes
from kickstand.functions.names import cleaned_name
from kickstand.functions.rides import (
    cleaning_tests,
    is_casual,
    passes_cleaning,
    rejection_reason,
    ride_minutes,
)
from kickstand.operators.cleaning import clean
from kickstand.operators.quantiles import histogram, quantile
from kickstand.operators.reshape import constant_rows, stack
from kickstand.rules import AS_INTENDED, STANDARD, CLEANING_FLAGS, CleaningOptions
from kickstand.schema import CLEANED_TABLE, END, START
from kickstand.sources.folders import Folder
from kickstand.sources.inputs import load, load_trips_with_extra_columns
from kickstand.sources.scratch import scratch_path
from kickstand.sources.tables import create_catalog_table, create_table

VARIANTS = {
    "default": STANDARD,
    **{flag: replace(STANDARD, **{flag: True}) for flag in CLEANING_FLAGS},
    "all": AS_INTENDED,
}


class ReconciliationError(RuntimeError):
    """Raised when the valid and rejected row counts do not sum to the input row count."""


def store_cleaned(
    trips: DataFrame,
    target: str,
    options: CleaningOptions = STANDARD,
    catalog_name: str | None = None,
) -> DataFrame:
    """Clean `trips`, write them atomically to a new table at `target`, and return its rows.

    Extra input columns pass through. If `catalog_name` is given, the table is registered in the
    session catalog. If the table already exists, the job fails without changing anything.
    """
    if catalog_name:
        return create_catalog_table(clean(trips, options), catalog_name, target)
    return create_table(clean(trips, options), target)


def store_rejected(
    trips: DataFrame, target: str, options: CleaningOptions = STANDARD
) -> DataFrame:
    """Write the rides rejected by cleaning to `target`, partitioned by `reason`.

    The output is published only if the written and valid row counts sum to the input row count.
    """
    spark = trips.sparkSession
    rejected = trips.withColumn("reason", rejection_reason(options)).filter(
        F.isnotnull("reason")
    )
    with Folder(spark, target).publish() as staging:
        rejected.write.mode("append").partitionBy("reason").parquet(staging.path)
        rejected_count = (
            spark.read.schema(rejected.schema).parquet(staging.path).count()
        )
        raw_count, valid_count = trips.agg(
            F.count("*"), F.count_if(passes_cleaning(options))
        ).first()
        if valid_count + rejected_count != raw_count:
            raise ReconciliationError(
                f"{valid_count} kept and {rejected_count} rejected, but {raw_count} raw rides"
            )
    return spark.read.schema(rejected.schema).parquet(target)


def count_remaining_by_step(
    trips: DataFrame, options: CleaningOptions = STANDARD
) -> DataFrame:
    """Count the rides remaining after each cleaning step per rider type, in a single scan."""
    stages = ("located_rows", "active_rows", "regular_rows", "cleaned_rows")
    conditions = accumulate(cleaning_tests(options), and_)
    counts = (
        F.count_if(condition).alias(stage)
        for stage, condition in zip(stages, conditions)
    )
    funnel = trips.groupBy("member_casual").agg(F.count("*").alias("raw_rows"), *counts)
    return funnel.withColumn("kept_share", F.col("cleaned_rows") / F.col("raw_rows"))


def profile_cleaning_outcomes(
    trips: DataFrame, options: CleaningOptions = STANDARD
) -> DataFrame:
    """Compute rider and trip statistics for each rejection reason and for the "kept" rides.

    `median_minutes` is in whole minutes, uses full timestamps, and ignores rides with null times.
    """
    outcome = F.coalesce(rejection_reason(options), F.lit("kept"))
    minutes = (F.col(END.time) - F.col(START.time)).cast("interval minute").cast("long")
    durations = histogram(
        trips.withColumns({"verdict": outcome, "minutes": minutes}),
        ["verdict"],
        "minutes",
        F.count("*").alias("rides"),
        F.count_if(is_casual()).alias("casual"),
        F.count_if(F.col(START.id) == F.col(END.id)).alias("same_station"),
    )
    return durations.groupBy("verdict").agg(
        F.sum("rides").alias("rides"),
        (F.sum("casual") / F.sum("rides")).alias("casual_share"),
        (F.sum("same_station") / F.sum("rides")).alias("same_station_share"),
        quantile("minutes").alias("median_minutes"),
    )


def compare_variants(
    trips: DataFrame, variants: dict[str, CleaningOptions], baseline: str
) -> DataFrame:
    """Return rides, rides gained and lost vs. `baseline`, stations and minutes per `variant`.

    A single scan pre-aggregates the rides by raw start station name and each variant's pass/fail
    result. Only the aggregated rows are then replicated per variant.
    """
    name_options = list(dict.fromkeys(map(_name_cleaning_options, variants.values())))
    station_cols = {
        f"station_{i}": F.coalesce(
            cleaned_name(START.name, opts), F.lit(opts.placeholder)
        )
        for i, opts in enumerate(name_options)
    }
    pass_flags, minute_sums, variant_rows = [], [], []
    for i, (name, options) in enumerate(variants.items()):
        passes_variant = F.col(f"keeps_{i}")
        pass_flags.append(passes_cleaning(options).alias(f"keeps_{i}"))
        minute_sums.append(F.sum(ride_minutes(options)).alias(f"minutes_{i}"))
        variant_rows.append(
            {
                "variant": F.lit(name),
                "kept": passes_variant,
                "station": F.when(
                    passes_variant,
                    F.col(
                        f"station_{name_options.index(_name_cleaning_options(options))}"
                    ),
                ),
                "minutes": F.when(passes_variant, F.col(f"minutes_{i}")),
            }
        )
    in_variant = F.col("kept")
    in_baseline = F.col(f"keeps_{list(variants).index(baseline)}")
    per_station = (
        trips.groupBy(START.name, *pass_flags)
        .agg(F.count("*").alias("rows"), *minute_sums)
        .withColumns(station_cols)
        .select("rows", in_baseline, stack(*variant_rows))
        .groupBy("variant", "station")
        .agg(
            sum_if(in_variant, "rows").alias("rides"),
            sum_if(in_variant & ~in_baseline, "rows").alias("gained"),
            sum_if(in_baseline & ~in_variant, "rows").alias("lost"),
            F.sum("minutes").alias("minutes"),
        )
    )
    all_variants = constant_rows(
        trips.sparkSession, ["variant"], [(name,) for name in variants]
    )
    return (
        per_station.unionByName(all_variants, allowMissingColumns=True)
        .groupBy("variant")
        .agg(
            *(total(measure).alias(measure) for measure in ("rides", "gained", "lost")),
            F.count("station").alias("start_stations"),
            total_minutes("minutes"),
        )
    )


def _name_cleaning_options(options: CleaningOptions) -> CleaningOptions:
    """Disable the flags that do not affect station names, so variants can share name columns."""
    return replace(
        options, **{flag: False for flag in CLEANING_FLAGS if flag != "longest_match"}
    )


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop invalid rides, normalise station names, add calendar columns, and write the result."""
    return store_cleaned(
        load_trips_with_extra_columns(spark, data_dir),
        scratch_path(spark, CLEANED_TABLE),
    )


def clean_trips_as_intended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table, keeping out-of-station, overnight and one-minute rides."""
    trips = load_trips_with_extra_columns(spark, data_dir)
    return store_cleaned(trips, scratch_path(spark, CLEANED_TABLE), AS_INTENDED)


def quarantine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every rejected ride with its reason, so dropped rows can be audited."""
    return store_rejected(
        load(spark, data_dir, "trips"), scratch_path(spark, "quarantine")
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a cleaning step drops more rides for one rider type than for another."""
    return count_remaining_by_step(load(spark, data_dir, "trips"))


def dropped_ride_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the rides rejected by each cleaning rule alongside the valid rides."""
    return profile_cleaning_outcomes(load(spark, data_dir, "trips"))


def cleaning_option_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact of the cleaning flags, individually and combined."""
    return compare_variants(
        load(spark, data_dir, "trips"), VARIANTS, baseline="default"
    )
