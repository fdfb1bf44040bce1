"""Station name rule maintenance: rule hit counts, coverage gaps and candidate rules.

All transformations operate on distinct names, so their cost is independent of ride volume.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.aggregates import most_frequent, total, sum_if
from kickstand.functions.names import (
    extract_affix,
    matches_rule,
    remove_affix,
    strip_until_stable,
)
from kickstand.operators.edit_distance import find_similar_pairs
from kickstand.operators.reshape import (
    constant_rows,
    count_station_names,
    ride_ends,
    stack,
)
from kickstand.rules import NAME_RULES, STANDARD, CleaningOptions, NameRule
from kickstand.schema import NAME_COLUMNS, ROUTE
from kickstand.sources.cleaned import load_cleaned
from kickstand.sources.inputs import load
from kickstand.sources.scratch import materialize


def count_rule_hits(
    names: DataFrame, rules: Sequence[NameRule] = NAME_RULES
) -> DataFrame:
    """Count the name occurrences that each rule matches, and those where it is the first match."""
    numbered_rules = list(enumerate(rules, start=1))
    name = F.col("station_name")
    matched_rules = F.array_compact(
        F.array(*(F.when(matches_rule(name, r), i) for i, r in numbered_rules))
    )
    hits = names.select(
        "uses", F.posexplode(matched_rules).alias("precedence", "rule_no")
    )
    all_rules = constant_rows(
        names.sparkSession,
        ["rule_no", "affix"],
        [(i, rule.affix) for i, rule in numbered_rules],
    )
    is_first_match = F.col("precedence") == 0
    return (
        hits.unionByName(all_rules, allowMissingColumns=True)
        .groupBy("rule_no")
        .agg(
            F.max("affix").alias("affix"),
            total("uses").alias("matched_uses"),
            sum_if(is_first_match, "uses").alias("fired_uses"),
            F.count_if(is_first_match).alias("fired_names"),
        )
    )


def propose_affixes(
    names: DataFrame,
    max_length: int = 30,
    min_names: int = 2,
    options: CleaningOptions = STANDARD,
) -> DataFrame:
    """Find prefixes and suffixes whose removal maps at least `min_names` names to existing names.

    Candidate stems are semi-joined to the existing names, which avoids pairwise comparison.
    """
    names = materialize(names.filter(F.col("station_name") != ""))
    name = F.col("station_name")
    lengths = F.sequence(F.lit(1), F.least(F.length(name), F.lit(max_length)))
    rules = [*options.name_rules, NameRule("prefix", options.rack_prefix)]
    is_built_in = F.concat("anchor", "affix").isin(
        [rule.anchor + rule.affix for rule in rules]
    )
    return (
        names.withColumn("length", F.explode(lengths))
        .select("uses", _affix_candidates(name, F.col("length")))
        .join(names.select(name.alias("stem")), "stem", "semi")
        .groupBy("anchor", "affix")
        .agg(F.count("*").alias("name_count"), F.sum("uses").alias("uses"))
        .filter(F.col("name_count") >= min_names)
        .withColumn("built_in", is_built_in)
    )


def apply_rule_table(names: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply a rule table to `names` in pass order, adding `final_name` and `rules_fired`.

    Only each pass's affix lengths are collected to the driver, so the rule table can be any size.
    Affixes of those lengths are extracted from each name and joined to the pass's rules, and the
    match with the lowest `rule_id` is applied.
    """
    rules = rules.filter(F.col("affix") != "")
    passes = rules.groupBy("pass_no").agg(F.collect_set(F.length("affix"))).collect()
    result = names.withColumns(
        {"final_name": F.col("station_name"), "rules_fired": F.lit(0)}
    )
    for pass_no, lengths in sorted(passes):
        stripped_name = F.min_by("stem", "rule_id")
        result = (
            result.withColumn("length", F.explode(F.lit(lengths)))
            .select(
                *result.columns, _affix_candidates(F.col("final_name"), F.col("length"))
            )
            .join(
                rules.filter(F.col("pass_no") == pass_no), ["anchor", "affix"], "left"
            )
            .groupBy(*result.columns)
            .agg(stripped_name.alias("shortened"))
            .select(
                *names.columns,
                F.coalesce("shortened", "final_name").alias("final_name"),
                (F.col("rules_fired") + F.isnotnull("shortened").cast("int")).alias(
                    "rules_fired"
                ),
            )
        )
    return result


def find_typos(names: DataFrame) -> DataFrame:
    """Return pairs of `names` with an edit distance of 1 or 2, and each name's occurrence count."""
    names = materialize(names)
    pairs = find_similar_pairs(names, "station_name").toDF(
        "name_a", "name_b", "distance"
    )
    for side in "ab":
        pairs = pairs.join(names.toDF(f"name_{side}", f"uses_{side}"), f"name_{side}")
    return pairs.select("name_a", "name_b", "distance", "uses_a", "uses_b")


def choose_canonical_names(ends: DataFrame, min_frequency_ratio: int = 5) -> DataFrame:
    """Return each `station_name` in `ends` with its `uses` and canonical name (`usual_name`).

    Names that differ only in case or whitespace map to their most frequent spelling. A name is
    also corrected to the closest name within two edits that is at least `min_frequency_ratio`
    times as frequent and has no candidate correction itself. Different stations can have similar
    names, so both names must share a `station_id`.
    """
    normalized_name = F.lower(F.trim(F.regexp_replace("station_name", r"(?U)\s+", " ")))
    name_id_counts = ends.groupBy("station_name", "station_id").count()
    name_id_counts = materialize(name_id_counts.withColumn("form", normalized_name))
    name_counts = name_id_counts.groupBy("form", "station_name").agg(
        F.sum("count").alias("uses")
    )
    normalized_counts = name_counts.groupBy("form").agg(
        F.sum("uses").alias("uses"),
        most_frequent("station_name", "uses").alias("usual_name"),
    )

    def build_candidate(source: str, target: str) -> dict[str, Column]:
        return {
            "form": F.col(f"name_{source}"),
            "usual": F.col(f"name_{target}"),
            "ratio": F.col(f"uses_{target}") / F.col(f"uses_{source}"),
        }

    id_counts = name_id_counts.groupBy("form", "station_id").agg(
        F.sum("count").alias("uses")
    )
    most_frequent_ids = id_counts.groupBy("form").agg(
        most_frequent("station_id", "uses").alias("station_id")
    )
    candidates = materialize(
        find_typos(
            normalized_counts.select(F.col("form").alias("station_name"), "uses")
        )
        .select("distance", stack(build_candidate("a", "b"), build_candidate("b", "a")))
        .filter(F.col("ratio") >= min_frequency_ratio)
        .join(most_frequent_ids, "form")
        .join(
            name_id_counts.withColumnRenamed("form", "usual"),
            ["usual", "station_id"],
            "semi",
        )
    )
    corrections = (
        candidates.join(
            candidates.select(F.col("form").alias("usual")), "usual", "anti"
        )
        .groupBy("form")
        .agg(
            F.min(F.struct("distance", -F.col("ratio"), "usual"))["usual"].alias(
                "usual"
            )
        )
    )
    return (
        name_counts.join(corrections, "form", "left")
        .withColumn("form", F.coalesce("usual", "form"))
        .join(normalized_counts.drop("uses"), "form")
        .select("station_name", "uses", "usual_name")
    )


def clean_names_until_stable(
    names: DataFrame, options: CleaningOptions = STANDARD
) -> DataFrame:
    """Clean each name to a fixed point, adding `stable_name` and the iteration count `rounds`."""
    result = strip_until_stable(
        F.col("station_name"), replace(options, longest_match=True)
    )
    return names.select("*", F.inline(F.array(result)))


def _affix_candidates(name: Column, length: Column) -> Column:
    """Generate (`anchor`, `affix`, `stem`) rows for the prefix and suffix of the given `length`."""
    return stack(
        *(
            {
                "anchor": F.lit(anchor),
                "affix": extract_affix(name, anchor, length),
                "stem": remove_affix(name, anchor, length),
            }
            for anchor in ("prefix", "suffix")
        )
    )


def _load_raw_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_station_names(load(spark, data_dir, "trips"), NAME_COLUMNS)


def name_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each built-in name rule matches and fires, to identify shadowed rules."""
    return count_rule_hits(_load_raw_name_counts(spark, data_dir))


def discover_name_affixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new name rules from names that add a prefix or suffix to another known name."""
    return propose_affixes(_load_raw_name_counts(spark, data_dir))


def strip_names_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatedly strip prefixes and suffixes from each raw name until none remain."""
    return clean_names_until_stable(_load_raw_name_counts(spark, data_dir))


def apply_custom_name_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a user-defined rule table to the cleaned names."""
    names = count_station_names(load_cleaned(spark, data_dir), ROUTE)
    return apply_rule_table(names, load(spark, data_dir, "name_rules"))


def similar_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate cleaned names, where a typo may be splitting a station's count."""
    return find_typos(count_station_names(load_cleaned(spark, data_dir), ROUTE))


def merge_misspelt_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each cleaned name to its canonical spelling so that a station's counts can be merged."""
    return choose_canonical_names(
        ride_ends(load_cleaned(spark, data_dir), "station_name", "station_id")
    )
