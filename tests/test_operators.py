"""Tests comparing generic operators with brute-force results, with large-group code paths enabled."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kickstand.catalog import named_queries
from kickstand.operators.edit_distance import find_similar_pairs
from kickstand.operators.joins import SiteIndex
from kickstand.operators.ordered import (
    BLOCK,
    assign_range_blocks,
    split_long_groups,
    with_previous_value,
    with_running_totals,
)
from kickstand.operators.quantiles import continuous_quantile
from kickstand.plans.campaigns import choose_campaign_sites
from kickstand.plans.names import merge_misspelt_stations, similar_station_names
from kickstand.plans.versions import build_version_history
from kickstand.schema import ENDS
from kickstand.session import temporary_settings
from kickstand.sources.inputs import load, table_path
from tests.building import make_df, values
from tests.comparing import assert_same_table, run_reference_sql
from tests.planning import plan_of, recorded_writes


@pytest.fixture
def many_blocks(spark):
    """Disable AQE partition coalescing so small inputs span many partitions, as large ones do."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def edits(a: str, b: str, limit: int = 2) -> int:
    """Return the edit distance if it is at most `limit`, otherwise some value above `limit`."""
    prefix_length = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_length:], b[prefix_length:]
    if not a or not b:
        return len(a + b)
    if limit == 0 or abs(len(a) - len(b)) > limit:
        return limit + 1
    return 1 + min(
        edits(x, y, limit - 1) for x, y in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def brute_force_close_pairs(texts) -> list[tuple]:
    scored_pairs = ((a, b, edits(a, b)) for a, b in combinations(sorted(texts), 2))
    return [pair for pair in scored_pairs if pair[2] <= 2]


def test_running_totals_continue_across_blocks(spark, many_blocks):
    df = assign_range_blocks(spark.range(500), [F.desc("id")])
    assert df.select(BLOCK).distinct().count() > 1
    totals = with_running_totals(
        df, [], [F.desc("id")], {"rank": F.lit(1), "sum": F.col("id")}
    )
    assert values(totals, "rank", "sum") == list(
        enumerate(accumulate(range(499, -1, -1)), 1)
    )


def test_previous_value_is_forward_filled_across_all_null_blocks(spark, many_blocks):
    rows = [("hot", n, n if n in (3, 390) else None) for n in range(400)]
    rows += [("cold", 0, 7), ("cold", 1, None)]
    blocks = split_long_groups(
        make_df(spark, "key string, n int, x int", rows), "key", ["n"], 10
    )
    assert max(values(blocks.groupBy("key", BLOCK).count(), "count")) < 100
    actual = values(
        with_previous_value(blocks, ["key"], ["n"], "p", F.col("x")), "key", "n", "p"
    )
    assert [row[2] for row in actual] == [None, 7] + [None] * 4 + [3] * 387 + [390] * 9


def test_version_history_matches_sql_when_rides_are_split_across_tasks(
    spark, odd_dir, many_blocks
):
    history = build_version_history(load(spark, odd_dir, "trip_feed"), max_rows=3)
    assert_same_table(history, run_reference_sql(odd_dir, "ride_version_history"))


@pytest.mark.parametrize("fraction", [Fraction(1, 2), Fraction(1, 10), Fraction(1)])
def test_continuous_quantiles_are_exact(spark, fraction):
    rng = random.Random(1)
    groups = {
        "wide": [rng.uniform(-1, 1) * 10 ** rng.randint(-200, 200) for _ in range(300)],
        "narrow": [43.3 + rng.random() * 1e-12 for _ in range(300)],
        "copies": [1.5] * 200 + [0.0, -0.0, 2.0],
        None: [-7.0],
    }
    df = make_df(
        spark, "key string, x double", [(k, x) for k, xs in groups.items() for x in xs]
    )
    expected = {
        key: sorted(xs)[math.ceil(len(xs) * fraction) - 1] for key, xs in groups.items()
    }
    assert (
        dict(values(continuous_quantile(df, ["key"], "x", fraction), "key", "x"))
        == expected
    )


@pytest.mark.parametrize("crowd", [1000, 4])
def test_find_similar_pairs_matches_brute_force(spark, crowd):
    rng = random.Random(2)
    texts = {
        "".join(letters)
        for n in range(4)
        for letters in product("a\U0001f6b2", repeat=n)
    }
    texts |= {f"Pop-up stand {rng.randrange(3000)}" for _ in range(60)}
    for length in (5, 9, 14, 31, 200):
        text = "".join(rng.choices("abé\U0001f6b2", k=length))
        for _ in range(25):
            variant = text
            for _ in range(rng.randint(0, 3)):
                edit_start = rng.randint(0, len(variant))
                replacement = rng.choice(["", "a", "市"])
                edit_end = edit_start + rng.randint(0, 1)
                variant = variant[:edit_start] + replacement + variant[edit_end:]
            texts.add(variant)
    pairs_df = find_similar_pairs(
        make_df(spark, "text string", [(text,) for text in texts]), "text", crowd
    )
    assert values(pairs_df) == brute_force_close_pairs(texts)


def test_long_common_prefix_and_suffix_do_not_inflate_intermediate_rows(spark):
    rng = random.Random(4)
    stand_names = {
        "".join(rng.choices("abcdef", k=rng.randint(4, 6))) for _ in range(150)
    }
    texts = {
        f"{'see note ' * 30}{stand_name}{' dock moved' * 200}"
        for stand_name in stand_names
    }
    with recorded_writes() as writes:
        pairs_df = find_similar_pairs(
            make_df(spark, "text string", [(text,) for text in texts]), "text", 20
        )
    assert values(pairs_df) == brute_force_close_pairs(texts)
    assert max(df.count() for df in writes) < 2000 * len(texts)


def test_very_long_texts_are_compared_without_truncation(spark):
    text = "".join(random.Random(3).choices("ab é\U0001f6b2", k=200_000))
    texts = [text, text[:-1], f"x{text[1:150_000]}{text[150_001:]}", f"xy{text}z"]
    pairs_df = find_similar_pairs(
        make_df(spark, "text string", [(text,) for text in texts]), "text"
    )
    lengths = pairs_df.select(F.length("text_a") + F.length("text_b"), "distance")
    assert values(lengths) == [(399_999, 1), (399_999, 2)]


@pytest.mark.parametrize(
    "name",
    ["audit_trips", "duplicate_rows", "conflicting_ride_ids", "backfill_station_names"],
)
def test_results_match_sql_with_broadcast_disabled(spark, odd_dir, name):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with recorded_writes() as writes:
            result = named_queries()[name](spark, odd_dir)
        assert not any("Broadcast" in plan_of(df) for df in (*writes, result))
        assert_same_table(result, run_reference_sql(odd_dir, name))


def test_similar_station_names(spark, odd_dir):
    name_counts = dict(
        zip(*run_reference_sql(odd_dir, "cleaned_name_uses").to_pydict().values())
    )
    expected = [
        (a, b, d, name_counts[a], name_counts[b])
        for a, b, d in brute_force_close_pairs(name_counts)
    ]
    assert values(similar_station_names(spark, odd_dir)) == expected


def test_merge_misspelt_stations(spark, odd_dir):
    spellings = defaultdict(Counter)
    ids = defaultdict(Counter)
    for ride, end in product(
        run_reference_sql(odd_dir, "clean_trips").to_pylist(), ENDS
    ):
        name = ride[f"{end.name}_3"]
        normalized = " ".join(name.lower().split())
        spellings[normalized][name] += 1
        ids[normalized].update([] if ride[end.id] is None else [ride[end.id]])

    def get_mode(counts: Counter):
        return min(counts, key=lambda value: (-counts[value], value), default=None)

    candidates = defaultdict(list)
    for a, b, distance in brute_force_close_pairs(spellings):
        for rare, common in ((a, b), (b, a)):
            count = spellings[common].total()
            if (
                count >= 5 * spellings[rare].total()
                and get_mode(ids[rare]) in ids[common]
            ):
                candidates[rare].append((distance, -count, common))
    expected = []
    for normalized, name_counts in spellings.items():
        merge_targets = sorted(
            match
            for match in candidates.get(normalized, [])
            if match[2] not in candidates
        )
        canonical_name = get_mode(
            spellings[merge_targets[0][2] if merge_targets else normalized]
        )
        expected += [
            (name, count, canonical_name) for name, count in name_counts.items()
        ]
    assert len(candidates) > 3
    assert values(merge_misspelt_stations(spark, odd_dir)) == sorted(expected)


def test_nearest_site_is_found_across_pole_and_antimeridian(spark):
    sites = [
        ("pole", 89.9995, 0.0),
        ("east", 5.0, 179.9999),
        ("b", 1.0, 1.0),
        ("a", 1.0, 1.0),
    ]
    points = [(1.0, 1.001), (1.00135, 1.0), (5.0, -179.9999), (89.9995, 180.0)]
    index = SiteIndex(
        make_df(spark, "site string, lat double, lng double", sites), "site", 150
    )
    result = index.with_nearest(make_df(spark, "lat double, lng double", points))
    assert [site for _, site in values(result, "lat", "site")] == [
        "a",
        None,
        "east",
        "pole",
    ]


def test_campaign_sites_match_brute_force_greedy_max_coverage(spark, odd_dir):
    rides = run_reference_sql(odd_dir, "clean_trips_as_intended").to_pandas()
    rides = rides[rides["member_casual"] == "casual"]
    stations = pd.read_parquet(table_path(odd_dir, "stations")).sort_values(
        "station_id"
    )

    def to_unit_vectors(lat, lng):
        is_valid = (
            lat.between(-90, 90) & lng.between(-180, 180) & ((lat != 0) | (lng != 0))
        )
        lat = np.radians(lat.where(is_valid))
        lng = np.radians(lng.where(is_valid))
        return np.stack(
            [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], 1
        )

    site_vectors = to_unit_vectors(stations["lat"], stations["lng"])[:, None]
    endpoint_vectors = (to_unit_vectors(rides[end.lat], rides[end.lng]) for end in ENDS)
    chord_lengths = np.fmin(
        *(np.linalg.norm(site_vectors - end, axis=2) for end in endpoint_vectors)
    )
    within_radius = chord_lengths <= 2 * np.sin(300 / 6_371_000 / 2)
    expected, covered = [], np.zeros(len(rides), bool)
    for rank in range(1, 11):
        marginal_gain = (within_radius & ~covered).sum(axis=1)
        best_index = marginal_gain.argmax()
        covered |= within_radius[best_index]
        site = stations.iloc[best_index][["station_id", "station_name"]]
        expected.append(
            (
                rank,
                *site,
                within_radius[best_index].sum(),
                marginal_gain[best_index],
                covered.mean(),
            )
        )
    assert values(choose_campaign_sites(spark, odd_dir)) == expected
