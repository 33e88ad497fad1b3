"""Test the distributed algorithms against brute force on random data with a skewed group."""

import random
from collections import Counter
from itertools import combinations, pairwise
from statistics import fmean, pstdev

import numpy as np
import pytest

from costloom.operators import ordered, quantiles, sets, trimming
from costloom.operators.graph import connected_components
from costloom.operators.joins import salted_join
from costloom.operators.set_cover import greedy_cover
from tests.building import make_df
from tests.comparing import rows

QUANTILES = {"lowest": 0.0, "p05": 0.05, "median": 0.5, "highest": 1.0}


@pytest.fixture(params=["spark", "crowded"])
def any_session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(3)
    sizes = {"crowded": 600, None: 90, "even": 10, "pair": 2, "single": 1}
    samples = {
        key: [round(rng.lognormvariate(3, 1.2), 1) + 0.1 for _ in range(size)]
        for key, size in sizes.items()
    }
    return {**samples, "copies": [0.1] * 200}


def create_grouped_df(session, groups):
    return make_df(
        session,
        [(key, value) for key, values in groups.items() for value in values],
        "key string, x double",
    )


def test_only_large_groups_are_selected_for_slicing(crowded, groups):
    small_df, large_df = ordered.split_large_groups(
        create_grouped_df(crowded, groups), ["key"]
    )
    assert rows(large_df.select("key").distinct()) == [
        ("copies",),
        ("crowded",),
        (None,),
    ]
    assert small_df.count() == 13


def test_detects_large_group_regardless_of_file_size(spark, tmp_path):
    spark.range(2_000_000).selectExpr("if(id < 9, 'rare', 'hot') AS key").write.parquet(
        str(tmp_path / "rows")
    )
    small_df, large_df = ordered.split_large_groups(
        spark.read.parquet(str(tmp_path / "rows")), ["key"]
    )
    assert (small_df.count(), large_df.count()) == (9, 1_999_991)


def test_supports_any_number_of_large_groups(crowded):
    small_df, large_df = ordered.split_large_groups(
        crowded.range(25_000 * 41 + 7).selectExpr("id DIV 41 AS key"), ["key"]
    )
    assert (small_df.count(), large_df.count()) == (7, 25_000 * 41)


def test_quantiles_are_exact(any_session, groups):
    summary_df = quantiles.summarize(
        create_grouped_df(any_session, groups), ["key"], "x", QUANTILES
    )
    assert {key: tuple(stats) for key, *stats in summary_df.collect()} == {
        key: pytest.approx(
            (
                len(x),
                min(x),
                max(x),
                fmean(x),
                *np.quantile(x, list(QUANTILES.values())),
            ),
            rel=1e-12,
        )
        for key, x in groups.items()
    }


def test_quantiles_are_exact_for_negative_and_closely_spaced_values(crowded):
    values_by_key = {
        "tight": [50 + n / 1e9 for n in range(300)],
        "signed": [(n - 200) ** 3 / 7 for n in range(300)],
    }
    summary_df = quantiles.summarize(
        create_grouped_df(crowded, values_by_key), ["key"], "x", QUANTILES
    )
    for row in summary_df.collect():
        expected = np.quantile(values_by_key[row.key], list(QUANTILES.values()))
        assert [row[name] for name in QUANTILES] == pytest.approx(expected, rel=1e-13)


def test_approximate_quantiles_are_within_relative_error(spark, groups):
    summary_df = quantiles.summarize_approx(
        create_grouped_df(spark, groups), ["key"], "x", QUANTILES, relative_error=0.02
    )
    for key, *stats in summary_df.collect():
        x = groups[key]
        assert stats[:4] == pytest.approx([len(x), min(x), max(x), fmean(x)])
        assert stats[4:] == pytest.approx(
            np.quantile(x, list(QUANTILES.values())), rel=0.02
        )


def test_rank_and_lag_are_correct_across_slice_boundaries(any_session):
    sizes = {"a": 150, "b": 5}
    records = [
        (key, step, None if step % 3 else f"v{step}")
        for key, size in sizes.items()
        for step in range(size)
    ]
    df = make_df(
        any_session,
        random.Random(4).sample(records, len(records)),
        "key string, step int, x string",
    )
    assert rows(
        ordered.with_rank(df, ["key"], ["-step"]), "key", "step", "total - rank"
    ) == [(key, step, step) for key, step, _ in records]
    assert rows(
        ordered.with_previous(df, ["key"], ["step"], "x"), "key", "step", "previous"
    ) == [
        (key, step, f"v{step - 1}" if step % 3 == 1 else None)
        for key, step, _ in records
    ]


def test_salted_join_matches_plain_join_and_distributes_hot_keys_on_either_side(
    crowded,
):
    sizes = {
        "both": (40, 30),
        "left": (300, 1),
        "right": (1, 300),
        "plain": (2, 2),
        "alone": (50, 0),
        None: (9, 9),
    }
    left_df = make_df(
        crowded,
        [(key, n // 2) for key in sizes for n in range(sizes[key][0])],
        "key string, a int",
    )
    right_df = make_df(
        crowded,
        [(key, n // 2) for key in sizes for n in range(sizes[key][1])],
        "key string, b int",
    )
    joined_df = salted_join(left_df, right_df, ["key"])
    assert rows(joined_df) == rows(left_df.join(right_df, "key"))
    partitions_per_key = Counter(
        key for key, _ in set(rows(joined_df, "key", "spark_partition_id()"))
    )
    assert partitions_per_key == {"both": 3, "left": 3, "right": 3, "plain": 1}


def test_outlier_trimming_iterates_until_convergence(any_session, groups):
    def trim(values, passes=0):
        mean = fmean(values)
        max_deviation = 3 * pstdev(values) + 0.001
        inliers = [value for value in values if abs(value - mean) <= max_deviation]
        return (passes, values) if inliers == values else trim(inliers, passes + 1)

    trimmed = trimming.trim_outliers(
        create_grouped_df(any_session, groups), ["key"], "x", 3.0, 0.001
    ).collect()
    assert len(trimmed) == len(groups)
    assert max(row.rounds for row in trimmed) > 3
    for key, *stats in trimmed:
        passes, retained = trim(groups[key])
        num_removed = len(groups[key]) - len(retained)
        assert stats == pytest.approx(
            [
                passes,
                len(retained),
                num_removed,
                min(retained),
                max(retained),
                fmean(retained),
            ]
        )


def test_connected_components_of_chain_star_and_random_graphs(any_session):
    rng = random.Random(5)
    chain_edges = list(pairwise(rng.sample(range(-200, 400), 600)))
    star_edges = [(1500, leaf) for leaf in range(1000, 1300)]
    random_edges = [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)
    ]
    edges = [
        *chain_edges,
        *star_edges,
        *random_edges,
        *random_edges[:9],
        (2**62, 2**62 + 1),
        (7777, 7777),
    ]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        rows(connected_components(make_df(any_session, edges, "a bigint, b bigint")))
        == expected
    )


@pytest.mark.parametrize("shortlist", [1, 4, 900])
def test_greedy_cover_matches_sequential_algorithm(spark, shortlist):
    rng = random.Random(6)
    candidates = [
        (
            region,
            f"{rng.choice('Zaé')}{i}",
            rng.sample("abcdefghijklmnopqr", rng.randint(0, 6)),
        )
        for region, num_owners in (("north", 40), ("south", 3))
        for i in range(num_owners)
    ]
    expected = []
    for region in ("north", "south"):
        uncovered = {
            owner: set(items)
            for owner_region, owner, items in candidates
            if owner_region == region
        }
        num_selected, num_covered = 0, 0
        while any(uncovered.values()):
            best_owner = max(sorted(uncovered), key=lambda owner: len(uncovered[owner]))
            num_selected = num_selected + 1
            num_covered = num_covered + len(uncovered[best_owner])
            expected.append(
                (
                    region,
                    num_selected,
                    best_owner,
                    len(uncovered[best_owner]),
                    num_covered,
                )
            )
            uncovered = {
                owner: items - uncovered[best_owner]
                for owner, items in uncovered.items()
            }
    candidates_df = make_df(
        spark, candidates, "region string, owner string, items array<string>"
    )
    assert rows(greedy_cover(candidates_df, shortlist)) == expected


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_finds_all_similar_pairs(any_session, threshold):
    rng = random.Random(7)
    item_sets = {
        f"o{i:03d}": {None, *rng.sample(range(25), rng.randint(0, 9))}
        for i in range(90)
    }
    item_sets |= {f"copy{i}": item_sets["o001"] for i in range(5)}
    item_sets |= {
        "long": set(range(100)),
        "half": set(range(50)),
        "almost half": set(range(51, 100)),
    }
    members_df = make_df(
        any_session,
        [(owner, item) for owner in item_sets for item in item_sets[owner]],
        "holder string, x int",
    )

    overlaps = (
        (a, b, len(item_sets[a] & item_sets[b]), len(item_sets[a] | item_sets[b]))
        for a, b in combinations(sorted(item_sets), 2)
    )
    expected = [
        (a, b, overlap, overlap / union)
        for a, b, overlap, union in overlaps
        if overlap / union >= threshold
    ]
    assert (
        rows(sets.find_similar_pairs(members_df, "holder", ["x"], threshold))
        == expected
    )


def test_prunes_candidate_pairs_for_sets_sampled_from_same_items(spark, monkeypatch):
    rng = random.Random(8)
    item_sets = {f"o{i:04d}": set(rng.sample(range(200), 60)) for i in range(900)}
    for i in range(100):
        original = item_sets[f"o{i:04d}"]
        complement = sorted(set(range(200)) - original)
        item_sets[f"p{i:04d}"] = {
            *rng.sample(sorted(original), 40),
            *rng.sample(complement, 20),
        }
    members_df = make_df(
        spark,
        [(owner, item) for owner in item_sets for item in item_sets[owner]],
        "holder string, x int",
    )

    candidate_dfs = []
    original_candidates = sets._candidates
    monkeypatch.setattr(
        sets,
        "_candidates",
        lambda *args: candidate_dfs.append(original_candidates(*args))
        or candidate_dfs[0],
    )
    actual = set(
        rows(
            sets.find_similar_pairs(members_df, "holder", ["x"], 0.5),
            "owner_a",
            "owner_b",
        )
    )
    expected = {
        (a, b)
        for a, b in combinations(sorted(item_sets), 2)
        if len(item_sets[a] & item_sets[b]) >= 40
    }
    assert actual <= expected and len(actual) >= 0.97 * len(expected) >= 97
    assert candidate_dfs[0].count() < 0.05 * len(item_sets) ** 2 / 2


def test_set_equality_respects_null_positions_and_array_boundaries_but_ignores_duplicates(
    spark,
):
    items = [
        (["a"], None),
        (None, ["a"]),
        (["a"], []),
        ([], ["a"]),
        (["a", None], []),
        (["a"], [None]),
    ]
    records = [(i, *item) for i, item in enumerate(items)] + [(9, *items[0])] * 2
    grouped_df = sets.group_identical_sets(
        make_df(spark, records, "id int, x array<string>, y array<string>"),
        "id",
        ["x", "y"],
    )
    assert rows(grouped_df, "owner", "lead") == [
        *((i, i) for i in range(len(items))),
        (9, 0),
    ]
