"""Greedy set cover, computed in parallel across regions."""

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from costloom.operators.ordered import top_n_per_group
from costloom.sources.scratch import materialize, release


def greedy_cover(offers: DataFrame, max_candidates: int = 900) -> DataFrame:
    """For each ``region``, repeatedly select the ``owner`` with the most uncovered ``items`` until all are covered.

    Ties go to the owner that sorts first. The result has ``region``, ``pick``, ``owner``, ``added`` and ``covered``.
    The number of owners is unbounded, but the number of distinct items must be modest.

    The result matches the sequential greedy algorithm exactly, in far fewer passes. Each pass sends a region's top
    ``max_candidates`` offers to one task, which selects from them until an offer outside the batch could be
    better. This is safe because an offer's marginal gain never increases.
    """
    remaining = materialize(_deduplicate_offers(offers))
    batches = []
    while True:
        candidates = top_n_per_group(
            remaining, ["region"], ["size(items) DESC", "owner"], max_candidates
        )
        selected = materialize(_select_greedy_batch(candidates, max_candidates))
        batches.append(selected)
        unfinished = selected.where("NOT finished")
        if unfinished.isEmpty():
            break
        covered = unfinished.groupBy("region").agg(
            expr("flatten(collect_list(items)) AS taken")
        )
        uncovered = remaining.join(covered, "region").selectExpr(
            "region", "owner", "array_except(items, taken) AS items"
        )
        previous = remaining
        remaining = materialize(_deduplicate_offers(uncovered))
        release(previous)
    release(remaining)
    over_region = "OVER (PARTITION BY region ORDER BY size(items) DESC, owner)"
    return reduce(DataFrame.unionByName, batches).selectExpr(
        "region",
        f"row_number() {over_region} AS pick",
        "owner",
        "bigint(size(items)) AS added",
        f"sum(size(items)) {over_region} AS covered",
    )


def _deduplicate_offers(offers: DataFrame) -> DataFrame:
    """Keep the minimum owner per region and non-empty item set, since no other duplicate can be selected."""
    by_item_set = offers.where("size(items) > 0").groupBy(
        "region", expr("sort_array(items) AS items")
    )
    return by_item_set.agg(expr("min(owner) AS owner"))


def _select_greedy_batch(candidates: DataFrame, max_candidates: int) -> DataFrame:
    def select_for_region(pdf: pd.DataFrame) -> pd.DataFrame:
        uncovered = {
            owner: set(items) for owner, items in zip(pdf["owner"], pdf["items"])
        }

        def sort_key(owner: str) -> tuple[int, str]:
            return -len(uncovered[owner]), owner

        has_all_offers = len(uncovered) < max_candidates
        cutoff = max(map(sort_key, uncovered))
        selected = []
        while uncovered:
            owner = min(uncovered, key=sort_key)
            if not has_all_offers and sort_key(owner) > cutoff:
                break
            covered = uncovered[owner]
            selected.append(
                (pdf["region"].iloc[0], owner, list(covered), has_all_offers)
            )
            uncovered = {
                other: items - covered
                for other, items in uncovered.items()
                if not items <= covered
            }
        return pd.DataFrame(selected, columns=["region", "owner", "items", "finished"])

    schema = "region string, owner string, items array<string>, finished boolean"
    return candidates.groupBy("region").applyInPandas(select_for_region, schema)
