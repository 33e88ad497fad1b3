"""Find identical and similar sets, where each set is stored as (owner, item) rows.

Items are identified by a 128-bit digest, and sets by their size and the XOR of their item digests, so a set
never has to be collected into a single row.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from costloom.operators.joins import salted_join, prepare_for_skew_join
from costloom.operators.ordered import with_rank
from costloom.sources.scratch import materialize

_DIGEST_COLUMNS = ["digest_high", "digest_low"]

# Tolerance so that floating-point rounding never makes a filter stricter than the threshold.
_EPSILON = 1e-9

# Items with more owners than this are considered frequent and are not used as join keys for candidate pairs.
_MAX_OWNERS_PER_ITEM = 128

# Probability that MinHash LSH misses a pair exactly at the threshold. It drops quickly at higher similarities.
_FALSE_NEGATIVE_RATE = 0.005


def group_identical_sets(
    rows: DataFrame, owner_col: str, item_cols: Sequence[str]
) -> DataFrame:
    """Return each ``owner`` with its set's ``size``, number of ``owners`` and representative (smallest) owner, ``lead``."""
    return _with_representatives(_hash_members(rows, owner_col, item_cols))


def find_similar_pairs(
    rows: DataFrame, owner_col: str, item_cols: Sequence[str], threshold: float
) -> DataFrame:
    """Return the pairs of owners whose sets have a Jaccard similarity of at least ``threshold``.

    Each row has ``owner_a`` < ``owner_b``, the exact number of ``shared`` items and the exact ``similarity``.
    Identical sets are deduplicated and compared through their representative. Candidates come from prefix
    filtering (Xiao et al., 2008): similar sets must overlap in their rarest items. Sets whose rarest items are
    still frequent, as under a common fee schedule, fall back to MinHash LSH. A pair can therefore be missed only
    if its sets differ and share only frequent items, with a probability of at most 0.5%.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    members = materialize(_hash_members(rows, owner_col, item_cols))
    owners = materialize(_with_representatives(members))
    representatives = owners.filter("owner = lead")

    rep_members = members.join(representatives, "owner").selectExpr(
        "lead", "size", *_DIGEST_COLUMNS
    )
    item_counts = (
        rep_members.groupBy(*_DIGEST_COLUMNS)
        .agg(expr("count(*) AS holders"))
        .filter("holders > 1")
    )
    shared = materialize(rep_members.join(materialize(item_counts), _DIGEST_COLUMNS))
    similar_pairs = (
        _candidates(rep_members, shared, threshold)
        .join(shared.selectExpr("lead AS small", *_DIGEST_COLUMNS), "small")
        .join(
            shared.selectExpr("lead AS large", *_DIGEST_COLUMNS),
            ["large", *_DIGEST_COLUMNS],
        )
        .groupBy("small", "large", "both_sizes")
        .agg(expr("count(*) AS shared"))
        .selectExpr(
            "small", "large", "shared", "shared / (both_sizes - shared) AS similarity"
        )
        .filter(f"similarity >= {threshold}D")
    )
    identical_pairs = representatives.filter("owners > 1").selectExpr(
        "lead AS small", "lead AS large", "size AS shared", "1D AS similarity"
    )
    return (
        similar_pairs.unionByName(identical_pairs)
        .join(owners.selectExpr("lead AS small", "owner AS one"), "small")
        .hint("rebalance")
        .join(owners.selectExpr("lead AS large", "owner AS other"), "large")
        .filter("small != large OR one < other")
        .selectExpr(
            "least(one, other) AS owner_a",
            "greatest(one, other) AS owner_b",
            "shared",
            "similarity",
        )
    )


def _hash_members(
    rows: DataFrame, owner_col: str, item_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct pairs of ``owner`` and item digest."""
    # Serialize to JSON first: Spark's hash skips nulls and flattens arrays, so different items could collide.
    serialized = rows.selectExpr(
        f"{owner_col} AS owner", f"to_json(struct({', '.join(item_cols)})) AS item"
    )
    digest_exprs = (
        f"xxhash64({seed}, item) AS {column}"
        for seed, column in enumerate(_DIGEST_COLUMNS)
    )
    return serialized.selectExpr("owner", *digest_exprs).distinct()


def _with_representatives(members: DataFrame) -> DataFrame:
    digest_aggs = (expr(f"bit_xor({column}) AS {column}") for column in _DIGEST_COLUMNS)
    sets = materialize(
        members.groupBy("owner").agg(expr("count(*) AS size"), *digest_aggs)
    )
    reps = sets.groupBy("size", *_DIGEST_COLUMNS).agg(
        expr("count(*) AS owners"), expr("min(owner) AS lead")
    )
    return sets.join(
        prepare_for_skew_join(reps), ["size", *_DIGEST_COLUMNS]
    ).selectExpr("owner", "size", "owners", "lead")


def _candidates(members: DataFrame, shared: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate (``small``, ``large``) set pairs for exact comparison."""
    min_sim = threshold - _EPSILON
    # Items are ranked by descending frequency, so a rank is an upper bound on the overlap from that item and
    # all items ranked before it.
    prefixes = materialize(
        with_rank(shared, ["lead"], ["-holders", *_DIGEST_COLUMNS]).filter(
            f"rank >= {min_sim}D * size"
        )
    )

    def get_rare_items(side: str, min_overlap_ratio: float) -> DataFrame:
        rare_items = prefixes.filter(
            f"rank >= {min_overlap_ratio}D * size AND holders <= {_MAX_OWNERS_PER_ITEM}"
        )
        return rare_items.selectExpr(
            *_DIGEST_COLUMNS, f"struct(size, lead) AS {side}", f"rank AS {side}_rest"
        )

    pairs = (
        salted_join(
            get_rare_items("large", min_sim),
            get_rare_items("small", 2 * min_sim / (1 + min_sim)),
            _DIGEST_COLUMNS,
        )
        .filter(
            f"least(small_rest, large_rest) >= {min_sim / (1 + min_sim)}D * (small.size + large.size)"
        )
        .select("small", "large")
    )
    lsh_sets = (
        prefixes.filter(f"holders > {_MAX_OWNERS_PER_ITEM}").select("lead").distinct()
    )
    if threshold < 1 and (num_sets := lsh_sets.count()) > 1:
        pairs = pairs.unionByName(
            _find_lsh_candidates(
                members.join(lsh_sets, "lead", "left_semi"), num_sets, threshold
            )
        )
    return (
        pairs.filter(f"small < large AND small.size >= {min_sim}D * large.size")
        .selectExpr(
            "small.lead AS small",
            "large.lead AS large",
            "small.size + large.size AS both_sizes",
        )
        .distinct()
    )


def _find_lsh_candidates(
    members: DataFrame, num_sets: int, threshold: float
) -> DataFrame:
    """Return the pairs of sets whose MinHash signatures match in at least one band (Indyk and Motwani, 1998).

    The band size grows with ``num_sets`` to reduce the false positive rate.
    """
    band_size = min(math.ceil(math.log(num_sets) / -2 / math.log(threshold)), 32)
    num_bands = math.ceil(
        math.log(_FALSE_NEGATIVE_RATE) / math.log1p(-(threshold**band_size))
    )
    minhash_exprs = ", ".join(
        f"min(xxhash64(drawn, {seed}))" for seed in range(band_size)
    )
    band_keys = materialize(
        members.selectExpr(
            "size",
            "lead",
            _DIGEST_COLUMNS[0],
            f"explode(sequence(1, {num_bands})) AS band",
        )
        .selectExpr("*", f"xxhash64(band, {_DIGEST_COLUMNS[0]}) AS drawn")
        .groupBy("lead", "size", "band")
        .agg(expr(f"xxhash64({minhash_exprs}) AS key"))
        .selectExpr("key", "struct(size, lead) AS set")
    )
    return salted_join(
        band_keys.toDF("key", "small"), band_keys.toDF("key", "large"), ["key"]
    ).drop("key")
