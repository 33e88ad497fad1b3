"""Exact Jaccard self-join on word shingles, using signature trees to find groups of similar documents.

A single tree over the whole corpus would have saturated bitmaps near its root and prune nothing there. Instead, a
forest of size-bounded trees is built, and prefix filtering on rare shingles (see ``shingles``) selects the trees
to compare:

1. Identical sets are deduplicated. Sets with too few shared prefix tokens cannot match and are filtered out.
2. Each remaining set is assigned to the tree of its *anchor*, its most frequent prefix token. Every tree is
   self-joined (see ``signature_tree``), which connects most of any near-duplicate group in linear time.
3. If sets that share a prefix token have been neither compared nor connected, their trees are compared with each
   other, provided the roots' size ranges and overlap upper bound allow a match.

A *comparison* (the ``meeting`` column) is a traversal of one tree or a pair of trees within a task, and a *visit*
is a row that assigns one set to one comparison. No link that could merge two groups is missed, and the pairs
within a group are never enumerated.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from costloom.llm.batches import iter_chunks, rebatch_by_group
from costloom.llm.frames import broadcast_if_small, salt_groups
from costloom.llm.shingles import (
    FIRST_FREQUENT_TOKEN,
    describe_sets,
    set_digest,
    shingle_sets,
)
from costloom.llm.signature_tree import merge_similar_labels, count_neighbours
from costloom.operators.graph import connected_components
from costloom.operators.joins import prepare_for_skew_join
from costloom.operators.ordered import top_n_per_group
from costloom.sources.scratch import materialize, release

# In the cross-tree step, groups of at least this size get dedicated trees, which need no comparison with each other.
_LARGE_GROUP_SIZE = 32

# Trees that are only self-joined gain nothing from being large, and small ones balance better across tasks.
_ANCHOR_TREE_SETS = 64

# A large set is weighted as one set per this many shingles, capped at an eighth of its tree's capacity.
_SHINGLES_PER_SET = 256

# A token's postings are joined with its trees in chunks of about this size to avoid skew on hot tokens.
_POSTINGS_PER_CHUNK = 256


def find_similar_groups(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    tree_sets: int = 1024,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's doc_id, ``n_shingles`` and ``component_id``, the smallest doc_id in its connected component.

    Each text is split on ASCII whitespace, with A-Z lowercased, into a set of shingles of ``words`` words; a shorter
    text is a single shingle. Two documents are linked if the Jaccard similarity of their sets is at least
    ``threshold``, computed exactly on 64-bit hashes. ``tree_sets`` is the approximate maximum number of sets per tree
    (fewer for large sets) and does not affect the result. ``count_links`` adds ``n_links``, the number of other
    documents linked to each row, which requires comparing all pairs of distinct near-duplicates.

    Null, empty or blank texts have no shingles and no links. Rows that share a doc_id are each compared and
    returned, and belong to the same component. Rows with a null doc_id have no links and a null component.
    Texts are never truncated. Empty input returns an empty result. Other columns are ignored.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError("words must be positive, and threshold above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    sets = materialize(describe_sets(texts, words, min_similarity))
    valid_sets = sets.filter("size > 0 AND doc_id IS NOT NULL")
    distinct_sets, duplicate_links = _deduplicate_sets(valid_sets)
    postings = _build_shared_postings(distinct_sets)
    candidates = materialize(
        _split_trees(
            _find_candidates(postings, valid_sets),
            "anchor",
            min(tree_sets, _ANCHOR_TREE_SETS),
        )
    )
    fetched = materialize(
        texts.join(broadcast_if_small(candidates), "doc_id").select(
            "doc_id", "text", "is_repeated"
        )
    )
    candidate_texts = (
        fetched.filter("NOT is_repeated")
        .union(fetched.filter("is_repeated").distinct())
        .drop("is_repeated")
    )

    anchor_visits = _plan_anchor_comparisons(candidates, postings)
    anchor_links = materialize(
        _links(anchor_visits, candidate_texts, words, min_similarity)
    )
    # Links are counted only in the cross-tree step, which compares each pair once, so no pair may be skipped as resolved.
    singletons = candidates.selectExpr(
        "doc_id", "load", "anchor", "doc_id AS label", "doc_id AS met_in"
    )
    probes = _get_unresolved_postings(
        singletons if count_links else _label_candidates(candidates, anchor_links),
        postings,
        tree_sets,
    )
    cross_visits = _plan_cross_tree_comparisons(probes, min_similarity)
    links = anchor_links.union(
        _links(cross_visits, candidate_texts, words, min_similarity)
    ).drop("seniority")
    components = connected_components(links.union(duplicate_links)).toDF(
        "doc_id", "root"
    )

    annotated = sets.join(components, "doc_id", "left")
    columns = ["doc_id", "size AS n_shingles", "coalesce(root, doc_id) AS component_id"]
    if count_links:
        counts = _count_links(
            cross_visits, candidate_texts, valid_sets, words, min_similarity
        )
        annotated = annotated.join(prepare_for_skew_join(counts), "digest", "left")
        columns.append("if(doc_id IS NULL, 0, coalesce(n_links, 0)) AS n_links")
    groups = materialize(annotated.selectExpr(*columns))
    release(
        sets,
        postings,
        candidates,
        fetched,
        anchor_visits,
        anchor_links,
        probes,
        cross_visits,
    )
    return groups


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest doc_id in each group from :func:`find_similar_groups`, with all its columns.

    If several rows have that doc_id, the one with the longest text is kept, with ties going to the row that sorts
    last when cast to a string. All rows with a null doc_id are kept. Empty input returns an empty result.
    """
    groups = find_similar_groups(docs, words, threshold)
    row_counts = (
        groups.filter("doc_id IS NOT NULL").groupBy("doc_id", "component_id").count()
    )
    duplicate_ids = materialize(
        row_counts.filter("doc_id != component_id OR count > 1")
    )
    release(groups)
    deduplicated = docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
    repeated_ids = duplicate_ids.filter("doc_id = component_id")
    if not repeated_ids.isEmpty():
        rows = docs.join(repeated_ids, "doc_id", "left_semi").select(
            "doc_id", "text", struct("*").alias("row")
        )
        longest = rows.groupBy("doc_id").agg(
            expr("max_by(row, struct(length(text), string(row))) AS row")
        )
        deduplicated = deduplicated.unionByName(longest.select("row.*"))
    return deduplicated.to(docs.schema.toNullable())


def _deduplicate_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows with the smallest doc_id among identical sets, and a link to that doc_id from each duplicate."""
    id_ranges = sets.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    marked = sets.join(
        broadcast_if_small(materialize(id_ranges.filter("first < last").drop("last"))),
        "digest",
        "left",
    )
    return marked.filter("first IS NULL OR doc_id = first"), marked.filter(
        "doc_id > first"
    ).select("doc_id", "first")


def _build_shared_postings(sets: DataFrame) -> DataFrame:
    """Materialize the postings of shared prefix tokens, with their frequency (``holders``) and position (``place``).

    Most tokens occur in only one set and are filtered out in a single shuffle. Potentially hot tokens are salted
    by doc_id in that shuffle and counted afterwards, using an aggregation with a map-side combine.
    """
    postings = sets.select(
        "doc_id", "size", "needed", posexplode("prefix").alias("place", "token")
    )
    is_frequent = col("token") >= FIRST_FREQUENT_TOKEN
    window_count = count("*").over(
        Window.partitionBy("token", when(is_frequent, col("doc_id")))
    )
    prefiltered = materialize(
        postings.withColumn("holders", window_count).filter(
            is_frequent | (col("holders") > 1)
        )
    )
    frequent = prefiltered.filter(is_frequent).drop("holders")
    token_counts = (
        frequent.groupBy("token").agg(count("*").alias("holders")).filter("holders > 1")
    )
    shared = materialize(
        prefiltered.filter(~is_frequent).unionByName(
            frequent.join(prepare_for_skew_join(token_counts), "token")
        )
    )
    release(prefiltered)
    return shared


def _find_candidates(postings: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the sets that may have a match, with their ``anchor``, its ``place``, and their tree weight (``load``)."""
    return (
        postings.unionByName(sets.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            expr("count(token) >= min(needed) AS is_suspect"),
            expr("count_if(token IS NULL) > 1 AS is_repeated"),
            expr("max(struct(holders, token, place)) AS most_shared"),
            expr(f"ceil(max(size) / {_SHINGLES_PER_SET}) AS load"),
        )
        .filter("is_suspect")
        .selectExpr(
            "doc_id",
            "is_repeated",
            "load",
            "most_shared.token AS anchor",
            "most_shared.place",
        )
    )


def _split_trees(sets: DataFrame, group_col: str, tree_sets: int) -> DataFrame:
    return salt_groups(
        sets, group_col, "doc_id", least("load", lit(max(tree_sets // 8, 1))), tree_sets
    )


def _plan_anchor_comparisons(candidates: DataFrame, postings: DataFrame) -> DataFrame:
    """Materialize the visits that self-join each tree of each anchor group.

    A group that spans several trees replicates *representatives* to all of them: the set with the fewest rarer
    tokens, which is most likely the original, and three sets sampled by hash. Near-duplicates that lack the anchor
    form smaller groups, so representatives are also sent to the groups whose anchors they contain.
    Representatives of larger groups have higher priority (``seniority``).
    """
    sort_keys = (col("place"), *(xxhash64(lit(seed), "doc_id") for seed in range(3)))
    selected_ids = (
        F.min(struct(sort_key, "doc_id"))["doc_id"] for sort_key in sort_keys
    )
    representatives = materialize(
        candidates.filter("parts > 1")
        .groupBy("anchor", "parts")
        .agg(array_distinct(array(*selected_ids)).alias("envoys"))
        .select("anchor", "parts", explode("envoys").alias("doc_id"))
    )
    own_group_visits = representatives.selectExpr(
        "doc_id", "parts", "anchor", "explode(sequence(0, parts - 1))"
    )
    rep_postings = postings.join(broadcast_if_small(representatives), "doc_id")
    other_group_visits = top_n_per_group(
        rep_postings, ["token"], ["parts DESC", "doc_id"], 4
    ).filter("token != anchor")
    visits = materialize(
        candidates.selectExpr("doc_id", "0L AS seniority", "anchor", "part")
        .union(own_group_visits)
        .union(other_group_visits.selectExpr("doc_id", "parts", "token", "0"))
        .withColumn("meeting", xxhash64("anchor", "part"))
        .repartition("meeting")
        .groupBy("meeting", "doc_id")
        .agg(
            expr("min(seniority) = 0 AS is_member"),
            F.max("seniority").alias("seniority"),
        )
        .selectExpr("*", "sum(int(is_member)) OVER (PARTITION BY meeting) AS members")
        .selectExpr("*", "count(*) OVER (PARTITION BY meeting) AS present")
        .filter("members > 0 AND present > 1")
        .selectExpr("doc_id", "doc_id AS label", "seniority", "meeting", "0 AS side")
    )
    release(representatives)
    return visits


def _label_candidates(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Add the tree each set was compared in (``met_in``) and a ``label`` that only connected sets can share.

    Links point to high-priority representatives, so two hops give nearly all of a large group the same label.
    """
    parents = prepare_for_skew_join(
        links.groupBy("node").agg(expr("min(struct(-seniority, root)).root"))
    )
    return (
        candidates.join(parents.toDF("doc_id", "next"), "doc_id", "left")
        .withColumn("next", coalesce("next", "doc_id"))
        .join(parents.toDF("next", "last"), "next", "left")
        .selectExpr(
            "doc_id",
            "load",
            "anchor",
            "coalesce(last, next) AS label",
            "xxhash64(anchor, part) AS met_in",
        )
    )


def _get_unresolved_postings(
    candidates: DataFrame, postings: DataFrame, tree_sets: int
) -> DataFrame:
    """Materialize the postings of tokens whose sets may still need comparing, each with its set's ``tree``."""
    labelled = materialize(candidates)
    label_counts = labelled.groupBy("label").agg(count("*").alias("followers"))
    with_tree_key = labelled.join(
        prepare_for_skew_join(label_counts), "label", "left"
    ).withColumn(
        "home", expr(f"if(followers >= {_LARGE_GROUP_SIZE}, xxhash64(label), anchor)")
    )
    salted = _split_trees(with_tree_key, "home", tree_sets)
    trees = materialize(
        salted.selectExpr(
            "doc_id", "label", "met_in", "followers", "xxhash64(home, part) AS tree"
        )
    )
    tree_postings = postings.join(broadcast_if_small(trees), "doc_id")

    # Sets in a token's largest group are never compared with each other, so a resolved group adds no cost here.
    unresolved_tokens = materialize(
        tree_postings.groupBy("token")
        .agg(
            expr("max(struct(followers, label)).label AS main"),
            expr("min(label) < max(label) AND min(met_in) < max(met_in) AS is_open"),
        )
        .filter("is_open")
    )
    probes = materialize(
        tree_postings.join(broadcast_if_small(unresolved_tokens), "token").selectExpr(
            *(
                "token",
                "label = main AS in_main",
                "doc_id",
                "label",
                "tree",
                "size",
                "needed",
                "size - place AS rest",
            ),
            f"ceil(holders / {_POSTINGS_PER_CHUNK}) AS lots",
        )
    )
    release(labelled, trees, unresolved_tokens)
    return probes


def _join_tree_roots(probes: DataFrame) -> DataFrame:
    """Join each probe with summary statistics of every ``other_tree`` that may hold a candidate sharing its token."""
    roots = (
        probes.withColumn(
            "meets_main", explode(expr("if(in_main, array(false), array(false, true))"))
        )
        .groupBy(
            "token",
            col("meets_main").alias("in_main"),
            col("tree").alias("other_tree"),
            "lots",
        )
        .agg(
            expr("if(min(label) = max(label), min(label), NULL) AS only_label"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            F.max("rest").alias("longest_rest"),
        )
    )
    replicated_roots = roots.selectExpr(
        "* EXCEPT (lots)", "explode(sequence(0, lots - 1)) AS lot"
    )
    salted_probes = probes.withColumn("lot", pmod(xxhash64("doc_id"), "lots"))
    return salted_probes.join(replicated_roots, ["token", "in_main", "lot"])


def _plan_cross_tree_comparisons(probes: DataFrame, threshold: Fraction) -> DataFrame:
    """Materialize the visits that compare each set with every tree that may contain a match with a different label."""

    def meets_threshold(overlap: str) -> str:
        return f"({overlap}) * {threshold.denominator} >= (size + smallest - ({overlap})) * {threshold.numerator}"

    # Positional filter: from its i-th common token on, a pair's overlap is bounded by the shorter suffix.
    candidate_pairs = _join_tree_roots(probes).filter(
        f"NOT label <=> only_label AND {meets_threshold('least(size, largest, least(rest, longest_rest) + needed - 1)')}"
    )
    return materialize(
        candidate_pairs.groupBy("doc_id", "label", "tree", "other_tree")
        .agg(
            expr(
                f"count(*) >= min(needed) AND bool_or({meets_threshold('least(rest, longest_rest)')}) AS may_link"
            )
        )
        .filter("may_link")
        .selectExpr(
            "doc_id",
            "label",
            "0L AS seniority",
            "xxhash64(least(tree, other_tree), greatest(tree, other_tree)) AS meeting",
            "int(tree > other_tree) - int(tree < other_tree) AS side",
        )
    )


def _links(
    visits: DataFrame, texts: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    """Return a link from each label merged in a traversal to the highest-priority label it was merged with."""

    def find_batch_links(
        batch: pa.RecordBatch, sets: list[np.ndarray], spans: list[slice]
    ) -> pa.RecordBatch:
        sides, labels, priorities = (
            batch[name].to_numpy() for name in ("side", "label", "seniority")
        )
        ranked, ranks = np.unique(
            np.stack([-priorities, labels], axis=1), axis=0, return_inverse=True
        )
        roots = ranked[
            np.concatenate(
                [
                    merge_similar_labels(
                        sets[span], sides[span], ranks[span], threshold
                    )
                    for span in spans
                ]
            )
        ]
        return pa.record_batch(
            {"node": labels, "root": roots[:, 1], "seniority": -roots[:, 0]}
        )

    return _compare_trees(
        visits,
        texts,
        words,
        find_batch_links,
        "node bigint, root bigint, seniority bigint",
    ).filter("node != root")


def _count_links(
    visits: DataFrame,
    texts: DataFrame,
    sets: DataFrame,
    words: int,
    threshold: Fraction,
) -> DataFrame:
    """For each set's ``digest``, count the other documents linked to a document with that set."""

    def count_batch_links(
        batch: pa.RecordBatch, shingles: list[np.ndarray], spans: list[slice]
    ) -> pa.RecordBatch:
        sides = batch["side"].to_numpy()
        digests = list(map(set_digest, shingles))
        weights = np.array(
            [
                dict(copies).get(digest, 0)
                for copies, digest in zip(batch["copies"].to_pylist(), digests)
            ]
        )
        counts = np.concatenate(
            [
                count_neighbours(shingles[span], sides[span], weights[span], threshold)
                for span in spans
            ]
        )
        return pa.record_batch({"digest": digests, "n_links": counts}).filter(
            weights > 0
        )

    digest_counts = sets.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), count_distinct("doc_id").alias("copies")
    )
    copies_by_doc = digest_counts.groupBy("doc_id").agg(
        expr("map_from_entries(collect_list((digest, copies))) AS copies")
    )
    neighbour_counts = _compare_trees(
        visits,
        texts.join(copies_by_doc, "doc_id"),
        words,
        count_batch_links,
        "digest binary, n_links bigint",
    )
    counts = neighbour_counts.union(digest_counts.selectExpr("digest", "copies - 1"))
    return counts.groupBy("digest").agg(F.sum("n_links").alias("n_links"))


def _compare_trees(
    visits: DataFrame,
    texts: DataFrame,
    words: int,
    traverse: Callable[..., pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Partition the texts by ``meeting`` and call ``traverse`` with each batch, its sets and its comparison slices."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, spans in rebatch_by_group(batches, "meeting"):
            sets = [
                shingles
                for chunk in iter_chunks(batch["text"])
                for shingles in shingle_sets(chunk, words)
            ]
            yield traverse(batch, sets, spans)

    partitioned = (
        texts.join(broadcast_if_small(visits), "doc_id")
        .drop("doc_id")
        .repartition("meeting")
    )
    return partitioned.sortWithinPartitions("meeting").mapInArrow(
        compare_partition, schema
    )
