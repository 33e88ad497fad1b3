"""Merkle manifests for datasets: a single root digest that commits to every row and can be used to verify each one.

A row's *leaf* is the SHA-256 of its fields. Leaves are grouped by *section* (e.g. language) and sorted by id. Each
*run* of ``fanout`` consecutive nodes gets a parent, the SHA-256 of their concatenated hex digests; the last run may be
shorter. This repeats until one node remains, the section's *subroot*. Subroots are combined into the root the same way.

A hex digest fills exactly one SHA-256 block, so each parent caches the hash midstate before each child. Recomputing
the root from a leaf resumes from those midstates and hashes only the new digest and its right siblings.

Tasks operate on *tiles*, subtrees a few levels deep. Digests are aggregated bottom-up and proof paths are propagated
top-down, so neither a whole section nor the list of sections has to be collected in one place.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from costloom.operators.joins import null_safe_join
from costloom.operators.ordered import rank_with_range_partitions, with_rank
from costloom.sources.scratch import materialize, measures, scope
from costloom.sources.warehouse import Warehouse

_DIGEST_LENGTH = 64

# Path from a node to the root: at each level, its slot (child index) and the digests of all its parent's children.
_RUNS_TYPE = pa.list_(pa.struct({"slot": pa.int32(), "run": pa.string()}))

_VERIFICATION_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "leaf": pa.string(),
        "subroot": pa.string(),
        "proof": pa.list_(pa.struct({"slot": pa.int32(), "siblings": pa.string()})),
        "folded_root": pa.string(),
    }
)


@dataclass(frozen=True)
class Layout:
    """The hashed columns and tree shape of a manifest. ``tile_levels`` does not affect any digest.

    A leaf hashes ``fields`` in order, encoding each as ``-`` if null and ``<UTF-8 length>:<value>`` otherwise.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    id_column: str = "doc_id"
    section_column: str = "lang"
    fanout: int = 8
    tile_levels: int = 4

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.tile_levels < 1:
            raise ValueError("fanout must be 2 or more, and tile_levels positive")

    @property
    def tile_size(self) -> int:
        """The number of nodes at the bottom level of a full tile."""
        return self.fanout**self.tile_levels


class Manifest(NamedTuple):
    """The ``root`` digest, each row's leaf and position (``entries``), and each leaf tile's proof path (``tiles``)."""

    root: str | None
    layout: Layout
    entries: DataFrame
    tiles: DataFrame


class ParentNode:
    """An internal node over a ``run`` of concatenated child digests, with the hash midstate before each child."""

    def __init__(self, run: str) -> None:
        self.run = run
        self._midstates = []
        state = hashlib.sha256()
        for start in range(0, len(run), _DIGEST_LENGTH):
            self._midstates.append(state.copy())
            state.update(run[start : start + _DIGEST_LENGTH].encode())
        self.digest = state.hexdigest()

    def with_child(self, slot: int, digest: str) -> str:
        """Return this node's digest with the child at ``slot`` replaced, without rehashing earlier children."""
        state = self._midstates[slot].copy()
        state.update((digest + self.run[(slot + 1) * _DIGEST_LENGTH :]).encode())
        return state.hexdigest()

    def siblings(self, slot: int) -> str:
        """Return the concatenated digests of all children except the one at ``slot``."""
        return (
            self.run[: slot * _DIGEST_LENGTH] + self.run[(slot + 1) * _DIGEST_LENGTH :]
        )


class _Tile:
    """A subtree over consecutive ``digests``. ``total`` is the number of nodes at their level in the full tree."""

    def __init__(self, digests: list[str], total: int, layout: Layout) -> None:
        self._fanout, self._levels = layout.fanout, []
        while total > 1 and len(self._levels) < layout.tile_levels:
            runs = (
                digests[start : start + layout.fanout]
                for start in range(0, len(digests), layout.fanout)
            )
            self._levels.append([ParentNode("".join(run)) for run in runs])
            digests, total = [parent.digest for parent in self._levels[-1]], -(
                -total // layout.fanout
            )
        self.digest = digests[0]

    def ancestors(self, position: int) -> Iterator[tuple[int, ParentNode]]:
        """Yield ``(child slot, parent)`` for each ancestor of the digest at ``position``, bottom-up."""
        for parents in self._levels:
            position, slot = divmod(position, self._fanout)
            yield slot, parents[position]


def build_manifest(
    docs: DataFrame, folder: str | None = None, layout: Layout = Layout()
) -> Manifest:
    """Build the manifest of ``docs`` and publish it to ``folder`` (a scratch folder by default).

    The root is independent of row order and partitioning. Ids are integers. Null is a valid section or id and sorts
    first; sections are sorted by their UTF-8 bytes. Rows with duplicate ids each get a leaf, sorted by digest. Null
    and empty texts hash differently, and texts are never truncated. The root is ``None`` for empty input. Columns
    that are not in the layout are ignored.
    """
    warehouse = Warehouse(docs.sparkSession, folder)
    with scope():
        return _publish_manifest(_build_leaves(docs, layout), warehouse, layout)


def update(
    manifest: Manifest,
    docs: DataFrame,
    deleted: DataFrame | None = None,
    folder: str | None = None,
) -> Manifest:
    """Publish a manifest with the ``deleted`` ids removed and ``docs`` upserted, replacing all rows with matching ids.

    Equivalent to running :func:`build_manifest` on the updated dataset, but reads only the texts in ``docs`` and reuses
    the other leaves from ``manifest``. An id in both ``docs`` and ``deleted`` is kept, and deleting an unknown id is a
    no-op. Nulls, duplicate ids, long texts, empty input and extra columns are handled as in :func:`build_manifest`.
    """
    layout = manifest.layout
    warehouse = Warehouse(docs.sparkSession, folder)
    with scope():
        upserts = materialize(_hash_rows(docs, layout))
        stale_ids = upserts.select("id")
        if deleted is not None:
            stale_ids = stale_ids.union(
                deleted.select(col(layout.id_column).cast("bigint"))
            )
        retained = null_safe_join(
            manifest.entries, materialize(stale_ids.distinct()), ["id"], "left_anti"
        )
        return _publish_manifest(
            _number_duplicates(retained.select(*upserts.columns).union(upserts)),
            warehouse,
            layout,
        )


def load(spark: SparkSession, folder: str) -> Manifest:
    """Load the latest manifest published to ``folder`` by :func:`build_manifest`."""
    warehouse = Warehouse(spark, folder)
    entries = warehouse.read("entries")
    tiles = warehouse.read("tiles")
    metadata = warehouse.notes("tiles")
    if warehouse.notes("entries") != metadata:
        raise ValueError(f"the manifest in {folder} is half written; build it again")
    return Manifest(metadata["root"], Layout(**metadata["layout"]), entries, tiles)


def verify(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify each row of ``docs`` by recomputing the root along the proof path of the manifest entry with its id.

    Returns the id; the entry's ``leaf``, ``subroot``, ``root`` and ``proof`` (the ``slot`` and ``siblings`` at each
    level); the recomputed ``folded_root``; and a ``verified`` flag. Unmatched rows have no leaf or proof, unmatched
    entries have no ``folded_root``, and both fail verification. Rows with duplicate or null ids are matched to entries
    in digest order, so changing one of them can also fail the others. The result is empty if both inputs are empty.
    Columns that are not in the layout are ignored.
    """
    layout = manifest.layout
    actual_leaves = _build_leaves(docs, layout).selectExpr(
        "id", "copy", "digest AS shown"
    )
    joined = materialize(
        null_safe_join(manifest.entries, actual_leaves, ["id", "copy"], "full")
    )

    def recompute_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, tile in _iter_tiles(batches, layout):
            upper_path = [
                (step["slot"], ParentNode(step["run"])) for step in row["above"]
            ]
            records = []
            for position, node in enumerate(row["nodes"]):
                ancestors, computed_digest = [
                    *tile.ancestors(position),
                    *upper_path,
                ], node["shown"]
                for slot, parent in ancestors if computed_digest else ():
                    computed_digest = parent.with_child(slot, computed_digest)
                proof = [(slot, parent.siblings(slot)) for slot, parent in ancestors]
                records.append(
                    (node["id"], node["digest"], row["subroot"], proof, computed_digest)
                )
            yield pa.record_batch(list(zip(*records)), schema=_VERIFICATION_SCHEMA)

    tiled_entries = _group_into_tiles(
        joined.where("digest IS NOT NULL"), layout, "id", "shown"
    )
    tiles = null_safe_join(tiled_entries, manifest.tiles, ["section", "tile"])
    results = tiles.mapInArrow(recompute_roots, from_arrow_schema(_VERIFICATION_SCHEMA))
    root = lit(manifest.root).cast("string")
    return results.unionByName(
        joined.where("digest IS NULL").select("id"), allowMissingColumns=True
    ).select(
        col("id").alias(layout.id_column),
        *("leaf", "subroot", root.alias("root"), "proof", "folded_root"),
        coalesce(col("folded_root") == root, lit(False)).alias("verified"),
    )


def diff_manifests(before: Manifest, after: Manifest) -> DataFrame:
    """Return the ids whose rows differ between two manifests with the same layout, without reading either dataset.

    ``change`` is ``added`` if the id only gained leaves, ``removed`` if it only lost leaves, and ``changed`` otherwise,
    so an extra duplicate of a row counts as an addition. Null is a valid id. Identical or empty manifests give an empty
    result. Tiles with the same digest in both manifests are skipped.
    """
    layout = before.layout
    if layout != after.layout:
        raise ValueError("only manifests of the same layout can be compared")

    def diff_counts(old: DataFrame, new: DataFrame) -> DataFrame:
        signed = old.withColumn("sign", lit(-1)).union(new.withColumn("sign", lit(1)))
        return (
            signed.groupBy(*old.columns)
            .agg(F.sum("sign").alias("gain"))
            .where("gain != 0")
        )

    def prune_entries(manifest: Manifest) -> DataFrame:
        entries = manifest.entries.withColumn(
            "tile", expr(f"place DIV {layout.tile_size}")
        )
        return null_safe_join(
            entries, changed_tiles, ["section", "tile"], "left_semi"
        ).select("id", "digest")

    digest_sql = f"substring(get(above, 0).run, get(above, 0).slot * {_DIGEST_LENGTH} + 1, {_DIGEST_LENGTH})"
    tile_roots = (
        m.tiles.selectExpr("section", "tile", f"coalesce({digest_sql}, subroot) AS top")
        for m in (before, after)
    )
    changed_tiles = materialize(
        diff_counts(*tile_roots).select("section", "tile").distinct()
    )
    change = "CASE WHEN min(gain) > 0 THEN 'added' WHEN max(gain) < 0 THEN 'removed' ELSE 'changed' END AS change"
    return (
        diff_counts(prune_entries(before), prune_entries(after))
        .groupBy(col("id").alias(layout.id_column))
        .agg(expr(change))
    )


def compute_root_from_proof(leaf: str, proof: Sequence[tuple[int, str]]) -> str:
    """Compute the root from a leaf and its inclusion proof, so a single row can be verified without the manifest."""
    for slot, siblings in proof:
        leaf = ParentNode(
            siblings[: slot * _DIGEST_LENGTH] + leaf + siblings[slot * _DIGEST_LENGTH :]
        ).digest
    return leaf


def _publish_manifest(
    leaves: DataFrame, warehouse: Warehouse, layout: Layout
) -> Manifest:
    """Build the Merkle tree over ``leaves`` and publish it to the warehouse."""
    entries = materialize(
        _with_positions(leaves, ["id", "digest", "copy"]), largest=F.max("total")
    )
    lower_tiers = _build_tiers(entries, measures(entries)["largest"] or 0, layout)
    subroots = lower_tiers[-1].selectExpr("'' AS section", "section AS name", "digest")
    sections = materialize(_with_positions(subroots, ["name"]))
    upper_tiers = _build_tiers(sections, measures(sections)["rows"], layout)

    root_path = upper_tiers[-1].selectExpr("section", "tile", "array() AS above")
    section_paths = _propagate_proofs(upper_tiers, root_path, layout).join(
        sections, expr("tile = place")
    )
    tile_paths = _propagate_proofs(
        lower_tiers[1:],
        section_paths.selectExpr("name AS section", "0L AS tile", "above"),
        layout,
    )
    tiles = null_safe_join(
        tile_paths,
        sections.selectExpr("name AS section", "digest AS subroot"),
        ["section"],
    )

    metadata = {"root": measures(upper_tiers[-1])["highest"], "layout": asdict(layout)}
    warehouse.publish("entries", entries, notes=metadata)
    warehouse.publish("tiles", tiles, notes=metadata)
    return load(warehouse.spark, warehouse.folder)


def _build_leaves(docs: DataFrame, layout: Layout) -> DataFrame:
    """Return each row's ``section``, ``id``, ``digest`` and ``copy`` (its rank among rows with the same id)."""
    return _number_duplicates(_hash_rows(docs, layout))


def _hash_rows(docs: DataFrame, layout: Layout) -> DataFrame:
    def encode_field(name: str) -> Column:
        value = col(name).cast("string")
        return coalesce(
            concat(octet_length(value).cast("string"), lit(":"), value), lit("-")
        )

    return docs.select(
        col(layout.section_column).cast("string").alias("section"),
        col(layout.id_column).cast("bigint").alias("id"),
        sha2(concat(*map(encode_field, layout.fields)), 256).alias("digest"),
    )


def _number_duplicates(leaves: DataFrame) -> DataFrame:
    return with_rank(materialize(leaves), ["id"], ["digest"]).selectExpr(
        *leaves.columns, "rank AS copy"
    )


def _with_positions(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each node's zero-based position in its section (``place``) and the section's node count (``total``)."""
    return rank_with_range_partitions(nodes, ["section"], order_by).selectExpr(
        "* EXCEPT (rank)", "rank - 1 AS place"
    )


def _group_into_tiles(
    nodes: DataFrame, layout: Layout, *extra_columns: str
) -> DataFrame:
    """Return one row per ``tile``, with its ``nodes`` sorted by position."""
    by_tile = nodes.groupBy(
        "section", "total", expr(f"place DIV {layout.tile_size} AS tile")
    )
    return by_tile.agg(
        sort_array(collect_list(struct("place", "digest", *extra_columns))).alias(
            "nodes"
        )
    )


def _iter_tiles(
    batches: Iterator[pa.RecordBatch], layout: Layout
) -> Iterator[tuple[dict, _Tile]]:
    for batch in batches:
        for i in range(len(batch)):
            (row,) = batch.slice(i, 1).to_pylist()
            yield row, _Tile(
                [node["digest"] for node in row["nodes"]], row["total"], layout
            )


def _build_tiers(
    nodes: DataFrame, max_section_size: int, layout: Layout
) -> list[DataFrame]:
    """Hash and materialize tiers of tiles over ``nodes``, bottom-up, until the largest section fits in one tile."""

    def hash_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "digest",
                pa.array([tile.digest for _, tile in _iter_tiles([batch], layout)]),
            )

    grouped = _group_into_tiles(nodes, layout)
    size = layout.tile_size
    hashed = grouped.mapInArrow(
        hash_tiles, f"{grouped.schema.toNullable().toDDL()}, digest string"
    )
    tiles = materialize(hashed, highest=F.max("digest"))
    if max_section_size <= size:
        return [tiles]
    tile_roots = tiles.selectExpr(
        "section",
        f"(total + {size - 1}) DIV {size} AS total",
        "tile AS place",
        "digest",
    )
    return [tiles, *_build_tiers(tile_roots, -(-max_section_size // size), layout)]


def _propagate_proofs(
    tiers: list[DataFrame], paths: DataFrame, layout: Layout
) -> DataFrame:
    """Propagate proof ``paths`` from the tiles of the top tier down to each bottom-level node of the lowest tier."""
    schema = pa.schema(
        {"section": pa.string(), "tile": pa.int64(), "above": _RUNS_TYPE}
    )

    def extend_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, tile in _iter_tiles(batches, layout):
            positions = range(len(row["nodes"]))
            child_paths = [
                [
                    {"slot": slot, "run": parent.run}
                    for slot, parent in tile.ancestors(i)
                ]
                + row["above"]
                for i in positions
            ]
            tile_ids = [
                row["tile"] * layout.tile_size + position for position in positions
            ]
            yield pa.record_batch(
                [[row["section"]] * len(positions), tile_ids, child_paths],
                schema=schema,
            )

    for tiles in reversed(tiers):
        paths = null_safe_join(tiles, paths, ["section", "tile"]).mapInArrow(
            extend_paths, from_arrow_schema(schema)
        )
    return paths
