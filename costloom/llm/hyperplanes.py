"""Random hyperplane LSH (Charikar, 2002), with estimation of the number of hash tables needed for a target recall.

``points`` have a bigint ``node`` column and a ``vector`` column. Vectors of different dimensions never share a bucket.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

# Number of synthetic pairs used to estimate how many hash tables are needed.
_SYNTHETIC_PAIRS = 4096

# Fraction of the allowed false negatives (1 - recall) that the hash tables may use. The rest is a safety margin.
_MARGIN = 0.25

# Pseudo-count that shrinks the sample mean towards the origin, so the mean of a tiny sample does not lie on its points.
_ORIGIN_WEIGHT = 16


def to_unit_vectors(vectors: pa.Array, min_dim: int = 0) -> np.ndarray:
    """Return the L2-normalised vectors as rows of a float64 matrix, zero-padded to at least ``min_dim`` columns."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class Hyperplanes(NamedTuple):
    """Numbered LSH tables of ``bits`` hyperplanes, each passing near the mean of a ``sample`` of unit vectors."""

    sample: np.ndarray
    bits: int

    @classmethod
    def dividing(
        cls, sample: np.ndarray, min_buckets: float, threshold: float
    ) -> "Hyperplanes":
        """Create hash tables with at least ``min_buckets`` buckets each.

        Near duplicates are removed from the sample. Otherwise all hyperplanes would pass through a large cluster.
        """
        is_duplicate = np.tril(sample @ sample.T >= threshold, -1).any(axis=1)
        return cls(sample[~is_duplicate], math.ceil(math.log2(max(min_buckets, 1))))

    def tables_for(self, threshold: float, recall: float) -> int:
        """Estimate the number of hash tables needed to reach ``recall`` for pairs exactly at the cosine ``threshold``.

        The estimate uses synthetic neighbours of the sampled points, so it holds even when true links are rare.
        """
        if not self.bits or self.sample.shape[1] < 2:
            return 1
        anchors = np.resize(self.sample, (_SYNTHETIC_PAIRS, self.sample.shape[1]))
        orthogonal = np.random.default_rng([0, 1]).standard_normal(anchors.shape)
        orthogonal -= anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
        neighbours = threshold * anchors + math.sqrt(
            1 - threshold**2
        ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)
        num_tables = 0
        while len(anchors) > _MARGIN * (1 - recall) * _SYNTHETIC_PAIRS:
            normals, offsets = self._table(num_tables)
            missed = (
                (anchors @ normals > offsets) != (neighbours @ normals > offsets)
            ).any(axis=1)
            anchors = anchors[missed]
            neighbours = neighbours[missed]
            num_tables = num_tables + 1
        return num_tables

    def buckets(self, points: DataFrame, tables: Sequence[int]) -> DataFrame:
        """Return one (``node``, ``bucket``) row per point for each hash table in ``tables``."""
        normals, offsets = map(np.hstack, zip(*map(self._table, tables)))
        bit_weights = 1 << np.arange(self.bits)

        def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hash_bits = (
                    to_unit_vectors(batch["vector"], len(normals)) @ normals > offsets
                )
                codes = (
                    hash_bits.reshape(len(batch), len(tables), len(bit_weights))
                    @ bit_weights
                )
                code_lists = pa.array(list(codes), pa.list_(pa.int64()))
                yield pa.record_batch(
                    {
                        "node": batch["node"],
                        "size": batch["vector"].value_lengths(),
                        "codes": code_lists,
                    }
                )

        hashed_df = points.select("node", "vector").mapInArrow(
            hash_vectors, "node bigint, size int, codes array<bigint>"
        )
        exploded_df = hashed_df.select(
            "node", "size", posexplode("codes").alias("table", "code")
        )
        return exploded_df.selectExpr("node", "xxhash64(size, table, code) AS bucket")

    def _table(self, table_idx: int) -> tuple[np.ndarray, np.ndarray]:
        normals = np.random.default_rng(table_idx).standard_normal(
            (self.sample.shape[1], self.bits)
        )
        return normals, self.sample.sum(axis=0) @ normals / (
            len(self.sample) + _ORIGIN_WEIGHT
        )
