"""Compress embeddings to one byte per subvector using product quantization in exact integer arithmetic.

Each subspace has its own codebook, fitted on all rows with Lloyd's algorithm. Each block of a partition is indexed once
as one cover tree per subspace. An iteration then sends only the codebooks to those trees and collects one sum per
centroid, so the vectors are never shuffled and the result is independent of partitioning.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    asc_nulls_last,
    col,
    concat,
    conv,
    floor,
    forall,
    from_json,
    greatest,
    lit,
    size,
    struct,
    substring,
    transform,
)
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from shiftguard.errors import InvalidDataError
from shiftguard.llm.arrays import (
    serialize_arrays,
    to_binary_array,
    to_list_array,
    deserialize_arrays,
)
from shiftguard.llm.cover_tree import CoverTree
from shiftguard.llm.texts import block_slices
from shiftguard.operators.joins import lookup_join
from shiftguard.runtime import materialize

MAX_ENTRIES = 256

_BLOCK_COMPONENTS = 1 << 20


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (``entries``) indexed by subspace, centroid and dimension, in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int

    @property
    def digest(self) -> str:
        """SHA-256 of all components as comma-separated decimals, used to identify the codebooks that produced a code."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def decode(self, code: Column | str) -> Column:
        """Reconstruct the approximate vector from a ``code``."""

        def lookup_centroid(subspace: int) -> Column:
            index = conv(F.hex(substring(code, subspace + 1, 1)), 16, 10).cast("int")
            return from_json(
                lit(str((self.entries[subspace] / self.scale).tolist())),
                "array<array<double>>",
            )[index]

        return concat(*map(lookup_centroid, range(len(self.entries))))


def _deserialize_trees(blobs: pa.ListScalar) -> Iterator[CoverTree]:
    return (CoverTree(**deserialize_arrays(blob)) for blob in blobs.as_py())


def _subvector_dim(valid_df: DataFrame, n_parts: int, scale: int) -> int:
    """Return the subvector dimension, after validating that squared distances fit in 64 bits."""
    magnitude = greatest(array_max("vector"), -array_min("vector"))
    max_dim, max_magnitude = valid_df.agg(
        F.max(size("vector")), F.max(magnitude)
    ).first()
    if (
        max_dim
        and max_dim * (2 * scale * max_magnitude + 1) * (2 * scale * max_magnitude + 1)
        >= 2**63
    ):
        raise InvalidDataError(
            f"Components as large as {max_magnitude} need a smaller scale than {scale}"
        )
    return math.ceil((max_dim or 0) / n_parts)


@dataclass(frozen=True)
class VectorForest:
    """Integer ``vectors``, and the same rows in ``blocks`` indexed as one cover tree per subspace."""

    vectors: DataFrame
    blocks: DataFrame
    n_parts: int
    width: int
    scale: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        keep: Sequence[str] = (),
        n_parts: int = 8,
        scale: int = 4096,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> VectorForest:
        """Index the vectors in ``df``, quantizing each component x to ``floor(scale * x)``.

        The ID and the columns in ``keep`` are passed through; all others are ignored. Rows are dropped if the vector is
        null or has a null or non-finite component. Vectors are zero-padded to the maximum length, rounded up to a
        multiple of ``n_parts``. Raises ``InvalidDataError`` if squared distances could overflow 64 bits.
        """
        passthrough = struct(
            *(df[name] for name in dict.fromkeys((id_col, *keep)))
        ).alias("row")
        valid_df = df.select(
            df[id_col].alias("id"),
            passthrough,
            df[vector_col].cast("array<double>").alias("vector"),
        )
        valid_df = valid_df.filter(forall("vector", lambda x: F.abs(x) < math.inf))
        subvector_dim = _subvector_dim(valid_df, n_parts, scale)
        padding = array_repeat(lit(0), n_parts * subvector_dim - size("vector"))
        vectors = valid_df.withColumn(
            "vector", concat(transform("vector", lambda x: floor(x * scale)), padding)
        )

        def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in (
                    batch[span]
                    for span in block_slices(batch["vector"], _BLOCK_COMPONENTS)
                ):
                    points = (
                        block["vector"]
                        .flatten()
                        .to_numpy()
                        .reshape(len(block), n_parts, subvector_dim)
                    )
                    trees = [
                        serialize_arrays(
                            **vars(CoverTree.build(points[:, subspace].copy()))
                        )
                        for subspace in range(n_parts)
                    ]
                    yield pa.record_batch(
                        {
                            "rows": to_list_array(block["row"], np.array([len(block)])),
                            "trees": [trees],
                        }
                    )

        schema = StructType().add("rows", ArrayType(vectors.schema["row"].dataType))
        blocks = vectors.drop("id").mapInArrow(
            build_trees, schema.add("trees", ArrayType(BinaryType())).toNullable()
        )
        return cls(vectors, materialize(blocks), n_parts, subvector_dim, scale)

    def _improved(self, centroids: np.ndarray) -> np.ndarray:
        """Run one iteration of Lloyd's algorithm on all subspaces and return the updated centroids."""

        def sum_by_centroid(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((*centroids.shape[:2], 1 + centroids.shape[2]), np.int64)
            for blobs in (blobs for batch in batches for blobs in batch["trees"]):
                totals += np.stack(
                    [
                        tree.entry_totals(codebook)
                        for tree, codebook in zip(_deserialize_trees(blobs), centroids)
                    ]
                )
            yield pa.record_batch(
                {"place": np.arange(totals.size), "total": totals.ravel()}
            )

        partial_sums = self.blocks.select("trees").mapInArrow(
            sum_by_centroid, "place long, total long"
        )
        totals = np.array(
            [
                total
                for _, total in sorted(
                    partial_sums.groupBy("place").sum("total").collect()
                )
            ]
        )
        counts, sums = np.split(totals.reshape(*centroids.shape[:2], -1), [1], axis=2)
        return np.where(counts > 0, sums // np.maximum(counts, 1), centroids)

    def fit(self, n_entries: int = 16, rounds: int = 6) -> Codebooks:
        """Fit codebooks, initialized from the ``n_entries`` vectors with the smallest IDs (or all, if there are fewer).

        Null IDs sort last, and ties are broken by vector. Each iteration moves a centroid to the floored mean of its
        assigned subvectors; centroids of empty clusters are unchanged. Duplicate rows are each counted.
        """
        if not 1 <= n_entries <= MAX_ENTRIES:
            raise ValueError(
                f"A codebook has 1 to {MAX_ENTRIES} entries, not {n_entries}"
            )
        seeds = [
            row.vector
            for row in self.vectors.orderBy(asc_nulls_last("id"), "vector").take(
                n_entries
            )
        ]
        centroids = (
            np.array(seeds, np.int64)
            .reshape(len(seeds), self.n_parts, self.width)
            .swapaxes(0, 1)
        )
        for _ in range(rounds if seeds else 0):
            centroids = self._improved(centroids)
        return Codebooks(centroids, self.scale)

    def encode(self, codebooks: Codebooks) -> DataFrame:
        """Return each vector's passthrough columns, its ``code`` and its squared reconstruction ``error``.

        A code has one byte per subspace: the index of the nearest centroid, with ties going to the lowest index. The two
        new columns replace passthrough columns with the same names. The codebooks may have been fitted on other data.
        Empty input yields an empty result.
        """
        centroids = codebooks.entries
        if (len(centroids), centroids.shape[2], codebooks.scale) != (
            self.n_parts,
            self.width,
            self.scale,
        ):
            if not self.blocks.isEmpty():
                raise InvalidDataError(
                    "The codebooks were fitted on vectors of another length, parts or scale"
                )

        def assign_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, blobs in (
                block
                for batch in batches
                for block in zip(batch["rows"], batch["trees"])
            ):
                indices, errors = zip(
                    *(
                        tree.nearest(codebook)
                        for tree, codebook in zip(_deserialize_trees(blobs), centroids)
                    )
                )
                codes = to_binary_array(
                    np.column_stack(indices).astype(np.uint8).ravel(),
                    np.full(len(rows), len(centroids)),
                )
                yield pa.record_batch(
                    {"row": rows.values, "code": codes, "error": sum(errors)}
                )

        row_type = self.blocks.schema["rows"].dataType.elementType
        schema = (
            StructType()
            .add("row", row_type)
            .add("code", BinaryType())
            .add("error", LongType())
        )
        passthrough_cols = (
            col("row")[name].alias(name)
            for name in row_type.names
            if name.lower() not in ("code", "error")
        )
        return self.blocks.mapInArrow(assign_codes, schema).select(
            *passthrough_cols, "code", "error"
        )


def with_group_errors(codes: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with the total ``error`` per ``group_col`` value. Nulls form one group."""
    keyed_df = materialize(
        codes.select(struct("*").alias("row"), struct(codes[group_col]).alias("group"))
    )
    totals = materialize(
        keyed_df.groupBy("group").agg(F.sum("row.error").alias("total"))
    )
    passthrough_cols = (
        col("row")[name].alias(name)
        for name in codes.columns
        if name.lower() != output_col.lower()
    )
    return lookup_join(keyed_df, totals, ["group"]).select(
        *passthrough_cols, col("total").alias(output_col)
    )
