"""Run vectorized kernels over whole texts in blocks of a few megabytes."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from shiftguard.llm.arrays import from_binary_array, lengths_to_offsets, concat_ranges

BLOCK_BYTES = 4 << 20

# Character classes. LETTER is any non-uppercase letter; STOP is common sentence punctuation.
LETTER, UPPER, MARK, DIGIT, SPACE, STOP, SYMBOL = range(7)
_PUNCTUATION = ".,;:?'-’。、，"

# Byte lookup table that lowercases A-Z and leaves all other bytes unchanged.
ASCII_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# Half-open code point ranges of scripts written without spaces: Thai to Myanmar, Khmer, kana and Han ideographs.
_UNSPACED_SCRIPT_RANGES = np.ravel(
    [
        (0x0E00, 0x10A0),
        (0x1780, 0x1800),
        (0x3040, 0x3100),
        (0x3400, 0xA000),
        (0xF900, 0xFB00),
        (0x20000, 0x40000),
    ]
)


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return SPACE
    if character in _PUNCTUATION:
        return STOP
    return (
        UPPER
        if category == "Lu"
        else {"L": LETTER, "M": MARK, "N": DIGIT}.get(category[0], SYMBOL)
    )


_ASCII_CHAR_CLASSES = np.array(
    [_classify_char(chr(code % 128)) for code in range(256)], np.uint8
)


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


class TextBlock(NamedTuple):
    """Concatenated UTF-8 bytes of several texts. ``offsets`` holds each text's start, followed by the total length."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBlock:
        """Build a block from an Arrow array, treating nulls as empty texts."""
        data, lengths = from_binary_array(texts, np.uint8)
        return cls(data, lengths_to_offsets(lengths))

    def kinds(self) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = _ASCII_CHAR_CLASSES[self.data]
        is_multibyte = self.data >= 0x80
        points = code_points(self.data[is_multibyte])
        unique_points, inverse = np.unique(points, return_inverse=True)
        class_lookup = np.array(
            [_classify_char(chr(point)) for point in unique_points], np.uint8
        )
        char_classes[is_multibyte] = np.repeat(
            class_lookup[inverse], 2 + (points >= 0x800) + (points >= 0x10000)
        )
        return char_classes

    def runs(
        self, mask: np.ndarray, *breaks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts and ends of maximal True runs in ``mask`` within each text, and the run count per text.

        Runs are also split before every position in ``breaks``.
        """
        before = np.append(False, mask)
        after = np.append(mask, False)
        is_boundary = before != after
        is_boundary[np.concatenate((self.offsets, *breaks))] = True
        starts = np.flatnonzero(is_boundary & after)
        return starts, np.flatnonzero(is_boundary & before), self.count_per_text(starts)

    def words(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like :meth:`runs`, but each character of an unspaced script is a separate run. Requires valid UTF-8."""
        starts = np.flatnonzero(self.data >= 0xE0)
        lengths = 3 + (self.data[starts] >= 0xF0)
        is_unspaced = (
            np.searchsorted(
                _UNSPACED_SCRIPT_RANGES,
                code_points(self.data[concat_ranges(starts, lengths)]),
                "right",
            )
            % 2
            == 1
        )
        return self.runs(mask, starts[is_unspaced], (starts + lengths)[is_unspaced])

    def count_per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte ``positions`` that fall in each text. Positions must be sorted in ascending order."""
        return np.diff(np.searchsorted(positions, self.offsets))


def sanitize_utf8(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return coalesce(make_valid_utf8(text), lit(""))


def block_slices(values: pa.Array, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of about ``limit`` bytes or list elements. An oversized value gets its own slice."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        # Workers are reused, and both allocators would otherwise retain a slice's temporary memory indefinitely.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        start = end


def apply_blockwise(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    values: Column,
    block_bytes: int = BLOCK_BYTES // 2,
) -> Column:
    """Apply ``kernel`` to ``values`` in blocks of bounded size. The kernel must return one result per value."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for span in block_slices(batch, block_bytes):
                yield kernel(batch[span])

    # The kernels are deterministic. asNondeterministic() only stops the optimizer from re-evaluating the UDF in a filter.
    return arrow_udf(apply_kernel, return_type).asNondeterministic()(values)


def map_chunks(
    texts: DataFrame,
    kernel: Callable[[int, pa.Array, TextBlock], Iterable[pa.RecordBatch]],
    schema: str,
    chunk_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Split ``texts`` (doc_id, text) into numbered chunks and apply ``kernel(chunk_id, doc_ids, block)`` to each.

    Partitions are sorted first so that a retried task produces the same chunk boundaries and IDs.
    """

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in block_slices(batch["text"], chunk_bytes):
                chunk = batch[span]
                yield from kernel(
                    chunk["number"][0].as_py(),
                    chunk["doc_id"],
                    TextBlock.of(chunk["text"]),
                )

    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    return sorted_texts.withColumn("number", monotonically_increasing_id()).mapInArrow(
        apply_kernel, schema
    )


def select_id_and_bytes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Project ``docs`` to ``doc_id`` and binary ``text``, treating null text as empty."""
    text = coalesce(docs[text_col].cast("binary"), lit(b""))
    return docs.select(docs[id_col].cast("long").alias("doc_id"), text.alias("text"))


def estimate_num_partitions(texts: DataFrame, partition_bytes: int) -> int:
    """Return the partition count that gives about ``partition_bytes`` of ``text`` each, with at least one per core."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(
        -(-total_bytes // partition_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` to ``docs`` as top-level columns, replacing columns with the same names."""
    field_names = docs.select(struct_col.alias("result")).select("result.*").columns
    nested_df = docs.select(struct("*").alias("row"), struct_col.alias("result"))
    passthrough_cols = [
        nested_df["row"][name].alias(name)
        for name in docs.columns
        if name.lower() not in field_names
    ]
    return nested_df.select(*passthrough_cols, "result.*")
