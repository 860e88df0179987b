"""Compact MinHash fingerprints for estimating the Jaccard similarity of texts' word shingles.

Each shingle is hashed once into one of a fixed number of bins, and each bin keeps its minimum hash (Li, Owen and Zhang,
"One Permutation Hashing", 2012). An empty bin probes other bins in its own random order until it finds a non-empty one
(Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017). Only a few low bits of each bin are
stored, and estimates are corrected for the resulting chance collisions (Li and König, "b-Bit Minwise Hashing").
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    greatest,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    zip_with,
)

from shiftguard.llm.arrays import (
    ODD_MULTIPLIER,
    hash_slices,
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    to_list_array,
)
from shiftguard.llm.texts import (
    ASCII_LOWER_CASE,
    TextBlock,
    apply_blockwise,
    sanitize_utf8,
)

MAX_BINS = 1024

_WORD_BITS = 64
_EMPTY_BIN = np.iinfo(np.uint64).max
_TEXTS_PER_BATCH = 1024


@dataclass(frozen=True)
class MinHasher:
    """Computes and compares fingerprints of ``bins`` times ``bits`` bits, over shingles of ``shingle_words`` words.

    The standard error of an estimate is at most about ``0.55 / sqrt(bins)``. Fingerprints are comparable only if they
    were computed with the same settings.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8)
            or not 0 < self.bins <= MAX_BINS
            or self.bins * self.bits % _WORD_BITS
        ):
            raise ValueError(
                f"Up to {MAX_BINS} bins of 1, 2, 4 or 8 bits must fill whole 64-bit words"
            )

    def shingle_hashes(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every shingle. A text shorter than one shingle forms a single shingle."""
        starts, ends, n_words = block.words(block.data > ord(" "))
        word_hashes = hash_slices(ASCII_LOWER_CASE[block.data], starts, ends)
        n_shingles = np.maximum(n_words - self.shingle_words + 1, 1)
        # Pad short texts so that a single rolling hash covers all texts.
        text_starts = lengths_to_offsets(np.maximum(n_words, self.shingle_words))
        padded = np.zeros(text_starts[-1] + self.shingle_words, np.uint64)
        padded[concat_ranges(text_starts[:-1], n_words)] = word_hashes
        hashes = np.full(text_starts[-1], self.seed, np.uint64)
        for offset in range(self.shingle_words):
            hashes = hashes * ODD_MULTIPLIER + padded[offset : offset + len(hashes)]
        return lengths_to_segment_ids(n_shingles), splitmix64(
            hashes[concat_ranges(text_starts[:-1], n_shingles)]
        )

    @cached_property
    def probe_orders(self) -> np.ndarray:
        """The probe sequence of each bin for densification. It is the same for every text."""
        sort_keys = splitmix64(
            np.arange(self.bins**2, dtype=np.uint64) ^ splitmix64(np.array([self.seed]))
        )
        return np.argsort(sort_keys.reshape(self.bins, self.bins))

    @cached_property
    def _attempt_at(self) -> np.ndarray:
        """The inverse of ``probe_orders``: entry ``[i, j]`` is the attempt at which bin ``j`` probes bin ``i``."""
        return np.ascontiguousarray(np.argsort(self.probe_orders).T, np.uint16)

    def donors(self, filled: np.ndarray) -> np.ndarray:
        """Return the source bin for each text and bin: itself if filled, otherwise the first filled bin it probes."""
        n_filled = filled.sum(axis=1)
        all_bins = np.arange(self.bins)
        # Short texts would need many probes, so it is faster to look up the first attempt that hits a filled bin.
        attempts = np.zeros(filled.shape, np.uint16)
        is_sparse = n_filled**2 <= self.bins
        hit_attempts = self._attempt_at[filled[is_sparse].nonzero()[1]]
        attempts[is_sparse] = np.minimum.reduceat(
            hit_attempts, lengths_to_offsets(n_filled[is_sparse])[:-1]
        )

        source_bins = np.tile(all_bins, (len(filled), 1))
        (text_idx, bins), attempts = (~filled).nonzero(), attempts[~filled]
        while len(text_idx):
            source_bins[text_idx, bins] = probed_bins = self.probe_orders[
                bins, attempts
            ]
            missed = ~filled[text_idx, probed_bins]
            text_idx = text_idx[missed]
            bins = bins[missed]
            attempts = attempts[missed] + 1
        return source_bins

    def _packed(self, block: TextBlock) -> np.ndarray:
        text_idx, hashes = self.shingle_hashes(block)
        values, bins = np.divmod(hashes, np.uint64(self.bins))
        min_hashes = np.full((len(block.offsets) - 1, self.bins), _EMPTY_BIN, np.uint64)
        np.minimum.at(
            min_hashes.reshape(-1), text_idx * self.bins + bins.astype(np.int64), values
        )
        densified = np.take_along_axis(
            min_hashes, self.donors(min_hashes != _EMPTY_BIN), axis=1
        )
        # Rehash per bin so that bins copying the same value collide independently rather than all at once.
        low_bits = splitmix64(densified ^ splitmix64(np.arange(self.bins))) & np.uint64(
            (1 << self.bits) - 1
        )
        shifts = np.arange(0, _WORD_BITS, self.bits, dtype=np.uint64)
        return np.bitwise_or.reduce(
            low_bits.reshape(-1, len(shifts)) << shifts, axis=1
        ).view(np.int64)

    def fingerprint_texts(self, texts: pa.Array) -> pa.Array:
        """Compute the fingerprints of one or more texts in the current process."""
        blocks = (
            TextBlock.of(texts[start : start + _TEXTS_PER_BATCH])
            for start in range(0, len(texts), _TEXTS_PER_BATCH)
        )
        packed_words = np.concatenate([self._packed(block) for block in blocks])
        return to_list_array(
            packed_words, np.full(len(texts), self.bins * self.bits // _WORD_BITS)
        )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of the full text, regardless of length, as an array of 64-bit words.

        Text is tokenized on spaces and control characters, and only ASCII letters are lowercased. In scripts without
        spaces, each character is a word. Equal texts have equal fingerprints, as do all null texts and texts without
        words.
        """
        return apply_blockwise(
            self.fingerprint_texts, "array<long>", sanitize_utf8(text)
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprints: 1 if they are equal, null if either is null."""
        lowest_bit_per_bin = sum(
            1 << shift for shift in range(0, _WORD_BITS, self.bits)
        )
        mask = int(np.uint64(lowest_bit_per_bin).view(np.int64))

        def add_differing_bins(acc: Column, difference: Column) -> Column:
            any_bit = reduce(
                Column.bitwiseOR,
                (shiftrightunsigned(difference, bit) for bit in range(self.bits)),
            )
            return acc + bit_count(any_bit.bitwiseAND(mask))

        differences = zip_with(left, right, lambda x, y: x.bitwiseXOR(y))
        baseline_mismatches = self.bins * (1 - 0.5**self.bits)
        return aggregate(
            differences,
            lit(0),
            add_differing_bins,
            lambda count: greatest(1 - count / baseline_mismatches, lit(0.0)),
        )


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a fixed-length lowercase hex string."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )


def with_fingerprints(
    docs: DataFrame,
    hasher: MinHasher = MinHasher(),
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add each row's :meth:`~MinHasher.fingerprint` as ``output_col``, replacing any existing column of that name.

    No shuffle is needed. Duplicate rows and other columns are preserved, and empty input gives an empty result.
    """
    return docs.withColumn(output_col, hasher.fingerprint(docs[text_col]))
