"""Encode texts as byte-level BPE token ids, and decode them again.

Encoding and decoding are column functions: they require no shuffle and do not affect other columns. Pre-tokens are
merged using the bitmap rank queue in :mod:`shiftguard.llm.merging`.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from shiftguard.errors import InvalidDataError
from shiftguard.llm.arrays import (
    from_binary_array,
    to_binary_array,
    to_list_array,
    to_struct_array,
)
from shiftguard.llm.merging import BytePairMerger
from shiftguard.llm.pretokens import SPLIT_PATTERN, PretokenCache, make_pretokenizer
from shiftguard.llm.texts import apply_blockwise, sanitize_utf8
from shiftguard.llm.vocabularies import read_vocabulary

_PACKED_ID_DTYPE = np.dtype("<i4")
_ID_TYPES = {False: "array<int>", True: "binary"}


@dataclass(frozen=True)
class BytePairCodec:
    """A byte-level BPE codec in which each token's id is also its merge rank."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise InvalidDataError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> BytePairCodec:
        """Load a ``.tiktoken`` file, in which each line holds a base64 token (possibly empty) and its rank."""
        lines = (
            line.rpartition(b" ")
            for line in read_vocabulary(spark, path).splitlines()
            if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, _, rank in lines}, pattern
        )

    def merger(self) -> BytePairMerger:
        """Build a merger with a rule for every pair of tokens whose concatenation is also a token."""
        ranks = self.ranks
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        merges = [
            (ranks[left], ranks[right], rank, rank)
            for left, right, rank in splits
            if left in ranks and right in ranks
        ]
        return BytePairMerger([ranks[bytes([byte])] for byte in range(256)], merges)

    def _encoder(self, packed: bool) -> Callable[[pa.Array], pa.Array]:
        merger = self.merger()
        tokens = pa.array(self.ranks, pa.binary())
        vocab_ids = to_binary_array(
            np.array(list(self.ranks.values()), _PACKED_ID_DTYPE),
            np.ones(len(tokens), np.int64),
        )

        def encode_pretokens(pretokens: pa.Array) -> pa.Array:
            ids, counts = merger.merge(*from_binary_array(pretokens, np.uint8))
            return pc.coalesce(
                vocab_ids.take(pc.index_in(pretokens, tokens)),
                to_binary_array(ids.astype(_PACKED_ID_DTYPE), counts),
            )

        cache = PretokenCache(make_pretokenizer(self.pattern), encode_pretokens)

        def encode_block(texts: pa.Array) -> pa.Array:
            packed_ids = pc.binary_join(cache.results(texts), b"")
            return (
                packed_ids
                if packed
                else to_list_array(*from_binary_array(packed_ids, _PACKED_ID_DTYPE))
            )

        return encode_block

    def _decoder(self) -> Callable[[pa.Array], pa.Array]:
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        unknown_id = max(id_to_token) + 1
        tokens = pa.array(
            [id_to_token.get(rank) for rank in range(unknown_id + 1)], pa.binary()
        )

        def decode_block(ids: pa.Array) -> pa.Array:
            if pa.types.is_list(ids.type):
                flat_ids = ids.flatten().fill_null(-1).to_numpy()
                lengths = ids.value_lengths().fill_null(0).to_numpy()
            else:
                flat_ids, lengths = from_binary_array(ids, _PACKED_ID_DTYPE)
            lookup_ids = np.where(
                (flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id
            )
            return pc.binary_join(to_list_array(tokens.take(lookup_ids), lengths), b"")

        return decode_block

    def encode(self, text: Column | str, *, packed: bool = False) -> Column:
        """Encode ``text`` as an array of token ids, or as little-endian 32-bit integers if ``packed``.

        Null and empty texts produce no ids. Special-token strings are treated as ordinary text. A pre-token in the
        vocabulary maps directly to that token, even if no merge sequence produces it. Ties between equal pairs go
        to the leftmost. Texts and pre-tokens may have any length, and results do not depend on other rows or columns.
        """
        return apply_blockwise(
            self._encoder(packed), _ID_TYPES[packed], sanitize_utf8(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an id array or packed ids to bytes. Null input gives empty bytes; any unknown id gives null."""
        return apply_blockwise(self._decoder(), "binary", ids)

    def round_trip(self, text: Column | str, *, packed: bool = False) -> Column:
        """Encode and decode ``text`` into a struct (``ids``, ``decoded``), using one Python worker instead of two.

        A null or empty text produces no ids and decodes to empty bytes. Otherwise behaves like :meth:`encode`.
        """
        encode = self._encoder(packed)
        decode = self._decoder()

        def round_trip_block(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            return to_struct_array(ids=ids, decoded=decode(ids))

        return apply_blockwise(
            round_trip_block,
            f"struct<ids: {_ID_TYPES[packed]}, decoded: binary>",
            sanitize_utf8(text),
        )
