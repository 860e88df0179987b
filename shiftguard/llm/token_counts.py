"""Count byte-level BPE tokens without materializing them.

A vocabulary string doesn't always encode to a single token, because the merges may segment it differently. Each
vocabulary string is therefore merged once when the tokenizer is loaded. Pre-tokens known to encode to a single token
count as one, and only the remaining pre-tokens go through BPE merging.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from shiftguard.errors import InvalidDataError
from shiftguard.llm.arrays import from_binary_array, lengths_to_offsets
from shiftguard.llm.merging import BytePairMerger
from shiftguard.llm.pretokens import PretokenCache, make_pretokenizer
from shiftguard.llm.texts import apply_blockwise, sanitize_utf8
from shiftguard.llm.vocabularies import read_vocabulary

# Tokenizer files encode printable Latin-1 bytes as themselves and all other bytes as code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_UNICODE_TO_BYTE = {
    256 + index: byte for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _is_plain_byte_level(tokenizer: dict[str, Any]) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    unsupported_options = [
        tokenizer.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in tokenizer["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )


class TokenCounter:
    """Counts tokens using ranked BPE merges. ``whole_tokens`` holds the strings verified to encode to a single token."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Sequence[str] = (),
    ) -> None:
        ranked_merges = [
            (ids[left], ids[right], rank, ids[left + right])
            for rank, (left, right) in enumerate(merges)
        ]
        self._merger = BytePairMerger(
            [ids[bytes([byte])] for byte in range(256)], ranked_merges
        )
        self._specials = sorted(special_tokens, key=len, reverse=True)
        vocabulary = pa.array(ids, pa.binary())
        self.whole_tokens = vocabulary.filter(
            self._merger.merge(*from_binary_array(vocabulary, np.uint8))[1] == 1
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TokenCounter:
        """Load a ``tokenizer.json``, rejecting unsupported options that would change the token counts."""
        tokenizer = json.loads(read_vocabulary(spark, path))
        if not _is_plain_byte_level(tokenizer):
            raise InvalidDataError(f"{path} isn't a plain byte-level BPE tokenizer")
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in tokenizer["model"]["merges"]
        )
        return cls(
            {
                _token_to_bytes(token): token_id
                for token, token_id in tokenizer["model"]["vocab"].items()
            },
            [(_token_to_bytes(left), _token_to_bytes(right)) for left, right in pairs],
            [token["content"] for token in tokenizer["added_tokens"]],
        )

    def count(self, text: Column | str) -> Column:
        """Return the number of tokens in each text, or 0 if it is null or empty.

        No BOS or EOS token is added. A special token's string counts as one token. Texts of any length are counted in
        full, independently of other rows and columns.
        """
        merger = self._merger
        pretokenize = make_pretokenizer()
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, self._specials)) or '(?!)'})"
        )
        single_tokens = pa.concat_arrays(
            [self.whole_tokens, pa.array(self._specials, pa.binary())]
        )

        def pretokenize_with_special_tokens(content: str) -> list[str]:
            parts = special_pattern.split(content)
            return list(chain(parts[1::2], *map(pretokenize, parts[::2])))

        def count_per_pretoken(pretokens: pa.Array) -> pa.Array:
            counts = np.ones(len(pretokens), np.int64)
            needs_merge = ~pc.is_in(pretokens, single_tokens).to_numpy(
                zero_copy_only=False
            )
            counts[needs_merge] = merger.merge(
                *from_binary_array(pretokens.filter(needs_merge), np.uint8)
            )[1]
            return pa.array(counts)

        cache = PretokenCache(pretokenize_with_special_tokens, count_per_pretoken)

        def count_block(texts: pa.Array) -> pa.Array:
            counts = cache.results(texts)
            return pa.array(
                np.diff(
                    lengths_to_offsets(counts.values.to_numpy())[
                        counts.offsets.to_numpy()
                    ]
                )
            )

        return apply_blockwise(count_block, "long", sanitize_utf8(text))
