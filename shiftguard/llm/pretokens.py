"""Split texts into pre-tokens, the units within which byte-level BPE applies its merges."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex

from shiftguard.llm.arrays import to_list_array

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. The regex package supports them; the tokenizer libraries don't yet.
_NEWER_LETTERS = (
    r"՘֋֌࢏౜೜₏₝-₟꟎꟏꟒꟔꟝꟢꟱꭬꭭"
    r"\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    r"\U00011db0-\U00011ddb\U00011df1\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2\U00016ff3"
    r"\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191"
    r"\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    r"\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5"
    r"\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e"
    r"\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
_NEWER_NUMBERS = r"\U00011de0-\U00011de9\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ff4-\U00016ff6"
_NEWER_CHARS_PATTERN = re.compile(
    rf"[՘-\U0010ffff](?<=[{_NEWER_LETTERS}{_NEWER_NUMBERS}])"
)

_MEMO_ENTRIES, _MEMO_CHARACTERS = 500_000, 8 << 20


def make_pretokenizer(pattern: str = SPLIT_PATTERN) -> Callable[[str], list[str]]:
    """Return a function that finds all matches of ``pattern`` in a text, using Unicode 16 character classes."""
    compiled = regex.compile(pattern)

    def split(text: str) -> list[str]:
        masked, n_masked = _NEWER_CHARS_PATTERN.subn("�", text)
        if not n_masked:
            return compiled.findall(text)
        return [
            text[match.start() : match.end()] for match in compiled.finditer(masked)
        ]

    return split


class PretokenCache(dict):
    """Per-task cache that assigns an index to each distinct pre-token and calls ``compute`` only on cache misses.

    The cache is cleared when it exceeds a fixed size.
    """

    def __init__(
        self, split: Callable[[str], list[str]], compute: Callable[[pa.Array], pa.Array]
    ) -> None:
        super().__init__()
        self._split, self._compute = split, compute
        self._new = []
        self._results = []
        self._characters = 0

    def __missing__(self, pretoken: str) -> int:
        self._new.append(pretoken)
        return self.setdefault(pretoken, len(self))

    def results(self, texts: pa.Array) -> pa.Array:
        """Return one list per text, holding the computed result for each of its pre-tokens."""
        indices = [
            np.fromiter(map(self.__getitem__, self._split(text)), np.int32)
            for text in texts.to_pylist()
        ]
        cached = pa.concat_arrays(
            [*self._results, self._compute(pa.array(self._new, pa.binary()))]
        )
        self._new, self._results, self._characters = (
            [],
            [cached],
            self._characters + sum(map(len, self._new)),
        )
        if len(self) > _MEMO_ENTRIES or self._characters > _MEMO_CHARACTERS:
            self.clear()
            self._results, self._characters = [], 0
        return to_list_array(
            cached.take(np.concatenate(indices)),
            np.array([len(text_indices) for text_indices in indices]),
        )
