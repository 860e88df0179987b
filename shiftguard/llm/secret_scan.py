"""Detect credentials in text using fixed regex patterns and formats learned from labelled credentials.

One probabilistic automaton is fitted per credential kind, plus a background automaton for the corpus's ordinary long
tokens. A token that no pattern covers is reported if it is typical of a kind and far more likely under that kind than
under the background model. A key assigned to ``token`` in some documents thus helps detect similar standalone keys.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shiftguard.llm.arrays import hash_slices, concat_ranges, to_binary_array
from shiftguard.llm.automata import Automaton, infer_automaton
from shiftguard.llm.sampling import sample_per_label
from shiftguard.llm.texts import (
    BLOCK_BYTES,
    TextBlock,
    block_slices,
    apply_blockwise,
    sanitize_utf8,
)
from shiftguard.runtime import materialize

LEARNED = "learned"
ORDINARY = "ordinary"

# Maps each kind to a regex whose last group captures the secret, and the minimum length of that group.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}

MAX_EXAMPLES = 2000

_MIN_MATCH_LENGTH = min(min_length for _, min_length in PATTERNS.values())
_IS_TOKEN_BYTE = np.array(
    [bytes([byte]).isalnum() or byte in b"+/_.-" for byte in range(256)]
)
_TYPICALITY_MARGIN = 0.25
_EXAMPLES_SCHEMA = "label string, token string, draw long"
_FINDINGS_SCHEMA = "array<struct<kind: string, start: long, end: long, secret: string, log_odds: double, match_start: long>>"
_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "secret": pa.string(),
        "log_odds": pa.float64(),
        "match_start": pa.int64(),
    }
)


def _candidate_pattern(min_length: int) -> str:
    """Build a regex for tokens of at least ``min_length`` credential characters, excluding leading and trailing dots."""
    return rf"[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{{{max(min_length - 2, 0)},}}[A-Za-z0-9+/_-]=*"


class _CredentialFormat(NamedTuple):
    automaton: Automaton
    shortest: int
    least_per_character: float


@dataclass(frozen=True)
class CredentialFormats:
    """Learned formats keyed by kind, and the background automaton they must outscore by ``min_log_odds``."""

    formats: dict[str, _CredentialFormat]
    ordinary: Automaton
    min_log_odds: float

    @property
    def pattern(self) -> str:
        """Regex matching every token that meets some format's minimum length, excluding padding."""
        return _candidate_pattern(min(fmt.shortest for fmt in self.formats.values()))

    def log_odds(self, token: str) -> float | None:
        """Return the log-odds of ``token`` being a credential rather than an ordinary token, or None if no format fits."""
        log_likelihoods = [
            log_likelihood
            for fmt in self.formats.values()
            if len(token) >= fmt.shortest
            and (log_likelihood := fmt.automaton.log_likelihood(token))
            >= fmt.least_per_character * len(token)
        ]
        return (
            max(log_likelihoods) - self.ordinary.log_likelihood(token)
            if log_likelihoods
            else None
        )


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match[str]]]:
    """Yield (text index, match) pairs, prefiltering the texts with Arrow's faster regex engine."""
    compiled = re.compile(pattern, re.ASCII)
    for text_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, pattern)
    ).to_pylist():
        for match in compiled.finditer(texts[text_idx].as_py()):
            yield text_idx, match


def _scan_block(texts: pa.Array, formats: CredentialFormats | None) -> pa.Array:
    findings = [[] for _ in range(len(texts))]
    match_masks = [bytearray() for _ in findings]
    for kind, (pattern, min_length) in PATTERNS.items():
        for text_idx, match in _iter_matches(texts, pattern):
            if len(secret := match[match.lastindex]) >= min_length:
                findings[text_idx].append(
                    (kind, *match.span(match.lastindex), secret, None, match.start())
                )
                match_masks[text_idx] = match_masks[text_idx] or bytearray(
                    len(match.string)
                )
                match_masks[text_idx][match.start() : match.end()] = b"\1" * len(
                    match[0]
                )
    for text_idx, match in (
        _iter_matches(texts, formats.pattern) if formats and formats.formats else ()
    ):
        if 1 not in match_masks[text_idx][match.start() : match.end()]:
            log_odds = formats.log_odds(match[0])
            if log_odds is not None and log_odds >= formats.min_log_odds:
                findings[text_idx].append(
                    (LEARNED, *match.span(), match[0], log_odds, match.start())
                )
    return pa.array(
        [sorted(row, key=lambda finding: finding[1]) for row in findings],
        pa.list_(_FINDING_ARROW_TYPE),
    )


def find_secrets(
    text: Column | str, formats: CredentialFormats | None = None
) -> Column:
    """Return all findings in each text, sorted by ``start`` and then in :data:`PATTERNS` order. Null yields no findings.

    Matches of one kind are leftmost and non-overlapping, but different kinds may overlap. ``start`` and ``end``
    (exclusive) are code point offsets of the secret without its keyword. ``match_start`` is the offset of the full
    match, including the keyword, and increases with ``start``. If ``formats`` is given, tokens that fit a format and
    overlap no pattern match are added as kind ``learned``, with their ``log_odds``. Texts of any length are scanned
    in full, independently of other rows and columns.
    """
    return apply_blockwise(
        partial(_scan_block, formats=formats), _FINDINGS_SCHEMA, sanitize_utf8(text)
    )


def _sample_ordinary_tokens(texts: pa.Array, limit: int) -> tuple[pa.Array, np.ndarray]:
    """Return the ``limit`` distinct credential-length tokens with the lowest hashes, along with those hashes."""
    block = TextBlock.of(texts)
    starts, ends, _ = block.runs(_IS_TOKEN_BYTE[block.data])
    starts, lengths = (
        values[ends - starts >= _MIN_MATCH_LENGTH] for values in (starts, ends - starts)
    )
    tokens = pc.ascii_trim(
        to_binary_array(block.data[concat_ranges(starts, lengths)], lengths).view(
            pa.string()
        ),
        ".",
    )
    tokens = tokens.filter(
        pc.greater_equal(pc.binary_length(tokens), _MIN_MATCH_LENGTH)
    ).unique()
    data, offsets = TextBlock.of(tokens)
    hashes = hash_slices(data, offsets[:-1], offsets[1:]).view(np.int64)
    sample_indices = np.argsort(hashes)[:limit]
    return tokens.take(sample_indices), hashes[sample_indices]


def extract_labelled_tokens(
    docs: DataFrame, *, text_col: str = "text", max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Extract (label, token) examples: all pattern matches, plus ``ordinary`` tokens from texts with no match.

    The ordinary tokens are a uniform sample of ``max_examples`` from all distinct tokens in those texts. Null texts,
    empty texts and an empty DataFrame yield no examples.
    """

    def label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch["text"][span]
            for batch in batches
            for span in block_slices(batch["text"], BLOCK_BYTES)
        ):
            findings = _scan_block(texts, None)
            kinds, secrets = (
                findings.flatten().field(name) for name in ("kind", "secret")
            )
            yield pa.record_batch(
                {
                    "label": kinds,
                    "token": secrets,
                    "draw": pa.nulls(len(kinds), pa.int64()),
                }
            )
            tokens, hashes = _sample_ordinary_tokens(
                texts.filter(pc.equal(pc.list_value_length(findings), 0)), max_examples
            )
            yield pa.record_batch(
                {
                    "label": pa.repeat(ORDINARY, len(tokens)),
                    "token": tokens,
                    "draw": hashes,
                }
            )

    texts = docs.select(sanitize_utf8(docs[text_col]).alias("text"))
    examples = materialize(texts.mapInArrow(label_blocks, _EXAMPLES_SCHEMA))
    is_ordinary = col("label") == ORDINARY
    ordinary_sample = materialize(
        examples.filter(is_ordinary)
        .distinct()
        .orderBy("draw", "token")
        .limit(max_examples)
    )
    return examples.filter(~is_ordinary).union(ordinary_sample).drop("draw")


def learn_formats(
    examples: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    min_log_odds: float = 15.0,
    seed: int = 0,
) -> CredentialFormats:
    """Infer an automaton per ``label`` from at most ``max_examples`` distinct ASCII tokens of any length.

    The label ``ordinary`` marks non-credential tokens. A format is learned even from a single example; its likelihood
    determines what it detects. Null labels and null or empty tokens are ignored. Empty input yields no formats.
    """
    valid_examples = examples.select("label", "token").filter(
        col("token").rlike(r"\A\p{ASCII}+\z")
    )
    tokens_by_label: dict[str, list[str]] = {}
    for label, token, _ in sorted(
        sample_per_label(valid_examples, max_examples, seed).collect()
    ):
        tokens_by_label.setdefault(label, []).append(token)
    background = infer_automaton(tokens_by_label.pop(ORDINARY, []))
    formats = {}
    for kind, tokens in tokens_by_label.items():
        automaton, min_length = infer_automaton(tokens), min(
            len(token.rstrip("=")) for token in tokens
        )
        scores = sorted(
            automaton.log_likelihood(token) / len(token) for token in tokens
        )
        formats[kind] = _CredentialFormat(
            automaton, min_length, scores[len(scores) // 100] - _TYPICALITY_MARGIN
        )
    return CredentialFormats(formats, background, min_log_odds)
