"""Tests for token counting, encoding and decoding against the reference libraries."""

import base64
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shiftguard.errors import InvalidDataError
from shiftguard.llm.arrays import from_binary_array, to_list_array
from shiftguard.llm.byte_pairs import BytePairCodec
from shiftguard.llm.merging import NO_RANK, RankQueue
from shiftguard.llm.pretokens import SPLIT_PATTERN, make_pretokenizer
from shiftguard.llm.queries import COUNTING_VOCABULARY, ENCODING_VOCABULARY
from shiftguard.llm.token_counts import TokenCounter
from shiftguard.llm.vocabularies import vocabulary_path
from shiftguard.runtime import create_local_df
from tests.llm.corpus import make_documents_df, generate_text

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
_TEXT_FRAGMENTS = [
    *"ab é語🙂1٣'\n\t\0\x1c\x85\xa0՘́",
    "'s",
    "'LL",
    "  ",
    "<|endoftext|>",
    " the",
]
TEXTS = [
    *(
        None,
        "",
        "",
        " ",
        "a <|endoftext|> b<|endoftext|><|endoftext|>",
        "a" * 20_001,
        " " * 3000 + "x",
    ),
    *(generate_text(1, 10_000), generate_text(2, 4000).replace(" ", "")),
    *(
        "".join(random.Random(seed).choices(_TEXT_FRAGMENTS, k=40))
        for seed in range(200)
    ),
]


def test_rank_queue_pops_buckets_in_ascending_rank_order():
    ranks = np.array([69_999, 256, 0, NO_RANK, 255, 256, 4000])
    queue = RankQueue(70_000)
    queue.push(ranks, np.arange(7))
    popped = [
        (rank, sorted(positions)) for rank, positions in (queue.pop() for _ in range(5))
    ]
    assert (
        popped == [(0, [2]), (255, [4]), (256, [1, 5]), (4000, [6]), (69_999, [0])]
        and not queue.root
    )


@pytest.mark.parametrize("seed", range(10))
def test_merging_matches_tiktoken_when_long_tokens_outrank_their_parts(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30)
    )
    ranks = BYTE_VOCAB | {token: rank for rank, token in enumerate(tokens, 256)}
    reference = tiktoken.Encoding(
        "shuffled", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    pretokens = [
        "".join(rng.choices("ab", [seed + 1, 3], k=rng.randint(6, 40)))
        for _ in range(60)
    ]
    merged = (
        BytePairCodec(ranks)
        .merger()
        .merge(*from_binary_array(pa.array(pretokens), np.uint8))
    )
    assert to_list_array(*merged).to_pylist() == list(
        map(reference.encode_ordinary, pretokens)
    )


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_every_code_point(kind):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    reference = tiktoken.Encoding(
        "bytes", pat_str=kind, mergeable_ranks=BYTE_VOCAB, special_tokens={}
    )
    assert set(make_pretokenizer(kind)(all_chars)) == set(
        bytes(reference.encode_ordinary(all_chars)).decode()
    )


def test_token_ids_match_tiktoken_and_decode_to_original_text(spark):
    path = vocabulary_path(ENCODING_VOCABULARY)
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())
    }
    reference = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    codec = BytePairCodec.load(spark, path)
    encoded_df = make_documents_df(spark, enumerate(TEXTS)).withColumn(
        "ids", codec.encode("text")
    )
    rows = encoded_df.select(
        "text", "ids", codec.decode("ids"), codec.round_trip("text", packed=True)
    ).collect()
    assert len(rows) == len(TEXTS)
    for text, ids, decoded, round_trip in rows:
        assert (
            ids
            == np.frombuffer(round_trip.ids, "<u4").tolist()
            == reference.encode_ordinary(text or "")
        )
        assert decoded == round_trip.decoded == (text or "").encode()


def test_unknown_ids_decode_to_null(spark):
    ids_df = create_local_df(
        spark,
        [([104, 105],), ([],), (None,), ([104, 256],), ([-1],), ([None],)],
        "ids array<int>",
    )
    decoded_df = ids_df.select(BytePairCodec(BYTE_VOCAB).decode("ids"))
    assert [row[0] for row in decoded_df.collect()] == [
        b"hi",
        b"",
        b"",
        None,
        None,
        None,
    ]


def test_token_counts_match_tokenizers_library(spark):
    path = vocabulary_path(COUNTING_VOCABULARY)
    reference = Tokenizer.from_file(path)
    count_col = TokenCounter.load(spark, path).count("text")
    actual = dict(
        make_documents_df(spark, enumerate(TEXTS)).select("doc_id", count_col).collect()
    )
    assert actual == {
        doc_id: len(reference.encode(text or "", add_special_tokens=False))
        for doc_id, text in enumerate(TEXTS)
    }
    assert make_documents_df(spark, []).select(count_col).collect() == []


def test_whole_token_lookup_excludes_tokens_unreachable_by_merging(spark):
    counter = TokenCounter(
        BYTE_VOCAB | {b"ab": 256, b"bc": 257, b"abc": 258},
        [(b"b", b"c"), (b"a", b"b"), (b"ab", b"c")],
    )
    assert counter.whole_tokens.to_pylist() == [*BYTE_VOCAB, b"ab", b"bc"]
    assert spark.range(1).select(counter.count(lit("abc"))).first()[0] == 2


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(InvalidDataError, match="plain byte-level"):
        TokenCounter.load(spark, vocabulary_path("word_bpe_49k.json"))
