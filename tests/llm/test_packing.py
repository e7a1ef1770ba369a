"""Test token ids against the reference tokenizer and check that packed sequences respect limits."""

import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from beatledger.llm import queries
from beatledger.llm.packing import (
    ID_TYPE,
    Limits,
    Piece,
    pack_bins,
    pack_sequences,
    reduce_padding,
)
from beatledger.llm.tokens import load_tokenizer
from beatledger.sources.tables import create_small_dataframe
from tests.llm.corpora import query_corpus, documents, random_text


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def plain_ids(tokenizer):
    reference_tokenizer = Tokenizer.from_str(tokenizer.content)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


FRAGMENTS = [
    *"aZ9é' \n\t.\x00\x1c\x85\xa0…日😀",
    "'ll",
    "  ",
    " the",
    "<|endoftext|>",
    "x" * 600,
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text() | st.none())
)
def test_token_ids_match_reference_tokenizer(tokenizer, plain_ids, texts):
    assert tokenizer.is_ranked
    encoded = tokenizer.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in encoded] == list(map(plain_ids, texts))


def test_unicode_splitting_matches_reference_tokenizer(tokenizer, plain_ids):
    texts = [f"a{char}'s 1{char}. {char} b" for char in map(chr, range(0xA000))]
    encoded = tokenizer.encode(pa.array(texts))
    assert [ids.tolist() for ids in encoded] == list(map(plain_ids, texts))


def test_chunked_encoding_of_long_text_with_emoji_matches_reference(
    tokenizer, plain_ids
):
    text = f"😀 {random_text(random.Random(1), 60_000)}"
    assert tokenizer.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_unranked_tokenizer_falls_back_to_standard_encoding():
    tokenizer = load_tokenizer(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    expected = Tokenizer.from_str(tokenizer.content).encode(
        "Two Words", add_special_tokens=False
    )
    assert not tokenizer.is_ranked
    assert tokenizer.encode(pa.array(["Two Words"]))[0].tolist() == expected.ids


def test_pairs_pieces_with_high_and_low_loss_token_counts():
    pieces = [
        Piece(n, 0, 50, loss_tokens, np.zeros(50))
        for n, loss_tokens in enumerate([45] * 20 + [5] * 20)
    ]
    bins = list(pack_bins(pieces, Limits(tokens=100, segments=8, loss_tokens=50)))
    assert [
        sorted(piece.loss_tokens for piece in bin_pieces) for bin_pieces in bins
    ] == [[5, 45]] * 20


def test_instruction_examples_round_trip_within_limits(spark, plain_ids):
    rng = random.Random(17)
    texts = [
        random_text(rng, num_words)
        for num_words in rng.choices([0, 1, 1, 2, 5, 9, 70], k=1000)
    ]
    rows = list(zip(range(500), texts[::2], texts[1::2]))
    rows += [(500, None, None), (501, "<|endoftext|>", "😀")]
    examples_df = create_small_dataframe(
        spark, rows, "doc_id bigint, question string, text string"
    )
    limits = Limits(tokens=64, segments=5, loss_tokens=40)
    sequences_df = pack_sequences(
        examples_df, limits, "question", end_id=7, pad_id=9, pool_pieces=50
    )
    parts_by_doc = defaultdict(dict)
    loss_token_counts = defaultdict(int)
    for _, ids, pieces in sequences_df.collect():
        ids = np.frombuffer(ids, ID_TYPE).tolist()
        *offsets, num_tokens = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and ids[num_tokens:] == [
            9
        ] * (64 - num_tokens)
        assert len(pieces) <= 5 and sum(piece.loss_tokens for piece in pieces) <= 40
        for piece in pieces:
            parts_by_doc[piece.doc_id][piece.start] = ids[
                piece.offset : piece.offset + piece.length
            ]
            loss_token_counts[piece.doc_id] += piece.loss_tokens
    for doc_id, question, text in rows:
        ids = [
            token for _, part in sorted(parts_by_doc[doc_id].items()) for token in part
        ]
        assert ids == [*plain_ids(question), *plain_ids(text), 7]
        assert loss_token_counts[doc_id] == len(plain_ids(text)) + 1


def test_packs_null_duplicate_and_oversized_rows(spark, plain_ids):
    rows = [
        (None, "a"),
        (1, None),
        (2, "twice"),
        (2, "twice"),
        (3, "long text " * 100_000),
    ]
    pieces = queries.packed_pieces(documents(spark, rows)).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(plain_ids(t)) + 1 for _, t in rows
    )
    assert sum(piece.start == 0 for piece in pieces) == len(rows)


def test_query_packs_every_token_once_with_little_padding(spark, medium_dir, plain_ids):
    texts = query_corpus("SELECT doc_id, text FROM documents", medium_dir)
    ids = {doc_id: np.array([*plain_ids(text), 0], ID_TYPE) for doc_id, text in texts}
    pieces = queries.packing(spark, medium_dir).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        doc_offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : doc_offsets[piece.doc_id]]
        )
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert (
        max(sequence_lengths.values()) == 1024
        and np.mean(list(sequence_lengths.values())) > 0.99 * 1024
    )


def test_examples_over_half_sequence_length_are_split_only_with_max_padding(spark):
    examples_df = documents(
        spark, [(doc_id, " a" * 599) for doc_id in range(100)]
    ).coalesce(1)
    assert pack_sequences(examples_df).count() == 100
    assert pack_sequences(examples_df, max_padding=8).count() == 59


@pytest.mark.parametrize(
    "limits", [Limits(64, 8, 64), Limits(64, 2, 64), Limits(64, 8, 20)]
)
def test_reduce_padding_preserves_tokens_and_respects_limits(limits):
    rng = np.random.default_rng(5)
    pieces = [
        Piece(
            doc_id,
            0,
            size,
            int(rng.integers(min(size, limits.loss_tokens))),
            np.arange(size),
        )
        for doc_id, size in enumerate(rng.integers(30, 50, 200).tolist())
    ]
    bins = list(reduce_padding(pack_bins(pieces, limits), limits, max_padding=0))
    assert len(bins) < len(list(pack_bins(pieces, limits)))
    assert all(
        (np.sum([piece.demand for piece in bin_pieces], axis=0) <= limits).all()
        for bin_pieces in bins
    )
    packed_pieces = sorted(
        (piece for bin_pieces in bins for piece in bin_pieces),
        key=lambda piece: piece[:2],
    )
    assert all(piece.ids[0] == piece.start for piece in packed_pieces)

    def flatten_tokens(input_pieces: list[Piece]) -> list[tuple]:
        return [
            (piece.doc_id, token, index >= len(piece.ids) - piece.loss_tokens)
            for piece in input_pieces
            for index, token in enumerate(piece.ids.tolist())
        ]

    assert flatten_tokens(packed_pieces) == flatten_tokens(pieces)
