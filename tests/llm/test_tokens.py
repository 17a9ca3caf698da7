"""Tests for token counting and sequence packing against the ``tokenizers`` library."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowtide.llm.bpe import load_tokenizer, read_tokenizer
from rowtide.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_bins,
    pack_conversations,
    pack_documents,
)
from rowtide.llm.queries import (
    document_token_counts,
    packed_conversations,
    packed_documents,
)
from rowtide.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sort_nulls_first,
    generate_text,
    read_table_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import frame

TOKENIZER_JSON = read_tokenizer()
REFERENCE_TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\xa0 \x1c'stdm1!é中",
    "'ll",
    "re",
    "ve",
    "  ",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
).map("".join)


def ids_of(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def group_rows(rows, key, order):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[order]):
        groups[row[key]].append(row)
    return groups


def assert_within_limits(pieces, limits):
    for sequence_pieces in group_rows(pieces, "sequence_id", "offset").values():
        end_offsets = np.cumsum([piece.length for piece in sequence_pieces])
        assert [piece.offset for piece in sequence_pieces] == [0, *end_offsets[:-1]]
        assert (
            end_offsets[-1] <= limits.tokens and len(sequence_pieces) <= limits.segments
        )
        assert (
            sum(piece.asDict().get("loss_tokens", 0) for piece in sequence_pieces)
            <= limits.loss_tokens
        )


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(st.lists(TEXTS, max_size=4))
def test_pre_tokenization_and_encoding_match_reference(texts):
    tokenizer = load_tokenizer(TOKENIZER_JSON)
    batch = pa.array(texts, pa.string())
    ids, lengths = tokenizer.encode(batch)
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths))[:-1]] == list(
        map(ids_of, texts)
    )
    for text, count in zip(texts, tokenizer.pre_tokens(batch).lengths):
        assert "<|endoftext|>" in text or count == len(
            REFERENCE_TOKENIZER.pre_tokenizer.pre_tokenize_str(text)
        )


def test_rejects_unsupported_pre_tokenizer(tmp_path):
    unsupported_tokenizer = Tokenizer.from_str(TOKENIZER_JSON)
    unsupported_tokenizer.pre_tokenizer.add_prefix_space = True
    unsupported_tokenizer.save(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(str(tmp_path / "other.json"))


def test_sample_token_counts_match_reference(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (i, len(text.encode()), n := len(ids_of(text)), n > 512) for i, text in rows
    ]
    assert collect_sorted_tuples(document_token_counts(spark, sample_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 300])
def test_edge_case_token_counts_are_independent_of_broadcast_size(
    spark, broadcast_bytes
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 50_000), "ab" * 20_000]),
        (3, "one"),
        (3, "other"),
    ]
    rows += [(None, "no id"), (None, "no id"), (None, None)]
    input_df = with_conflicting_columns(documents(spark, rows))
    expected = [
        (doc_id, len((text or "").encode()), len(ids_of(text))) for doc_id, text in rows
    ]
    assert collect_sorted_tuples(
        count_tokens(input_df, broadcast_bytes=broadcast_bytes)
    ) == sort_nulls_first(expected)


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, [])).count() == 0
    assert pack_documents(documents(spark, [])).count() == 0
    assert (
        pack_conversations(
            frame(spark, [], "conv_id long, turn long, role string, text string")
        ).count()
        == 0
    )


def test_sample_packing_preserves_all_tokens_with_little_padding(spark, sample_dir):
    pieces = packed_documents(spark, sample_dir).collect()
    assert_within_limits(pieces, SequenceLimits())
    pieces_by_doc = group_rows(pieces, "doc_id", "start")
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        ids = np.array([*ids_of(text), 0], "<u4")
        offset = 0
        for piece in pieces_by_doc[doc_id]:
            assert (piece.start, piece.doc_tokens) == (offset, len(ids))
            assert piece.ids_crc32 == zlib.crc32(ids[offset : offset + piece.length])
            offset += piece.length
        assert offset == len(ids)
    num_sequences = len({piece.sequence_id for piece in pieces})
    assert sum(piece.length for piece in pieces) > 0.99 * 1024 * num_sequences


def test_packing_preserves_edge_case_tokens_regardless_of_partitioning(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 5000), *["same"] * 30]),
        (3, "one"),
        (None, "no id"),
    ]
    limits = SequenceLimits(tokens=48, segments=4, loss_tokens=48)
    pieces_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)), limits, pool_pieces=50
    )
    repacked_df = pack_documents(
        documents(spark, rows[::-1], 1), limits, pool_pieces=50
    )
    assert collect_sorted_tuples(pieces_df) == collect_sorted_tuples(repacked_df)
    assert_within_limits(pieces_df.collect(), limits)

    unpacked_ids = []
    for sequence in assemble_sequences(pieces_df, 48, pad_id=9).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        num_tokens = sum(sequence.segment_lengths)
        padding = 0 if num_tokens.bit_count() == 1 else 48 - num_tokens
        assert (
            ids[num_tokens:] == [9] * padding
            and list(sequence.loss_mask) == [1] * num_tokens + [0] * padding
        )
        unpacked_ids += ids[:num_tokens]
    assert sorted(unpacked_ids) == sorted(
        token for _, text in rows for token in [*ids_of(text), 0]
    )


def test_loss_mask_selects_only_assistant_turns_and_packing_respects_limits(spark):
    # Generate synthetic chat turns.
    rng = random.Random(1)
    roles = ["user", "assistant"]
    turns = [
        (c, t, roles[t % 2], generate_text(c + t, rng.randrange(9)))
        for c in range(40)
        for t in range(c % 5)
    ]
    edge_case_turns = [
        turns[0],
        (50, None, None, None),
        (None, 0, "assistant", generate_text(1, 90)),
    ]
    input_df = frame(
        spark,
        turns[::-1] + edge_case_turns,
        "conv_id long, turn long, role string, text string",
    )
    limits = SequenceLimits(tokens=96, segments=3, loss_tokens=30)
    pieces = pack_conversations(input_df, limits).collect()
    assert_within_limits(pieces, limits)

    expected = defaultdict(list)
    for conv_id, _, role, text in turns + edge_case_turns[1:]:
        expected[conv_id] += [
            (token, role == "assistant") for token in [*ids_of(text), 0]
        ]
    actual = {
        conv_id: [
            pair
            for p in conv_pieces
            for pair in zip(np.frombuffer(p.ids, "<u4"), p.loss_mask)
        ]
        for conv_id, conv_pieces in group_rows(pieces, "conv_id", "start").items()
    }
    assert actual == expected


def test_sample_conversations_are_packed_within_limits(spark, sample_dir):
    pieces = packed_conversations(spark, sample_dir).collect()
    assert_within_limits(pieces, SequenceLimits(2048, 8, 1536))
    assert {(p.conv_id,) for p in pieces} == set(
        read_table_rows(sample_dir, "conversations", "conv_id")
    )


def test_dot_product_heuristic_packs_complementary_items_together():
    token_heavy_item, loss_heavy_item = (4, 1), (1, 4)
    demands = np.array([token_heavy_item] * 6 + [loss_heavy_item] * 6).T
    bins, _ = pack_bins(demands, np.array([10, 10]))
    assert bins.tolist() == [0, 0, 1, 1, 2, 2] * 2
