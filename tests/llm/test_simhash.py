"""Tests for SimHash grouping against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from rowtide.llm.queries import near_duplicate_groups
from rowtide.llm.simhash import drop_near_duplicates, fingerprints, group_fingerprints
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
    split_words,
)
from tests.support import frame


def reference_simhash(text):
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & 1).sum() > len(hashes)
    )


def reference_components(simhashes, max_distance):
    component_ids = {}
    for root_id in sorted(simhashes):
        queue = [] if root_id in component_ids else [root_id]
        component_ids.setdefault(root_id, root_id)
        for node in queue:
            neighbours = [
                n
                for n in simhashes
                if (simhashes[n] ^ simhashes[node]).bit_count() <= max_distance
            ]
            queue += [n for n in neighbours if n not in component_ids]
            component_ids |= dict.fromkeys(neighbours, root_id)
    return component_ids


def signed(value):
    return value - (value >> 63 << 64)


def test_sample_groups_match_brute_force(spark, sample_dir):
    simhashes = {
        i: reference_simhash(text)
        for i, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    }
    expected = [
        (i, f"{simhashes[i]:016x}", component_id)
        for i, component_id in reference_components(simhashes, 4).items()
    ]
    assert collect_sorted_tuples(near_duplicate_groups(spark, sample_dir)) == sorted(
        expected
    )


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b c d e",
        "a " * 99,
        generate_text(1, 100_000),
    ]
    expected = [
        (doc_id, signed(reference_simhash(text))) for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_tuples(fingerprints(documents(spark, texts))) == expected


@pytest.mark.parametrize("distance", [1, 4])
def test_grouping_handles_transitive_matches_and_skewed_segments(spark, distance):
    rng, simhashes = random.Random(distance), []

    def flip_random_bits(value, num_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    for _ in range(60):
        simhashes.append(rng.getrandbits(64))
        for _ in range(8):
            simhashes.append(
                flip_random_bits(simhashes[-1], distance + (rng.random() < 0.2))
            )
    simhashes += [
        flip_random_bits(simhashes[0], rng.randrange(7), range(30, 64))
        for _ in range(300)
    ]
    rng.shuffle(simhashes)
    input_df = frame(
        spark, list(enumerate(map(signed, simhashes))), "doc_id long, fingerprint long"
    )
    groups_df = group_fingerprints(input_df, distance, cell_size=16)
    assert dict(
        collect_sorted_tuples(groups_df, "doc_id", "component_id")
    ) == reference_components(dict(enumerate(simhashes)), distance)


def test_grouping_does_not_broadcast_edges_or_labels(spark):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.maxBroadcastTableSize", "1k")
    base_hashes = [rng.getrandbits(64) for _ in range(200)]
    simhashes = [
        base_hash ^ mask for base_hash in base_hashes for mask in (0, 0xF, 0xFF)
    ]
    input_df = frame(
        session,
        list(enumerate(map(signed, simhashes))),
        "doc_id long, fingerprint long",
    )
    assert collect_sorted_tuples(
        group_fingerprints(input_df), "doc_id", "component_id"
    ) == [(doc_id, doc_id - doc_id % 3) for doc_id in range(600)]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 30)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (9, text.upper()),
        (4, other_text),
        (4, other_text),
    ]
    input_df = with_conflicting_columns(
        documents(spark, [*rows, (7, None), (8, " "), (None, "no id")])
    )
    input_df = input_df.select("text", input_df.colRegex("`(?!text$).*`"))
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "rank", "row") == [
        (doc_id, "kept", "kept") for doc_id in (3, 4, 7)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
