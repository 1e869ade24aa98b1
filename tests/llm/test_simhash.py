"""Tests for SimHash fingerprints and near-duplicate groups against reference implementations."""

import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from tallyloom.llm.queries import text_duplicates
from tallyloom.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    build_fingerprint_edges,
)
from tallyloom.llm.tables import read_corpus
from tallyloom.sources.local import create_local_df
from tests.llm.support import (
    generate_text,
    reference_connected_components,
    table,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints: list[int], max_distance: int) -> list[int]:
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return reference_connected_components(len(fingerprints), edges)


def test_fingerprints_match_reference_for_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "ÄB  c\x0bd",
        "a b c d",
        "a b c d e",
        "a\xa0b\x1cc\x85d e",
        "x y " * 40_000,
    ]
    result_df = table(spark, "documents", enumerate(texts)).select(
        "doc_id", fingerprint("text")
    )
    assert [value % 2**64 for _, value in to_sorted_rows(result_df)] == list(
        map(plain_fingerprint, texts)
    )


def test_sample_corpus_groups_match_all_pairs_reference(spark, sample_dir):
    doc_ids, texts = zip(
        *to_sorted_rows(read_corpus(spark, sample_dir, "documents"), "doc_id", "text")
    )
    fingerprints = list(map(plain_fingerprint, texts))
    expected = [
        (doc_id, f"{value:016x}", doc_ids[group])
        for doc_id, value, group in zip(
            doc_ids, fingerprints, reference_groups(fingerprints, 4)
        )
    ]
    assert to_sorted_rows(text_duplicates(spark, sample_dir)) == expected


@pytest.mark.parametrize(("distance", "block_rows"), [(4, 32), (3, 1_024), (1, 1_024)])
def test_fingerprint_edges_preserve_connected_components(spark, distance, block_rows):
    rng, fingerprints = Random(distance), set()

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for centre in [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(300)]]:
        fingerprints |= {
            centre,
            flip_random_bits(centre, distance),
            flip_random_bits(centre, distance + 1),
        }
    fingerprints |= {flip_random_bits(centre, rng.randint(1, 5)) for _ in range(400)}
    nodes = sorted(value - 2**63 for value in fingerprints)
    edges_df = build_fingerprint_edges(
        create_local_df(spark, zip(nodes), "node bigint"), distance, block_rows
    ).distinct()
    index_by_node = {node: index for index, node in enumerate(nodes)}
    edges = [
        (index_by_node[node], index_by_node[root])
        for node, root in to_sorted_rows(edges_df)
    ]
    assert reference_connected_components(len(nodes), edges) == reference_groups(
        nodes, distance
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rng = Random(0)
    long_text, short_text_a, short_text_b, null_id_text = (
        generate_text(rng, word_count) for word_count in (3_000, 40, 40, 40)
    )
    rows = [
        (5, long_text),
        (3, f"{long_text} extra"),
        (None, long_text),
        (7, short_text_a),
        (7, short_text_a),
        (7, short_text_b),
    ]
    rows += [(None, null_id_text), (None, null_id_text), (9, None), (8, "")]
    documents_df = with_conflicting_columns(table(spark, "documents", rows))
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = {
        (3, f"{long_text} extra"),
        (7, short_text_a),
        (7, short_text_b),
        (None, null_id_text),
        (8, ""),
    }
    actual = to_sorted_rows(deduplicated_df, "doc_id", "text")
    assert len(actual) == len(expected) and set(actual) == expected
