"""Near-duplicate text detection with SimHash, bucketed by the anchor points of a covering code.

Each fingerprint's primary bucket is its nearest anchor. It is replicated to all anchors within the
covering radius plus the distance threshold, so it is compared with each neighbour in that
neighbour's primary bucket (Afrati et al., "Fuzzy joins using MapReduce", ICDE 2012).

The anchors are the codewords of the perfect (31, 26) Hamming code, whose covering radius is 1. The
code is applied to each half of the fingerprint, and the threshold is split between the halves: two
fingerprints within 4 bits differ in at most 2 bits of the first half or at most 1 of the second.
The average replication factor is 171, versus over 100,000 for a single code over all bits. Every
pair within the threshold is found.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyloom.functions.columns import ColumnLike, quoted
from tallyloom.llm.groups import find_component_roots, with_component_min
from tallyloom.llm.tasks import apply_arrow_udf
from tallyloom.llm.tiles import BLOCK_ROWS, Tile, compare_in_buckets
from tallyloom.operators.joins import join_lookup
from tallyloom.sources.local import create_local_df
from tallyloom.sources.scratch import materialize

SHINGLE_WORDS, MAX_DISTANCE = 4, 4

_SEED = 42
_CODE_BITS = 31
_PARITY_CHECKS = 5
_COVERING_RADIUS = 1
_SHINGLES_PER_BATCH = 2**16 - 1


def fingerprint(text: ColumnLike, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of ``text`` as a signed long.

    A bit is set if it is set in the XXH64 hash of more than half of the text's shingles. Words are
    split on ASCII whitespace, and only A to Z are lowercased. A text with too few words is treated
    as a single shingle. Null texts and texts without words have the fingerprint 0.
    """
    return apply_arrow_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint", text
    )


def find_near_duplicate_texts(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Fingerprints within a Hamming distance of ``max_distance`` are connected, so all texts without
    words share a cluster. ``component_id`` is the smallest id in the connected component, and is null
    only if all its ids are null. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    fingerprints_df = materialize(
        documents.select("doc_id", fingerprint("text", shingle_words).alias("node")),
        "fingerprints",
    )
    clusters_df = _cluster_fingerprints(fingerprints_df, "doc_id", max_distance)
    joined_df = join_lookup(fingerprints_df, clusters_df, "node")
    return joined_df.select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        F.col("group_first").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from :func:`find_near_duplicate_texts`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by text hash,
    then arbitrarily among rows with the same id and text.
    """
    dedup_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    fingerprints_df = documents.select(
        dedup_key.alias("identity"), fingerprint("text", shingle_words).alias("node")
    )
    clusters_df = _cluster_fingerprints(fingerprints_df, "identity", max_distance)
    canonical_keys_df = clusters_df.filter(
        F.col("first") == F.col("group_first")
    ).select(F.col("first").alias("identity"))

    # Spark also applies the window group limit before the shuffle, and the join reuses that shuffle.
    keyed_df = documents.select(
        dedup_key.alias("identity"),
        F.struct(*map(quoted, documents.columns)).alias("row"),
    )
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    deduplicated_df = keyed_df.withColumn("copy_number", row_number).filter(
        F.col("copy_number") == 1
    )
    return deduplicated_df.join(
        materialize(canonical_keys_df, "kept-documents"), "identity"
    ).select("row.*")


def build_fingerprint_edges(
    nodes_df: DataFrame, max_distance: int = MAX_DISTANCE, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Build edges between the distinct fingerprints in ``node``.

    The edges give the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("the distance between near duplicates is from 0 to 7 bits")
    spark = nodes_df.sparkSession
    halves = F.array(
        *[
            F.shiftrightunsigned("node", shift).bitwiseAND(2**_CODE_BITS - 1)
            for shift in (0, 32)
        ]
    )
    replicated_df = (
        nodes_df.repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "node"
        )
        .select("node", F.posexplode(halves).alias("half", "word"))
        .withColumn("syndrome", _syndrome(F.col("word")))
        .join(
            F.broadcast(_build_anchor_flip_masks(spark, max_distance)),
            ["half", "syndrome"],
        )
        .select(
            (F.col("word").bitwiseXOR(F.col("flips")) * 2 + F.col("half")).alias(
                "anchor"
            ),
            "node",
            "host",
        )
    )
    compare = partial(_compare_at_anchors, max_distance=max_distance)
    return compare_in_buckets(
        replicated_df, ["anchor"], compare, "node bigint, root bigint", block_rows
    )


def _cluster_fingerprints(
    fingerprints_df: DataFrame, id_col: str, max_distance: int
) -> DataFrame:
    """Return one row per distinct fingerprint, with the minimum ``id_col`` for that fingerprint and for its cluster."""
    nodes_df = materialize(
        fingerprints_df.groupBy("node").agg(F.min(id_col).alias("first")),
        "distinct-fingerprints",
    )
    return with_component_min(
        nodes_df, build_fingerprint_edges(nodes_df.select("node"), max_distance)
    )


def _syndrome(word: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the 1-based positions of the set bits, which is 0 for codewords."""
    masks = [
        sum(1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> check & 1)
        for check in range(_PARITY_CHECKS)
    ]
    return reduce(
        add,
        [
            F.bit_count(word.bitwiseAND(mask)) % 2 * 2**check
            for check, mask in enumerate(masks)
        ],
    )


def _build_anchor_flip_masks(spark: SparkSession, max_distance: int) -> DataFrame:
    """Build a lookup, by syndrome, of the XOR masks that map a word to each anchor in range (at most 73,000 rows)."""
    thresholds = max_distance // 2, (max_distance - 1) // 2
    mask_rows = [
        (
            half,
            reduce(xor, [bit + 1 for bit in bits], 0),
            sum(1 << bit for bit in bits),
            num_flips <= _COVERING_RADIUS,
        )
        for half, threshold in enumerate(thresholds)
        if threshold >= 0
        for num_flips in range(_COVERING_RADIUS + threshold + 1)
        for bits in combinations(range(_CODE_BITS), num_flips)
    ]
    return create_local_df(
        spark, mask_rows, "half int, syndrome int, flips bigint, host boolean"
    )


def _compare_at_anchors(
    batch: pa.RecordBatch, tiles: Iterator[Tile], max_distance: int
) -> pa.RecordBatch:
    nodes = batch["node"].to_numpy()
    fingerprints = nodes.view(np.uint64)
    roots = nodes.copy()
    for tile in tiles:
        tile_fingerprints = fingerprints[tile.rows]
        distances = np.bitwise_count(
            tile_fingerprints[tile.hosts, None] ^ tile_fingerprints[tile.guests]
        )
        adjacency = (distances > 0) & (distances <= max_distance)
        if adjacency.any():
            roots[tile.rows] = find_component_roots(nodes[tile.rows], tile, adjacency)
    non_root_mask = roots != nodes
    return pa.record_batch({"node": nodes[non_root_mask], "root": roots[non_root_mask]})


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(
        texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ):
        words = text.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*[islice(words, start, None) for start in range(width)])
        )
        hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
        bit_counts = np.zeros(64, np.int64)
        while len(
            hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")
        ):
            bit_counts += (
                np.unpackbits(hash_batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
        fingerprint_bits[row] = 2 * bit_counts > len(words) - width + 1
    return pa.array(np.packbits(fingerprint_bits).view("<i8"))
