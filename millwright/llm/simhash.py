"""Detect near-duplicate documents with SimHash, linking 64-bit fingerprints within a small Hamming distance.

Only fingerprints are shuffled, and they are deduplicated before the search. Two close fingerprints must match on some
blocks of bits, so they are bucketed by each combination of blocks, and each bucket is searched with `gray_index`.
The search has no false negatives.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from millwright.checkpoint import checkpoint_with_metrics
from millwright.llm.batches import (
    get_string_buffers,
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
    iter_text_slices,
    rebatch_by_group,
)
from millwright.llm.frames import (
    alias_columns,
    limit_arrow_batch_size,
    unnest_row,
    row_hash,
    nest_row,
    hash_128,
)
from millwright.llm.gray_index import build_spanning_forest
from millwright.llm.linking import assign_tiles, partition_by_tile, with_component_id
from millwright.llm.words import NON_WHITESPACE, split_words

BITS = 64
SLICE_ROWS = 16_384
# Require more matching blocks once uniformly distributed fingerprints would exceed this many rows per bucket (cell).
CELL_ROWS = 4096

_MOST_AGREEING_BLOCKS = 3
_SHINGLES_PER_STEP = 2**16
_TEXTS_PER_STEP = 1024
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def fingerprint(text: Column, shingle_words: int = 4, seed: int = 42) -> Column:
    """Compute the SimHash as a long, setting each bit that is set in over half of the text's XXH64 shingle hashes.

    Text is split on ASCII whitespace, A-Z is lower-cased, and each shingle's words are joined by a space. A text with
    fewer than `shingle_words` words forms a single shingle. Null text or text with no words gets fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[start : start + _TEXTS_PER_STEP]
            for start in range(0, len(texts), _TEXTS_PER_STEP)
        )
        hashed_slices = (
            _hash_shingles(chunk[row_slice], shingle_words, seed)
            for chunk in chunks
            for row_slice in iter_text_slices(chunk)
        )
        return pa.array(
            np.concatenate(
                [
                    _majority_bits(*hashes_and_counts)
                    for hashes_and_counts in hashed_slices
                ]
            )
        )

    return simhash(text)


def find_simhash_groups(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4, seed: int = 42
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum `doc_id` in its connected component.

    Texts are never truncated. Null and empty texts get fingerprint 0 and are linked like any other. Every row is
    returned, including duplicates. `component_id` is null only if every `doc_id` in the component is null. Other
    columns are ignored, and empty input produces an empty result.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint(col("text"), shingle_words, seed).alias("fingerprint")
    )
    return _with_components(fingerprints, "doc_id", max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4, seed: int = 42
) -> DataFrame:
    """Deduplicate documents, keeping one row with the minimum `doc_id` per group from `find_simhash_groups`.

    All columns are preserved. A null `doc_id` sorts last, and ties are broken by a row hash. All rows without words
    belong to the same group.
    """
    join_keys = hash_128("doc_id", "text")
    sort_key = struct(
        isnull("doc_id").alias("is_last"), "doc_id", *alias_columns(join_keys)
    )
    fingerprints = docs.select(
        sort_key.alias("rank"),
        fingerprint(col("text"), shingle_words, seed).alias("fingerprint"),
    )
    key_stats = _with_components(fingerprints, "rank", max_distance).groupBy(
        "rank.high", "rank.low"
    )
    key_stats = key_stats.agg(
        expr("count(*) AS copies"), expr("any(rank <=> component_id) AS is_first")
    )
    duplicate_keys = checkpoint_with_metrics(
        key_stats.where("copies > 1 OR NOT is_first"), repeated=count_if("is_first")
    )

    keyed = nest_row(docs, tie=row_hash(docs), **join_keys)
    deduplicated = keyed.join(
        duplicate_keys.lookup(), [*join_keys], "left_anti"
    ).select("row")
    if duplicate_keys.facts["repeated"]:
        exact_duplicates = keyed.join(
            duplicate_keys.lookup().where("is_first"), [*join_keys], "left_semi"
        )
        row_number = F.row_number().over(Window.partitionBy(*join_keys).orderBy("tie"))
        deduplicated = deduplicated.union(
            exact_duplicates.withColumn("number", row_number)
            .where("number = 1")
            .select("row")
        )
    return unnest_row(deduplicated)


def choose_block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Choose bit masks so that every pair within `max_distance` matches under at least one, and few other pairs do."""
    for num_matching_blocks in range(1, _MOST_AGREEING_BLOCKS + 1):
        bit_offsets = (
            np.linspace(0, BITS, max_distance + num_matching_blocks + 1)
            .astype(int)
            .tolist()
        )
        masks = [
            sum(block_masks)
            for block_masks in combinations(
                [2**high - 2**low for low, high in pairwise(bit_offsets)],
                num_matching_blocks,
            )
        ]
        if num_fingerprints <= CELL_ROWS * 2 ** min(mask.bit_count() for mask in masks):
            break
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _with_components(
    fingerprints: DataFrame, name: str, max_distance: int
) -> DataFrame:
    """Add `component_id`, the minimum value of column `name` in each connected component of fingerprints."""
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}.")
    fingerprints = checkpoint_with_metrics(limit_arrow_batch_size(fingerprints)).frame
    nodes = checkpoint_with_metrics(
        fingerprints.groupBy(col("fingerprint").alias("node")).agg(
            F.min(name).alias("least_id")
        )
    )
    masks = choose_block_masks(nodes.rows, max_distance)
    bucket_keys = array(
        *(xxhash64(lit(mask), col("node").bitwiseAND(mask)) for mask in masks)
    )
    tiles = assign_tiles(
        nodes.frame.select("node", explode(bucket_keys).alias("cell")),
        ["cell"],
        SLICE_ROWS,
        SLICE_ROWS,
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, ["cell", "tile"]):
            endpoints = build_spanning_forest(
                batch["node"].to_numpy().view(np.uint64),
                offsets_to_segment_ids(offsets),
                max_distance,
            )
            yield pa.record_batch(
                [codes.view(np.int64) for codes in endpoints], ["node", "root"]
            )

    edges = checkpoint_with_metrics(
        partition_by_tile(tiles, ["cell"]).mapInArrow(
            find_edges, "node long, root long"
        )
    )
    components = with_component_id(nodes.frame, edges.frame).selectExpr(
        "node AS fingerprint", "component_id"
    )
    return fingerprints.join(
        checkpoint_with_metrics(components).lookup(), "fingerprint"
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the shingle count per text. Each shingle is a slice of the space-joined words."""
    words = split_words(texts, NON_WHITESPACE)
    all_words = pa.LargeListArray.from_arrays(
        [0, len(words.values)], pc.ascii_lower(words.values)
    )
    joined = (
        pc.binary_join(all_words, pa.scalar(" ", pa.large_string()))[0]
        .as_buffer()
        .to_pybytes()
    )
    word_starts = get_string_buffers(words.values)[1] + np.arange(len(words.values) + 1)

    word_counts = np.diff(words.offsets)
    shingle_sizes = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_sizes + 1, 0)
    first_word_idx = expand_ranges(words.offsets[:-1], shingle_counts)
    starts = word_starts[first_word_idx]
    stops = word_starts[first_word_idx + np.repeat(shingle_sizes, shingle_counts)] - 1
    hashes = np.empty(len(starts), "<u8")
    for chunk_start in range(0, len(hashes), _SHINGLES_PER_STEP):
        chunk = slice(chunk_start, chunk_start + _SHINGLES_PER_STEP)
        shingles = [
            joined[start:stop]
            for start, stop in zip(starts[chunk].tolist(), stops[chunk].tolist())
        ]
        hashes[chunk] = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(seed)), np.uint64, len(shingles)
        )
    return hashes, shingle_counts


def _majority_bits(hashes: np.ndarray, shingle_counts: np.ndarray) -> np.ndarray:
    """Combine each text's shingle hashes into a fingerprint by bitwise majority vote.

    Building per-text byte histograms first takes 8 passes over the hashes, whereas counting bits would take 64.
    """
    histogram_offsets = 256 * offsets_to_segment_ids(lengths_to_offsets(shingle_counts))
    byte_columns = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = [
        np.bincount(
            histogram_offsets + byte_values, minlength=256 * len(shingle_counts)
        )
        for byte_values in byte_columns
    ]
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
