"""Near-duplicate detection for embeddings: multi-index Hamming retrieval followed by exact cosine verification.

A `quantiser` encodes each distinct vector as a binary code, and each substring of the code is its bucket key in one
hash table. Two vectors become a candidate pair in the first table where they collide, provided their full codes are
close in Hamming distance. The tables store only a 64-bit sketch of each code. The full code is joined in only for
buckets where the sketch has a neighbour, and the vector only for buckets where the full code has a candidate.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    first,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from millwright.checkpoint import checkpoint_with_metrics
from millwright.functions.values import null_to_zero
from millwright.llm.batches import get_string_buffers, rebatch_by_group
from millwright.llm.frames import bounded_sample, named, hash_128
from millwright.llm.linking import (
    assign_tiles,
    iter_tile_pairs,
    merged,
    partition_by_tile,
    with_component_id,
)
from millwright.llm.quantiser import Quantiser, fit_quantiser
from millwright.llm.vectors import is_finite_vector, vectors_to_matrix, normalise_rows

LEAST_SLICE_ROWS = 32
MOST_SLICE_ROWS = 2048

_BUCKET = ["scope", "table", "key"]
_DIGEST = ["high", "low"]
_VALUES_PER_STEP = 2**21


def find_near_duplicate_vectors(
    rows: DataFrame,
    *,
    threshold: float = 0.98,
    within: str | None = None,
    recall: float = 0.999,
    sample_rows: int = 4096,
) -> DataFrame:
    """Cluster near-duplicate vectors and return `vec_id`, `n_links`, `component_id` and `kept` for each row.

    `component_id` is the minimum `vec_id` in the row's connected component, and `kept` flags the row with that ID.

    Two `embedding` values are linked if they are retrieved as candidates and their double-precision cosine similarity
    is at least `threshold`. Identical vectors are always linked, including those of duplicate rows, and shorter vectors
    are zero-padded. Vectors that are null, empty or all zeros, or contain a null or non-finite element, are never
    linked. A null `vec_id` never identifies a component; its row is kept only if its `component_id` is also null. Other
    columns are ignored, and empty input produces empty output.

    Args:
        within: A column that must be equal and non-null in both rows for them to be linked.
        recall: The target probability of retrieving a pair exactly at the threshold. It is higher for closer pairs.
        sample_rows: The maximum number of distinct vectors used to fit the quantiser. All vectors are indexed.
    """
    scope = named(within).cast("string") if within else lit("")
    is_valid = (
        scope.isNotNull()
        & is_finite_vector("embedding")
        & exists("embedding", lambda value: value != 0)
    )
    hash_cols = [
        when(is_valid, hash_col).alias(name)
        for name, hash_col in hash_128(scope, "embedding").items()
    ]
    hashed_df = rows.select(
        col("vec_id").cast("long"), "embedding", scope.alias("scope"), *hash_cols
    )

    first_value_aggs = [first(name).alias(name) for name in ("scope", "embedding")]
    distinct_vectors = hashed_df.where(isnotnull("high")).groupBy(*_DIGEST)
    distinct_vectors = distinct_vectors.agg(
        *first_value_aggs, count("*").alias("copies"), F.min("vec_id").alias("least_id")
    )
    nodes = checkpoint_with_metrics(
        distinct_vectors.withColumn("node", monotonically_increasing_id()),
        width=F.max(size("embedding")),
    )
    sample = (
        bounded_sample(nodes, "high", sample_rows)
        .select("embedding")
        .toArrow()["embedding"]
    )
    quantiser = fit_quantiser(
        normalise_rows(vectors_to_matrix(sample, nodes.facts["width"] or 1)),
        nodes.rows,
        threshold,
        recall,
    )

    links_df = checkpoint_with_metrics(
        _find_links(nodes.frame, quantiser, threshold)
    ).frame
    degrees_df = links_df.groupBy("node").agg(F.sum("partners").alias("partners"))
    components_df = with_component_id(
        nodes.frame, links_df.where("node != root").select("node", "root")
    )
    n_links = col("copies") - 1 + null_to_zero("partners")
    node_results = checkpoint_with_metrics(
        components_df.join(degrees_df, "node", "left").select(
            *_DIGEST, n_links.alias("n_links"), "component_id"
        )
    )

    joined_df = hashed_df.join(node_results.lookup(), _DIGEST, "left")
    filled_df = joined_df.withColumns(
        {
            "n_links": null_to_zero("n_links"),
            "component_id": coalesce("component_id", "vec_id"),
        }
    )
    return filled_df.selectExpr(
        "vec_id", "n_links", "component_id", "vec_id <=> component_id AS kept"
    )


def _find_links(
    nodes_df: DataFrame, quantiser: Quantiser, threshold: float
) -> DataFrame:
    """Return one row per linked node and tile, with its local `root` and its count of linked rows, `partners`."""

    @arrow_udf("code binary, sketch long")
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        unit_vectors = normalise_rows(vectors_to_matrix(vectors, len(quantiser.mean)))
        codes = pa.array(
            [code.tobytes() for code in quantiser.encode(unit_vectors)], pa.binary()
        )
        return pa.StructArray.from_arrays(
            [codes, quantiser.sketch(unit_vectors).view(np.int64)], ["code", "sketch"]
        )

    encoded_df = checkpoint_with_metrics(
        nodes_df.withColumn("bits", encode_vectors("embedding")).select(
            "node", "scope", "bits.*"
        )
    ).frame
    all_buckets_df = _explode_to_buckets(
        encoded_df, sequence(lit(0), lit(quantiser.tables - 1)), quantiser
    )
    candidate_tables = checkpoint_with_metrics(
        _find_candidate_tables(all_buckets_df, quantiser.sketch_radius)
    )
    bucketed_df = _explode_to_buckets(
        encoded_df.join(candidate_tables.lookup(), "node"), col("tables"), quantiser
    ).select("node", "code", *_BUCKET)
    candidates_df = _map_tiles(
        bucketed_df, partial(_retrieve_candidates, quantiser), bucketed_df.schema
    ).distinct()
    candidate_vectors_df = checkpoint_with_metrics(
        candidates_df.join(nodes_df.select("node", "embedding", "copies"), "node")
    ).frame
    return _map_tiles(
        candidate_vectors_df,
        partial(_rerank_candidates, quantiser, threshold),
        "node long, root long, partners long",
    )


def _explode_to_buckets(
    encoded_df: DataFrame, tables: Column, quantiser: Quantiser
) -> DataFrame:
    """Explode `tables` into one row per `table` and add the bucket `key` for that table."""
    key_bytes = quantiser.key_type.itemsize
    key = substring("code", col("table") * key_bytes + 1, key_bytes)
    return encoded_df.withColumn("table", explode(tables)).withColumn("key", key)


def _find_candidate_tables(bucketed_df: DataFrame, sketch_radius: int) -> DataFrame:
    """Return the `tables` in which each node shares a bucket with another sketch within `sketch_radius`.

    Large buckets bypass this filter and are searched later in tiles.
    """
    entries_df = bucketed_df.select(
        xxhash64(*_BUCKET).alias("bucket"), "node", "table", "sketch"
    )
    large_buckets_df = checkpoint_with_metrics(
        entries_df.groupBy("bucket").count().where(col("count") > LEAST_SLICE_ROWS)
    ).lookup("bucket")
    small_bucket_entries_df = entries_df.join(
        large_buckets_df, "bucket", "left_anti"
    ).repartition("bucket")
    small_buckets_df = small_bucket_entries_df.groupBy("bucket").agg(
        collect_list(struct(*entries_df.columns)).alias("members")
    )

    def has_neighbour(member: Column) -> Column:
        distances = transform(
            "members.sketch",
            lambda other: bit_count(other.bitwiseXOR(member["sketch"])),
        )
        return size(F.filter(distances, lambda distance: distance <= sketch_radius)) > 1

    matched_df = small_buckets_df.where(size("members") > 1).select(
        inline(F.filter("members", has_neighbour))
    )
    candidates_df = matched_df.unionByName(
        entries_df.join(large_buckets_df, "bucket", "left_semi")
    )
    return candidates_df.groupBy("node").agg(collect_set("table").alias("tables"))


def _map_tiles(
    bucketed_df: DataFrame, func: Callable, schema: StructType | str
) -> DataFrame:
    tiles_df = assign_tiles(bucketed_df, _BUCKET, LEAST_SLICE_ROWS, MOST_SLICE_ROWS)
    return partition_by_tile(tiles_df, _BUCKET).mapInArrow(func, schema)


def _iter_candidate_pairs(
    rows: pa.RecordBatch, offsets: np.ndarray, quantiser: Quantiser
) -> Iterator[tuple[np.ndarray, ...]]:
    codes = (
        get_string_buffers(rows["code"])[0]
        .view(quantiser.key_type)
        .reshape(rows.num_rows, quantiser.tables)
    )
    table_ids = rows["table"].to_numpy()
    max_pairs = _VALUES_PER_STEP // max(len(quantiser.mean), quantiser.tables)
    for left, right in iter_tile_pairs(offsets, rows["side"].to_numpy(), max_pairs):
        diff_bits = codes[left] ^ codes[right]
        first_collisions = np.flatnonzero(
            (diff_bits == 0).argmax(axis=1) == table_ids[left]
        )
        candidates = first_collisions[
            np.bitwise_count(diff_bits[first_collisions]).sum(axis=1)
            <= quantiser.radius
        ]
        yield left[candidates], right[candidates]


def _retrieve_candidates(
    quantiser: Quantiser, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, [*_BUCKET, "tile"]):
        has_candidate = np.zeros(batch.num_rows, bool)
        for left, right in _iter_candidate_pairs(batch, offsets, quantiser):
            has_candidate[left] = has_candidate[right] = True
        yield batch.drop_columns(["tile", "side"]).filter(has_candidate)


def _rerank_candidates(
    quantiser: Quantiser, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, [*_BUCKET, "tile"]):
        unit_vectors = normalise_rows(
            vectors_to_matrix(batch["embedding"], len(quantiser.mean))
        )
        node_ids = batch["node"].to_numpy()
        copy_counts = batch["copies"].to_numpy()
        roots = np.arange(batch.num_rows)
        link_counts = np.zeros(batch.num_rows, np.int64)
        for left, right in _iter_candidate_pairs(batch, offsets, quantiser):
            is_match = (
                np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right])
                >= threshold
            )
            left, right = left[is_match], right[is_match]
            np.add.at(link_counts, left, copy_counts[right])
            np.add.at(link_counts, right, copy_counts[left])
            roots = merged(roots, left, right)
        yield pa.record_batch(
            {"node": node_ids, "root": node_ids[roots], "partners": link_counts}
        ).filter(link_counts > 0)
