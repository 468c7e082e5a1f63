"""Run each operator with production settings on a corpus: a directory with one `<table>.parquet` per table.

Each query returns a compact summary for auditing a run, with one row per document, vector or piece. Where a query can
be expressed in plain SQL, a DuckDB reference statement follows it, and the tests check that their results match.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    lower,
    lpad,
    octet_length,
    size,
    sort_array,
    transform,
)

from millwright.checkpoint import checkpoint_with_metrics
from millwright.llm.curriculum import Curriculum, round_robin_schedules, plan_mix
from millwright.llm.embedding_dedup import find_near_duplicate_vectors
from millwright.llm.license_templates import BASE_PHRASES, TEMPLATES
from millwright.llm.licenses import scan_licenses
from millwright.llm.line_dedup import drop_repeated_lines
from millwright.llm.packing import pack_documents, explode_pieces
from millwright.llm.search import top_inner_products
from millwright.llm.sharding import make_shard_key, shard_by_bytes
from millwright.llm.simhash import find_simhash_groups
from millwright.llm.toxicity import (
    ClassifierChain,
    score_toxicity,
    train_classifier_chain,
)
from millwright.llm.vectors import is_finite_vector
from millwright.llm.words import word_count
from millwright.sources.snapshot import table_path

TOKENIZER_FILENAME = "word_bpe_49k.json"
PACKING_PARAMS = {"capacity": 4096, "end_id": 2}
SIMHASH_PARAMS = {"shingle_words": 4, "max_distance": 4, "seed": 42}
LINE_DEDUP_PARAMS = {"min_documents": 2, "min_length": 10}
REJECTED_CATEGORIES = ("toxic",)
# Source weights are assigned round-robin and average 5, 2 and 1 over training. The mix shifts towards the heaviest.
CURRICULUM = Curriculum(
    round_robin_schedules((3, 7), (2, 2), (1.5, 0.5)), volume=1.5, max_epochs=2
)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(corpus_dir, name))


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILENAME}"


def train_toxicity_chain(spark: SparkSession, corpus_dir: str) -> ClassifierChain:
    """Train a classifier chain on the corpus's two labels: junk first, then toxic."""
    labels = read_table(spark, corpus_dir, "labels").select(
        "doc_id", (col("quality") == 0).alias("junk"), "toxic"
    )
    return train_classifier_chain(
        read_table(spark, corpus_dir, "documents"), labels, ["junk", "toxic"]
    )


def packed_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's location in the 4096-token sequences and the checksum of its token ids."""
    sequences = pack_documents(
        read_table(spark, corpus_dir, "documents"),
        get_tokenizer_path(tokenizer_dir),
        **PACKING_PARAMS,
    )
    return explode_pieces(sequences).drop("position", "token_ids")


def simhash_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum `doc_id` in its connected component.

    Documents are linked when their fingerprints are within Hamming distance 4.
    """
    groups = find_simhash_groups(
        read_table(spark, corpus_dir, "documents"), **SIMHASH_PARAMS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def curriculum_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, ordered by its first position in training."""
    doc_sizes = read_table(spark, corpus_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    plan = plan_mix(checkpoint_with_metrics(doc_sizes).frame, CURRICULUM, col("size"))
    usage_exprs = [
        "size * size(positions) AS taken",
        "array_min(positions) AS first_position",
    ]
    report = plan.selectExpr("doc_id", "size", "source_size", "target", *usage_exprs)
    return report.orderBy(asc_nulls_last("first_position"), "doc_id")


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose `vec_id` is a multiple of 20.

    Components are first quantised to `floor(64 * x)`. Self-matches are excluded.
    """
    finite_vectors = read_table(spark, corpus_dir, "embeddings").where(
        is_finite_vector("embedding")
    )
    quantised = transform(
        "embedding", lambda component: floor(64 * component.cast("double"))
    )
    vectors = finite_vectors.select("vec_id", quantised.alias("embedding"))
    neighbours = top_inner_products(
        vectors.where(col("vec_id") % 20 == 0), vectors, k=20
    )
    return neighbours.withColumn("score", col("score").try_cast("long"))


NEAREST_VECTORS_SQL = """
    WITH whole AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS components
        FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.components, c.components)::BIGINT AS score
        FROM whole AS q JOIN whole AS c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id)
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scored QUALIFY rank <= 20"""


def embedding_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label at cosine similarity 0.98, and flag the one to keep per group."""
    return find_near_duplicate_vectors(
        read_table(spark, corpus_dir, "embeddings"), threshold=0.98, within="label"
    )


def license_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's licence labels, top match score, and the count and positions of base phrase matches."""
    scanned = scan_licenses(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text"), TEMPLATES
    )
    base_indices = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    scanned = scanned.withColumn(
        "base",
        F.filter("notices", lambda notice: notice["template"].isin(base_indices)),
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        _join_distinct_labels("base.label").alias("base_labels"),
        _join_distinct_labels("notices.label").alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards of equal byte size.

    Identical texts share a shard unless a boundary has to split them.
    """
    text = coalesce("text", lit(""))
    docs = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        make_shard_key(text, col("doc_id")).alias("key"),
    )
    sharded = shard_by_bytes(
        checkpoint_with_metrics(docs).frame, 16, key=col("key"), size=col("size")
    )
    shard_exprs = [
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    ]
    return sharded.selectExpr("doc_id", "size", "text_crc32", *shard_exprs)


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's `is_toxic` flag and its toxic and junk probabilities."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(
        docs, train_toxicity_chain(spark, corpus_dir), REJECTED_CATEGORIES
    )
    probability_exprs = [
        "probabilities.toxic AS toxic_probability",
        "probabilities.junk AS junk_probability",
    ]
    return scored.selectExpr("doc_id", "is_toxic", *probability_exprs)


def repeated_line_losses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates of lines in earlier documents, and hash the remaining text."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    deduplicated = drop_repeated_lines(docs, **LINE_DEDUP_PARAMS, counted=True)
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


REPEATED_LINE_LOSSES_SQL = r"""
    WITH lines AS (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
    keyed AS (
        SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
        FROM lines),
    judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
    FROM judged GROUP BY doc_id"""


def _join_distinct_labels(labels_col: str) -> Column:
    return array_join(sort_array(array_distinct(labels_col)), ",")
