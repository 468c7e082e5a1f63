"""Small test corpora. All texts, IDs and vectors are synthetic."""

from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.compare import assert_rows

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
VECTOR_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = """row high low key size draw slice position positions rank node part block shard score fingerprint
    component_id n_lines n_words probabilities is_toxic lines lost scope a.b""".split()


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("aeiklmnost", k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


# (doc_id, text, source) rows covering nulls, empty and very long texts, duplicate rows and duplicate IDs.
EDGE_CASE_DOCUMENTS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \t\n\v\f\r", "web"),
    (4, "one", "books"),
    (5, "Ünï\u00a0CÖDE Ωmega 漢字 😀 J\u030c it's <|endoftext|> 12,5", ""),
    (6, "\n".join(generate_text(seed, 20) for seed in range(1000, 1600)), "books"),
    (7, generate_text(7), "web"),
    (7, generate_text(7), "web"),
    (7, generate_text(70), None),
    (-8, generate_text(8), "web"),
    (9, generate_text(8).upper(), "books"),
    (None, generate_text(8), "web"),
    (None, generate_text(10), None),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text[, source]) tuples."""
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def make_vectors_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create an embeddings DataFrame from (vec_id, embedding[, label]) tuples."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(VECTOR_SCHEMA.names, row)) for row in rows], VECTOR_SCHEMA
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the `CONFLICTING_COLUMNS` and a map column, which Spark cannot hash or compare."""
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return df.select("*", *extra_columns, create_map(lit(1), lit(2)).alias("tags"))


def assert_matches_sql(df: DataFrame, corpus_dir: str, table: str, query: str) -> None:
    """Assert that the DataFrame has the same columns and rows as a DuckDB query over one corpus table."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(query)
        assert df.columns == expected.columns
        assert_rows(df, expected.fetchall())
