"""Pipeline that converts raw documents into packed training sequences.

The stages are toxicity filtering, line deduplication, near-duplicate removal, curriculum mixing and sequence packing.
Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except packing
preserve their input columns, including any extra ones.

Documents with null or empty text pass the first two stages, form a single near-duplicate cluster, and contribute no
words to the mix. There is no limit on text length, all other columns are nullable, and empty input produces empty
output at every stage.

Usage:
    spark-submit corpus_pipeline.py CORPUS OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    input_file_block_start,
    input_file_name,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
)

from millwright.checkpoint import make_scratch_path
from millwright.llm import queries
from millwright.llm.curriculum import mix_sources
from millwright.llm.line_dedup import drop_repeated_lines
from millwright.llm.packing import pack_documents, explode_pieces
from millwright.llm.simhash import drop_near_duplicates
from millwright.llm.toxicity import drop_toxic
from millwright.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier chain trained on the corpus's labelled documents."""
    return drop_toxic(
        docs, queries.train_toxicity_chain(spark, sf_dir), queries.REJECTED_CATEGORIES
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in an earlier document and recompute `n_chars`. No documents are dropped."""
    deduped_docs = drop_repeated_lines(docs, **queries.LINE_DEDUP_PARAMS)
    return deduped_docs.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash near-duplicate cluster. Identical rows are also deduplicated."""
    return drop_near_duplicates(docs, **queries.SIMHASH_PARAMS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix documents according to the curriculum and return them in training order.

    The output has one row per use of a document, so documents may be repeated or omitted.
    """
    return mix_sources(docs, queries.CURRICULUM)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the sequence pieces with their token IDs.

    Sort by `position` to recover the training order from the mixing stage.
    """
    # The mixed input is range-partitioned and sorted, so each row's position can be derived from its
    # part file number, input split offset and row number.
    file_number = regexp_extract(
        input_file_name(), r"/part-(\d{1,7})[^/]*$", 1
    ).try_cast("long")
    row_number = monotonically_increasing_id() % 2**33
    position = (
        coalesce(file_number * 2**38 + input_file_block_start(), lit(0)) + row_number
    )
    return explode_pieces(
        pack_documents(
            docs,
            queries.get_tokenizer_path(),
            position=position,
            **queries.PACKING_PARAMS,
        )
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus. Each writes Parquet to a shared scratch directory for the next stage to read."""
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch_dir = make_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the pieces of the sequences")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
