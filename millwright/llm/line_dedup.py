"""Removing the lines that recur across documents, such as menus, footers and quoted passages.

Built-in functions do all the work. Lines are counted as hashes, reduced in each task before they are shuffled, and
a text moves only once, to meet the positions that it loses.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from millwright.checkpoint import checkpoint_with_metrics
from millwright.functions.values import prevent_inlining, null_to_zero
from millwright.llm.frames import unnest_row, nest_row, hash_128
from millwright.llm.words import WHITESPACE

_LINE_HASH_COLUMNS = ["high", "low"]
_DOCUMENT_KEYS = ["owner", "version"]


def normalise_line(line: Column) -> Column:
    """The line without ASCII white space at its ends, and with A-Z, but no other letter, in lower case."""
    is_ascii = octet_length(line) == length(line)
    lowered = when(is_ascii, lower(line)).otherwise(
        translate(line, ascii_uppercase, ascii_lowercase)
    )
    return btrim(lowered, lit(WHITESPACE))


def drop_repeated_lines(
    docs: DataFrame,
    *,
    min_documents: int = 2,
    min_length: int = 10,
    keep_first: bool = True,
    counted: bool = False
) -> DataFrame:
    """All rows with repeated lines taken out of `text`; if `counted`, plus `n_lines` before and `n_dropped`.

    A line is repeated if its `line_key` has at least `min_length` code points and occurs under at least
    `min_documents` values of `doc_id`. With `keep_first`, the least of these keeps it wherever it has it.

    Lines end at line feeds. A null or empty text is one empty line and stays as it is; a text that loses every line
    becomes empty, and its row stays. Rows that share a `doc_id` count as one document, and those without one as a
    single document that comes last. The work for a text is linear in its length. No rows give no rows.
    """
    owner = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    rows = nest_row(docs, owner=owner, version=xxhash64("text"))
    lines = split(coalesce("row.text", lit("")), "\n")

    numbered = rows.select(*_DOCUMENT_KEYS, posexplode(lines).alias("position", "line"))
    keys = numbered.select(
        *_DOCUMENT_KEYS,
        "position",
        prevent_inlining(normalise_line(col("line"))).alias("key")
    )
    places = checkpoint_with_metrics(
        keys.where(length("key") >= min_length).withColumns(hash_128("key")).drop("key")
    ).frame

    holders = (
        places.select(*_LINE_HASH_COLUMNS, "owner")
        .distinct()
        .groupBy(*_LINE_HASH_COLUMNS)
    )
    tallies = holders.agg(
        count("*").alias("documents"), F.min("owner").alias("first_owner")
    )
    repeated = checkpoint_with_metrics(
        tallies.where(col("documents") >= min_documents).drop("documents")
    )
    lost = places.join(repeated.lookup(), _LINE_HASH_COLUMNS).where(
        "owner != first_owner" if keep_first else "true"
    )
    losses = checkpoint_with_metrics(
        lost.groupBy(*_DOCUMENT_KEYS).agg(collect_set("position").alias("lost"))
    )

    joined = rows.join(losses.lookup(), _DOCUMENT_KEYS, "left").withColumn(
        "lines", prevent_inlining(lines)
    )
    kept = array_except(sequence(lit(0), size("lines") - 1), "lost")
    rebuilt = array_join(transform(kept, lambda position: col("lines")[position]), "\n")
    cleaned = col("row").withField(
        "text", when(isnull("lost"), col("row.text")).otherwise(rebuilt)
    )
    counts = {
        "n_lines": size("lines").cast("long"),
        "n_dropped": null_to_zero(array_size("lost")).cast("long"),
    }
    return unnest_row(joined.withColumn("row", cleaned), **(counts if counted else {}))
