"""Vectorized chat template formatting for training conversations.

No per-turn strings are built. Offsets are computed from the lengths of all segments in a batch, then each segment type
is scattered into a single preallocated Arrow buffer that backs the output column.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    first,
    floor,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
)

from millwright.checkpoint import checkpoint_with_metrics
from millwright.llm.batches import (
    get_string_buffers,
    build_struct_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
    build_string_array,
    iter_text_slices,
    rebatch_by_group,
)
from millwright.llm.frames import limit_arrow_batch_size

_PART_KEYS = ["conv_id", "block", "overflow"]
_TURN_SORT_COLUMNS = ["turn", "role", "text"]
_FORMATTED_SCHEMA = """conv_id long, block long, overflow long, is_whole boolean, text string,
    loss_spans array<struct<start long, end long>>"""
_DIGEST_FIELDS = {
    "conv_id": pa.int64(),
    "n_turns": pa.int64(),
    "turns_sha256": pa.string(),
    "loss_chars": pa.int64(),
    "loss_sha256": pa.string(),
    "formatted_chars": pa.int64(),
}
_DIGESTS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats each turn as `turn_start`, role, `text_start`, text, `turn_end`.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of each
    marker or `reserved` string. This prevents content from injecting a turn, and `unescaped` restores the original.
    """

    turn_start: str = "<|role|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self):
        for control, other in product(self.controls, repeat=2):
            overlaps = any(
                other.startswith(control[start:]) for start in range(1, len(control))
            )
            if (
                len(control) < 2
                or "\\" in control
                or overlaps
                or (control != other and control in other)
            ):
                raise ValueError(
                    f"The control string {control!r} is too short, has a backslash or overlaps {other!r}."
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings, which never appear unescaped in a formatted role or text."""
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def escaped(self, texts: pa.Array) -> pa.Array:
        """The texts with their control strings made harmless."""
        texts = pc.replace_substring(texts, "\\", "\\\\")
        for control in self.controls:
            texts = pc.replace_substring(texts, control, f"{control[0]}\\{control[1:]}")
        return texts

    @staticmethod
    def unescaped(text: str) -> str:
        """Restore the original text from its escaped form."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def turns_in(self, formatted_text: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text back into its original (role, text) pairs."""
        start, separator, end = map(
            re.escape, (self.turn_start, self.text_start, self.turn_end)
        )
        for role, text in re.findall(
            f"(?s){start}(.*?){separator}(.*?){end}", formatted_text
        ):
            yield self.unescaped(role), self.unescaped(text)


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    *,
    loss_role: str = "assistant",
    part_turns: int = 64,
) -> DataFrame:
    """Format each conversation as `text`, with `loss_spans` giving the code point range of each `loss_role` message.

    A conversation produces one row per `block` of `part_turns` turn numbers, so long ones are spread across tasks.
    Blocks that are oversized due to duplicate or null turn numbers are split further into rows with increasing
    `overflow`; these split points may differ between runs. Concatenating `text` by `block` and `overflow`, nulls last,
    gives the full conversation. Most conversations have a single row, for block 0, with `is_whole` set.

    Turns are ordered by `turn` with nulls last, then by `role` and `text`; duplicates are kept. A null role or text is
    treated as empty, text is never truncated, and rows with a null `conv_id` form one conversation. Other columns are
    ignored, and empty input produces empty output.
    """
    content_cols = [
        make_valid_utf8(coalesce(name, lit(""))).alias(name)
        for name in ("role", "text")
    ]
    block = floor(col("turn") / part_turns).cast("long")
    normalized_df = turns_df.select(
        col("conv_id").cast("long").alias("conv_id"),
        block.alias("block"),
        "turn",
        *content_cols,
    )
    partitioned_df = _partition_turns(normalized_df, part_turns)

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part_offsets in rebatch_by_group(batches, _PART_KEYS):
            yield _format_parts(batch, part_offsets, template, loss_role)

    return limit_arrow_batch_size(partitioned_df).mapInArrow(
        format_batches, _FORMATTED_SCHEMA
    )


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute counts and digests of each formatted conversation, for validation against the source data.

    `turns_sha256` covers each turn's role and text, each followed by a newline. `loss_chars` and `loss_sha256` cover
    the unescaped text in the loss spans. Unsplit conversations need no shuffle. Hashing is sequential, so the rows of
    a split conversation are shuffled to one partition and streamed through a single task.
    """
    split_df = formatted_df.where("NOT is_whole").repartition("conv_id")
    split_df = split_df.sortWithinPartitions(
        "conv_id", asc_nulls_last("block"), "overflow"
    )
    schema = ", ".join(
        f"{name} {'string' if dtype == pa.string() else 'long'}"
        for name, dtype in _DIGEST_FIELDS.items()
    )
    return (
        formatted_df.where("is_whole")
        .union(split_df)
        .mapInArrow(partial(_iter_digest_batches, template), schema)
    )


def _partition_turns(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Colocate and sort the turns of each part in one partition, adding `overflow` and `is_whole`."""
    is_oversized = col("count") > part_turns
    is_extra_block = ~col("block").eqNullSafe(0)
    block_counts_df = turns_df.groupBy("conv_id", "block").count()
    flagged_blocks = checkpoint_with_metrics(
        block_counts_df.where(is_oversized | is_extra_block),
        overfull=count_if(is_oversized),
    )
    split_ids_df = (
        flagged_blocks.frame.where(is_extra_block).select("conv_id").distinct()
    )
    if not flagged_blocks.facts["overfull"]:
        return _partition_by_block(turns_df, split_ids_df)

    # Wrapping the keys in a struct makes the join null-safe.
    join_key = struct("conv_id", "block").alias("place")
    keyed_df = turns_df.select("*", join_key)
    oversized_keys_df = checkpoint_with_metrics(
        flagged_blocks.frame.where(is_oversized).select(join_key)
    ).lookup()
    regular_df, oversized_df = (
        keyed_df.join(oversized_keys_df, "place", how).drop("place")
        for how in ("left_anti", "left_semi")
    )
    return _partition_by_block(regular_df, split_ids_df).unionByName(
        _range_partition_oversized_blocks(oversized_df, part_turns)
    )


def _partition_by_block(turns_df: DataFrame, split_ids_df: DataFrame) -> DataFrame:
    """Partition turns into one part per block. A marker row in block 0 flags split conversations to avoid a join."""
    markers_df = split_ids_df.withColumns({"block": lit(0), "is_turn": lit(False)})
    combined_df = turns_df.withColumn("is_turn", lit(True)).unionByName(
        markers_df, allowMissingColumns=True
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy(
        "is_turn", *_TURN_SORT_COLUMNS
    )
    is_whole = col("block").eqNullSafe(0) & first("is_turn").over(block_window)
    parts_df = combined_df.withColumn("is_whole", is_whole).where("is_turn")
    sorted_df = parts_df.sortWithinPartitions(
        "conv_id", "block", "is_turn", *_TURN_SORT_COLUMNS
    )
    return sorted_df.selectExpr(*turns_df.columns, "0L AS overflow", "is_whole")


def _range_partition_oversized_blocks(
    turns_df: DataFrame, part_turns: int
) -> DataFrame:
    """Sort oversized blocks across tasks. Ties are broken by checkpoint row position, which is stable on retry."""
    indexed_df = checkpoint_with_metrics(turns_df).frame.withColumn(
        "copy", monotonically_increasing_id()
    )
    sorted_df = indexed_df.orderBy(
        "conv_id", "block", *_TURN_SORT_COLUMNS, "copy"
    ).drop("copy")
    return sorted_df.selectExpr(
        "*",
        f"monotonically_increasing_id() DIV {part_turns} AS overflow",
        "false AS is_whole",
    )


def _format_parts(
    turns: pa.RecordBatch,
    part_offsets: np.ndarray,
    template: ChatTemplate,
    loss_role: str,
) -> pa.RecordBatch:
    roles, texts = (
        template.escaped(turns[name].cast(pa.large_string()))
        for name in ("role", "text")
    )
    segments = [
        template.turn_start,
        roles,
        template.text_start,
        texts,
        template.turn_end,
    ]
    columns = [
        pa.repeat(segment, turns.num_rows) if isinstance(segment, str) else segment
        for segment in segments
    ]
    stride = len(columns)

    byte_lengths = np.column_stack([pc.binary_length(column) for column in columns])
    byte_offsets = lengths_to_offsets(byte_lengths.ravel())
    buffer = pa.allocate_buffer(byte_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for col_idx, column in enumerate(columns):
        for chunk in iter_text_slices(column):
            output[
                expand_ranges(
                    byte_offsets[col_idx:-1:stride][chunk], byte_lengths[chunk, col_idx]
                )
            ] = get_string_buffers(column[chunk])[0]

    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(column) for column in columns]).ravel()
    )
    base_offsets = char_offsets[stride * part_offsets][
        offsets_to_segment_ids(part_offsets)
    ]
    starts = char_offsets[stride - 2 :: stride] - base_offsets
    ends = char_offsets[stride - 1 :: stride] - base_offsets
    loss_indices = np.flatnonzero(pc.equal(turns["role"], loss_role))
    loss_spans = build_struct_list_array(
        np.searchsorted(loss_indices, part_offsets),
        start=starts[loss_indices],
        end=ends[loss_indices],
    )
    formatted_texts = build_string_array(
        buffer, byte_offsets[stride * part_offsets]
    ).cast(pa.string())
    parts = turns.select([*_PART_KEYS, "is_whole"]).take(part_offsets[:-1])
    return parts.append_column("text", formatted_texts).append_column(
        "loss_spans", loss_spans
    )


def _iter_digest_batches(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    digests = (
        _compute_digest(conv_id, parts, template)
        for conv_id, parts in groupby(rows, key=lambda row: row["conv_id"])
    )
    while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=pa.schema(_DIGEST_FIELDS))


def _compute_digest(
    conv_id: int | None, parts: Iterator[dict], template: ChatTemplate
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.turns_in(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = template.unescaped(part["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
