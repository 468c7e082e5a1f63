"""Pack documents into training sequences using sum-of-squares bin packing.

Each sequence is a bin. A document is assigned to the fill level that minimises the sum of squared open-bin counts per
level (Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the sum-of-squares algorithm for bin packing", JACM 2006).
The algorithm is online, so each task tokenises and packs its partition in a single pass, without a shuffle.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import islice
from pathlib import Path
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    inline,
    lit,
    make_valid_utf8,
    substring,
    transform,
)

from millwright.llm.batches import (
    build_struct_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_text_slices,
)
from millwright.llm.frames import limit_arrow_batch_size
from millwright.llm.tokens import TOKEN, Encoder
from millwright.sources import files

SEQUENCE_SCHEMA = """sequence_id long, position long, token_ids binary,
    pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"""

_SEQUENCES_PER_BATCH = 256
_SEQUENCES_PER_TASK = 2**32


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset `start`."""

    doc_id: int | None
    position: int
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens in the piece."""
        return len(self.ids) // TOKEN.itemsize

    def cut(self, start: int, stop: int) -> "Piece":
        """Return a new piece with the tokens in the range [`start`, `stop`)."""
        return self._replace(
            start=self.start + start,
            ids=self.ids[TOKEN.itemsize * start : TOKEN.itemsize * stop],
        )


class OpenWindows:
    """Tracks partially filled bins (context windows) and how many are at each fill level, measured in tokens."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int32)
        self._at_level: dict[int, deque[list[Piece]]] = defaultdict(deque)

    def best_level(self, size: int) -> int:
        """Return the fill level at which adding `size` tokens minimises the sum of squares.

        Ties go to the highest level. Level 0 means opening a new bin.
        """
        source_counts = self.counts[: self.capacity - size + 1]
        target_counts = self.counts[size:]
        cost_delta = np.where(source_counts > 0, 1 - 2 * source_counts, 2**30)
        cost_delta[0] = 0
        cost_delta[:-1] += 2 * target_counts[:-1] + 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece to the oldest bin at the best fill level, and return that bin if it is now full."""
        level = self.best_level(piece.length)
        bin_pieces = []
        if level:
            bin_pieces = self._at_level[level].popleft()
            self.counts[level] -= 1
        bin_pieces.append(piece)
        level += piece.length
        if level == self.capacity:
            return bin_pieces
        self._at_level[level].append(bin_pieces)
        self.counts[level] += 1
        return None

    def close(self, least_gap: int) -> Iterator[list[Piece]]:
        """Flush all bins, fullest first, filling gaps of at least `least_gap` tokens from the emptiest bins."""
        bins = deque(
            bin_pieces
            for _, level_bins in sorted(self._at_level.items(), reverse=True)
            for bin_pieces in level_bins
        )
        self._at_level.clear()
        self.counts[:] = 0
        while bins:
            bin_pieces = bins.popleft()
            gap = self.capacity - sum(piece.length for piece in bin_pieces)
            while bins and gap >= least_gap:
                piece = bins[-1].pop()
                if piece.length > gap:
                    bins[-1].append(piece.cut(gap, piece.length))
                elif not bins[-1]:
                    bins.pop()
                bin_pieces.append(piece.cut(0, gap))
                gap -= bin_pieces[-1].length
            yield bin_pieces


def fill_windows(
    documents: Iterable[Piece], capacity: int, most_open: int, least_gap: int
) -> Iterator[list[Piece]]:
    """Pack a stream of whole documents into bins and yield each bin's pieces. See `pack_documents`."""
    open_bins = OpenWindows(capacity)
    for document in documents:
        for start in range(0, document.length, capacity):
            if full_bin := open_bins.place(document.cut(start, start + capacity)):
                yield full_bin
        if open_bins.counts.sum() >= most_open:
            yield from open_bins.close(least_gap)
    yield from open_bins.close(least_gap)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = 4096,
    position: Column | None = None,
    most_open: int = 4096,
    least_gap: int = 32,
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most `capacity` tokens.

    Returns one row per sequence, with its unpadded `token_ids` and the `pieces` that map them back to documents. Every
    token belongs to exactly one piece. `token_ids` is encoded as little-endian uint32, and `sequence_id` is unique but
    not consecutive.

    Null or empty text produces only `end_id`. A document longer than `capacity` fills whole sequences before its
    remainder is packed. Duplicate rows are each packed, so a data mix can upsample, and a null `doc_id` stays null.
    Other columns are ignored, and empty input produces no sequences.

    Rows are packed in input order. Task retries are deterministic if the input is read from files or a checkpoint, or
    sorted without ties. After any other shuffle, write the sequences out before shuffling them again.

    Args:
        tokenizer_path: A local path or a URI that Spark can read. The file's contents are broadcast to executors.
        end_id: The end-of-document token id, appended to each document.
        position: Each document's position in the training order, 0 by default. A sequence takes the minimum over its
            documents.
        most_open: The number of open bins at which a task flushes them, which bounds its memory use. Any remaining
            bins are flushed at the end of the task.
        least_gap: The minimum gap to fill during a flush by splitting pieces from the emptiest bins. Set it to
            `capacity` to split only documents that are longer than a sequence.
    """
    if min(capacity, most_open, least_gap) < 1:
        raise ValueError("capacity, most_open and least_gap must be positive.")
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": files.read_text(spark, _path_to_uri(tokenizer_path))}
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = fill_windows(
            _tokenize_batches(
                batches, _get_cached_encoder(tokenizer_broadcast.value), end_id
            ),
            capacity,
            most_open,
            least_gap,
        )
        next_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        while batch_bins := list(islice(bins, _SEQUENCES_PER_BATCH)):
            yield _build_sequence_batch(batch_bins, next_id)
            next_id += len(batch_bins)

    position_col = lit(0) if position is None else coalesce(position, lit(0))
    columns = [
        col("doc_id").cast("long"),
        position_col.cast("long"),
        make_valid_utf8("text"),
    ]
    return (
        limit_arrow_batch_size(docs)
        .select(*columns)
        .toDF("doc_id", "position", "text")
        .mapInArrow(pack_partition, SEQUENCE_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its `token_ids` and their checksum `ids_crc32`."""

    def with_token_ids(piece: Column) -> Column:
        byte_start = TOKEN.itemsize * piece["offset"] + 1
        byte_length = TOKEN.itemsize * piece["length"]
        return piece.withField(
            "token_ids",
            substring("token_ids", byte_start.cast("int"), byte_length.cast("int")),
        )

    pieces = sequences.select(
        "sequence_id", "position", inline(transform("pieces", with_token_ids))
    )
    doc_columns = [
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    return pieces.select(*doc_columns, "sequence_id", "offset", "position", "token_ids")


def _path_to_uri(path: str) -> str:
    return path if urlparse(path).scheme else f"file://{Path(path).absolute()}"


def _get_cached_encoder(broadcast_value: dict) -> Encoder:
    """Return the encoder cached in the broadcast value, creating it on first use.

    A worker retains a broadcast value while its tasks use it, so those tasks can share one encoder.
    """
    if "encoder" not in broadcast_value:
        broadcast_value["encoder"] = Encoder(broadcast_value["definition"])
    return broadcast_value["encoder"]


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[Piece]:
    end_token_bytes = np.array(end_id, TOKEN).tobytes()
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            doc_ids, positions, texts = batch[row_slice].columns
            for doc_id, position, token_ids in zip(
                doc_ids.to_pylist(), positions.to_pylist(), encoder.encode(texts)
            ):
                yield Piece(
                    doc_id,
                    position,
                    len(token_ids) // TOKEN.itemsize + 1,
                    0,
                    token_ids + end_token_bytes,
                )
        pa.default_memory_pool().release_unused()


def _build_sequence_batch(bins: list[list[Piece]], first_id: int) -> pa.RecordBatch:
    pieces = [piece for bin_pieces in bins for piece in bin_pieces]
    piece_offsets = lengths_to_offsets([len(bin_pieces) for bin_pieces in bins])
    lengths = np.array([piece.length for piece in pieces])
    token_offsets = lengths_to_offsets(lengths)
    columns = {
        "sequence_id": first_id + np.arange(len(bins)),
        "position": [
            min(piece.position for piece in bin_pieces) for bin_pieces in bins
        ],
        "token_ids": [
            b"".join(piece.ids for piece in bin_pieces) for bin_pieces in bins
        ],
        "pieces": build_struct_list_array(
            piece_offsets,
            doc_id=pa.array([piece.doc_id for piece in pieces], pa.int64()),
            start=np.array([piece.start for piece in pieces]),
            length=lengths,
            doc_tokens=np.array([piece.doc_tokens for piece in pieces]),
            offset=token_offsets[:-1]
            - token_offsets[piece_offsets][offsets_to_segment_ids(piece_offsets)],
        ),
    }
    return pa.record_batch(columns)
