"""Packing of tokenized documents into fixed-length sequences using bounded-space online best-fit bin packing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    to_binary,
)
from sparecast.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    iter_text_chunks,
)
from sparecast.llm.tokenizing import Encoder, shared_encoder

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, sequence_id long, offset long, token_ids binary"
SEQUENCES_PER_PARTITION = 2**32


@dataclass(frozen=True)
class PackingSettings:
    sequence_length: int = 1024
    end_id: int = 2
    open_bins: int = 1024


class BestFitPacker:
    """Best-fit bin packer with a bounded number of open bins, one per sequence.

    Bit ``f`` of ``occupied`` is set while some bin has exactly ``f`` free positions. The best fit for a piece
    is therefore the lowest set bit at or above its length, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, max_open_bins: int, first_id: int = 0):
        self.capacity = capacity
        self.limit = max_open_bins
        self.next_id = first_id
        self.by_free_space: list[list[int]] = [[] for _ in range(capacity)]
        self.occupied = 0
        self.n_open = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its sequence id and offset. Closes the fullest bin if too many are open."""
        if fit_mask := self.occupied >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            sequence_id = self._take(free_space)
        else:
            free_space = self.capacity
            sequence_id = self.next_id
            self.next_id += 1
        if remaining := free_space - length:
            self.by_free_space[remaining].append(sequence_id)
            self.occupied |= 1 << remaining
            self.n_open += 1
        if self.n_open > self.limit:
            self._take(_lowest_set_bit(self.occupied))
        return sequence_id, self.capacity - free_space

    def _take(self, free_space: int) -> int:
        sequence_id = self.by_free_space[free_space].pop()
        if not self.by_free_space[free_space]:
            self.occupied ^= 1 << free_space
        self.n_open -= 1
        return sequence_id


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence and ``token_ids`` as little-endian uint32.

    Each document is encoded as its token ids followed by ``end_id``; a null or empty text yields only ``end_id``. Only
    documents longer than a sequence are split: the first piece holds the remainder and the rest are full length.
    ``start`` is the piece's token offset in the document, and ``offset`` is its token offset in the sequence. Duplicate
    rows and null ids are packed like any other row, and pieces of equal length are placed in input order. Other
    columns are ignored, and empty input returns an empty DataFrame.

    No shuffle is needed: each task streams its partition through its own packer in chunks of a few megabytes, placing
    each chunk's pieces longest first. Task retries are therefore deterministic if the input order is, as with files.
    The tokenizer file, whose size is independent of the data, is read on the driver.
    """
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        packer = None
        for chunk in iter_text_chunks(batches):
            packer = packer or BestFitPacker(
                settings.sequence_length,
                settings.open_bins,
                chunk["first_id"][0].as_py(),
            )
            yield _pack_chunk(
                chunk,
                shared_encoder(tokenizer_broadcast.value),
                packer,
                settings.end_id,
            )

    # Unlike the task's partition id, spark_partition_id() stays unique when the result is coalesced.
    first_id = F.spark_partition_id().cast("long") * SEQUENCES_PER_PARTITION
    texts = select_id_and_text(documents).withColumns(
        {"text": F.make_valid_utf8("text"), "first_id": first_id}
    )
    return map_batches(texts, pack_partition, PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``token_ids`` and the ``doc_ids`` and ``lengths`` for an attention mask.

    Every piece from ``pack_documents`` is included, so a null id appears as null, an empty text as its end token,
    and a duplicated row twice. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "token_ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _pack_chunk(
    chunk: pa.RecordBatch, encoder: Encoder, packer: BestFitPacker, end_id: int
) -> Columns:
    token_ids, offsets = encoder.encode(chunk["text"])
    token_ids = np.insert(token_ids, offsets[1:], end_id)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // packer.capacity)
    doc_idx = sizes_to_segment_ids(piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    ends = (
        doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * packer.capacity
    )
    lengths = np.minimum(ends, packer.capacity)
    longest_first = np.argsort(-lengths, kind="stable")
    placements = np.empty((len(lengths), 2), np.int64)
    placements[longest_first] = [
        packer.place(length) for length in lengths[longest_first].tolist()
    ]
    return {
        "doc_id": chunk["doc_id"].take(doc_idx),
        "piece": piece_idx,
        "start": ends - lengths,
        "length": lengths,
        "sequence_id": placements[:, 0],
        "offset": placements[:, 1],
        "token_ids": to_binary(
            token_ids.astype("<u4", copy=False), sizes_to_offsets(lengths)
        ),
    }


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
