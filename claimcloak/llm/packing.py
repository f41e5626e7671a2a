"""Pack tokenised documents into training sequences using best-two-fit bin packing.

A sequence is filled greedily, longest pieces first. Its shortest piece is then replaced by two
unpacked ones if that leaves less unused space (Friesen and Langston, 1991). Pieces are randomly
partitioned into shards of bounded size, which are packed independently using only piece lengths;
token ids aren't moved until sequences are assembled.
"""

from collections.abc import Iterator
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from claimcloak.llm.arrays import (
    to_binary_array,
    chunks,
    lengths_to_offsets,
    get_run_positions,
)
from claimcloak.llm.token_ids import TextEncoder
from claimcloak.sinks.scratch import materialize

# Larger batches contain more repeated words, which only need to be encoded once.
ENCODE_BYTES = 3 << 20


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, *, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenise documents and split those that exceed the sequence capacity.

    Only the first piece of a document may be shorter than the capacity. Null or empty text produces
    just `end_id`. Every row is treated as a document regardless of its id, so duplicate rows are
    packed separately. Empty input returns no rows.

    Args:
        docs: `doc_id` and `text`; other columns are ignored.
        tokenizer_file: Path to a `tokenizers` JSON file on the driver. Executors need no copy.
        end_id: The end-of-text token id appended to each document.
        capacity: Maximum number of tokens per sequence.

    Returns:
        `doc_id`, zero-based `piece`, `start` within the document's ids, `length`, the `ids` as
        little-endian unsigned 32-bit integers, and their checksum `ids_crc32`.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or TextEncoder(tokenizer_broadcast.value)
            for row_slice in chunks(batch["text"], ENCODE_BYTES):
                token_ids, offsets = encoder.encode(batch["text"][row_slice])
                terminated_ids = np.insert(token_ids, offsets[1:], end_id).astype(
                    "<u4", copy=False
                )
                yield _build_pieces_batch(
                    batch["doc_id"][row_slice],
                    terminated_ids,
                    np.diff(offsets) + 1,
                    capacity,
                )
                # Workers are reused across jobs, and Arrow would otherwise retain its peak memory.
                pa.default_memory_pool().release_unused()

    return (
        docs.select(
            col("doc_id").cast("long").alias("doc_id"), col("text").alias("text")
        )
        .mapInArrow(
            tokenize_partition,
            "doc_id long, piece int, start long, length long, ids binary",
        )
        .withColumn("ids_crc32", crc32("ids"))
    )


def pack_pieces(
    pieces: DataFrame, *, capacity: int = 2048, shard_pieces: int = 100_000
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, filling each sequence contiguously from 0.

    Pieces of equal length are assigned in random order, so duplicates rarely share a sequence.

    Args:
        pieces: Rows with a `length` from 1 to the capacity. Other columns are preserved, except
            that any existing `sequence_id` or `offset` is replaced.
        capacity: Maximum number of tokens per sequence.
        shard_pieces: Target number of pieces per shard. Each shard may end in one short sequence.
    """
    row = struct("*").alias("row")
    indexed_pieces = pieces.drop("sequence_id", "offset").select(
        monotonically_increasing_id().alias("number"), "length", row
    )
    indexed_pieces = materialize(indexed_pieces, "pieces")
    n_shards = max(1, ceil(indexed_pieces.count() / shard_pieces))
    assignments = (
        indexed_pieces.select("number", "length", xxhash64("number").alias("lot"))
        .withColumn("shard", pmod("lot", n_shards))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _pack_shard(shard, n_shards, capacity),
            "number long, sequence_id long, offset long",
        )
    )
    return indexed_pieces.join(assignments, "number").select(
        "row.*", "sequence_id", "offset"
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, *, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Split documents with `tokenize_and_split`, then pack the pieces with `pack_pieces`."""
    pieces = tokenize_and_split(docs, tokenizer_file, end_id=end_id, capacity=capacity)
    return pack_pieces(pieces, capacity=capacity)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `offsets`."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def best_two_fit(length_counts: np.ndarray) -> Iterator[tuple[list[int], int]]:
    """Yield the piece lengths of each packing pattern and the number of sequences that use it.

    Args:
        length_counts: Histogram of piece lengths, indexed from 0 up to the capacity.
    """
    length_counts = length_counts.copy()
    while length_counts.any():
        remaining_counts = length_counts.copy()
        free_space = len(length_counts) - 1
        lengths = []
        while (candidates := np.flatnonzero(remaining_counts[: free_space + 1])).size:
            longest = int(candidates[-1])
            count = min(int(remaining_counts[longest]), free_space // longest)
            lengths += [longest] * count
            remaining_counts[longest] -= count
            free_space -= longest * count
        # Don't swap out a lone piece: it is the longest remaining and no easier to pack later.
        if free_space and len(lengths) > 1:
            pair = _find_best_fit_pair(remaining_counts, room=free_space + lengths[-1])
            if sum(pair) > lengths[-1]:
                lengths[-1:] = pair
        used_lengths, used_counts = np.unique(lengths, return_counts=True)
        n_sequences = int((length_counts[used_lengths] // used_counts).min())
        length_counts[used_lengths] -= used_counts * n_sequences
        yield lengths, n_sequences


def _find_best_fit_pair(length_counts: np.ndarray, room: int) -> list[int]:
    """Return the two unpacked lengths with the largest sum within `room`, or [] if no pair fits."""
    lengths = np.flatnonzero(length_counts[:room])
    max_partner_lengths = np.minimum(
        room - lengths, lengths - (length_counts[lengths] < 2)
    )
    partner_indices = np.searchsorted(lengths, max_partner_lengths, side="right") - 1
    pair_sums = np.where(partner_indices >= 0, lengths + lengths[partner_indices], 0)
    if not pair_sums.any():
        return []
    # On ties, the first pair is the most balanced, which saves short pieces for small gaps.
    best_index = pair_sums.argmax()
    return [int(lengths[best_index]), int(lengths[partner_indices[best_index]])]


def _build_pieces_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_indices, piece_indices = get_run_positions(-(-doc_lengths // capacity))
    end = (doc_lengths[doc_indices] - 1) % capacity + 1 + piece_indices * capacity
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": to_binary_array(token_ids, lengths_to_offsets(end - start)),
        }
    )


def _pack_shard(shard: pa.Table, n_shards: int, capacity: int) -> pa.Table:
    """Compute the slots of all sequences, then assign each piece to a slot of matching length."""
    shard = shard.sort_by([("length", "ascending"), ("lot", "ascending")])
    piece_lengths = shard["length"].fill_null(0).to_numpy()
    if piece_lengths.min() < 1 or piece_lengths.max() > capacity:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    slot_lengths = []
    slot_offsets = []
    slots_per_sequence = []
    for lengths, n_sequences in best_two_fit(
        np.bincount(piece_lengths, minlength=capacity + 1)
    ):
        slot_lengths.append(np.tile(lengths, n_sequences))
        slot_offsets.append(np.tile(lengths_to_offsets(lengths)[:-1], n_sequences))
        slots_per_sequence.append(np.full(n_sequences, len(lengths)))
    sequence_indices, _ = get_run_positions(np.concatenate(slots_per_sequence))
    length_order = np.argsort(np.concatenate(slot_lengths), kind="stable")
    return pa.table(
        {
            "number": shard["number"],
            "sequence_id": sequence_indices[length_order] * n_shards
            + shard["shard"][0].as_py(),
            "offset": np.concatenate(slot_offsets)[length_order],
        }
    )
