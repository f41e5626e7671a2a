"""Format conversations for training, with a loss mask and round-trip validation.

Conversations are partitioned into segments by turn number, so even a heavily skewed conversation
is distributed across the cluster. Spark sorts the turns and each task streams over them,
formatting one part of bounded size at a time.
"""

import hashlib
from collections.abc import Collection, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, floor, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimcloak.llm.arrays import CHUNK_BYTES
from claimcloak.llm.chat_template import ChatTemplate, Turn
from claimcloak.llm.documents import text_or_empty
from claimcloak.operators.joins import lookup_join
from claimcloak.sinks.scratch import materialize

FORMATTED_SCHEMA = (
    "conv_id long, stretch long, part int, text string, "
    "loss_spans array<struct<start: long, end: long>>"
)
DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)
DEFAULT_TEMPLATE = ChatTemplate()
TURNS_PER_SEGMENT = 4096
ROWS_PER_SLICE = 1000


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    *,
    trained_roles: Collection[str] = ("assistant",),
    part_turns: int = 512,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Render each conversation as text and verify that it parses back into the same turns.

    Turns are sorted by `turn`, then role and text; a null `turn` sorts last in segment 0. Every
    row is a turn, including duplicates. A null role or text is treated as empty, and rows with a
    null `conv_id` form one conversation. Text is never truncated. Empty input returns no rows.

    Args:
        turns: DataFrame with `conv_id`, `turn`, `role` and `text`; other columns are ignored.
        template: Chat template that defines the special tokens.
        trained_roles: Roles whose text contributes to the loss.
        part_turns: Maximum number of turns per part.
        part_chars: Soft limit on a part's content in code points; the turn reaching it is the last.

    Returns:
        `conv_id`; `stretch` (the segment index) and `part`, which order a long conversation's rows
        and are 0 for a typical one; the formatted `text`; and `loss_spans`, the code point ranges
        of that text to train on, from `start` (inclusive) to `end` (exclusive).
    """
    schema = StructType.fromDDL(FORMATTED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_chars = [], 0
        for key, rows in groupby(_iter_rows(batches), itemgetter("conv_id", "stretch")):
            for part, turns_in_part in enumerate(
                _split_into_parts(rows, part_turns, part_chars)
            ):
                text, parsed = template.format(turns_in_part)
                spans = [
                    (start, end)
                    for turn, start, end in parsed
                    if turn.role in trained_roles
                ]
                buffer.append(
                    dict(zip(schema.names, (*key, part, text, spans), strict=True))
                )
                buffered_chars += len(text)
                if buffered_chars >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return (
        turns.select(
            col("conv_id").cast("long").alias("conv_id"),
            _segment_index().alias("stretch"),
            "turn",
            coalesce("role", lit("")).alias("role"),
            text_or_empty().alias("text"),
        )
        .repartition("conv_id", "stretch")
        .sortWithinPartitions("conv_id", asc_nulls_last("turn"), "role", "text")
        .mapInArrow(format_partition, schema)
    )


def digest_conversations(
    formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse formatted conversations and compute digests for comparison with the source.

    SHA-256 is sequential, so all parts of a conversation stream through a single task.

    Returns:
        One row per `conv_id`: `n_turns`; `turns_sha256` over each turn's role and text, each
        followed by a newline; `loss_chars` and `loss_sha256` of the unescaped text in the loss
        spans; and `formatted_chars`.
    """
    sorted_df = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "stretch", "part"
    )
    return _digest_sorted_partitions(sorted_df, template)


def format_and_digest(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Format conversations and compute digests; only multi-segment ones are shuffled twice."""
    keyed_turns = turns.select(
        struct("conv_id").alias("key"), "conv_id", "turn", "role", "text"
    )
    multi_segment_keys = (
        keyed_turns.groupBy("key")
        .agg((F.min(_segment_index()) != F.max(_segment_index())).alias("is_spread"))
        .where("is_spread")
    )
    multi_segment_keys = materialize(multi_segment_keys, "spread-conversations")
    short_df, long_df = (
        format_conversations(
            lookup_join(keyed_turns, multi_segment_keys, "key", how), template
        )
        for how in ("left_anti", "left_semi")
    )
    return _digest_sorted_partitions(short_df, template).union(
        digest_conversations(long_df, template)
    )


def _segment_index() -> Column:
    return coalesce(floor(col("turn") / TURNS_PER_SEGMENT), lit(0))


def _digest_sorted_partitions(
    formatted: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Compute digests for conversations whose parts are consecutive within a single partition."""
    schema = StructType.fromDDL(DIGEST_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_iter_rows(batches), itemgetter("conv_id"))
        digests = (
            _digest_conversation(conv_id, parts, template)
            for conv_id, parts in conversations
        )
        for rows in batched(digests, ROWS_PER_SLICE):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return formatted.select("conv_id", "text", "loss_spans").mapInArrow(
        digest_partition, schema
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_SLICE):
            yield from batch.slice(start, ROWS_PER_SLICE).to_pylist()


def _split_into_parts(
    rows: Iterable[dict], part_turns: int, part_chars: int
) -> Iterator[list[Turn]]:
    part, n_chars = [], 0
    for row in rows:
        part.append(Turn(row["role"], row["text"]))
        n_chars += len(row["text"])
        if len(part) >= part_turns or n_chars >= part_chars:
            yield part
            part, n_chars = [], 0
    if part:
        yield part


def _digest_conversation(
    conv_id: int | None, parts: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for (role, text), _, _ in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
