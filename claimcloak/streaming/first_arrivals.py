"""Stream deduplication that handles arbitrarily late and heavily duplicated rows."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Grouping needs several times its input size in memory and runs on all executor cores at once.
MAX_CHUNK_BYTES = 1024**2


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit only the first occurrence of each distinct row. Nulls are treated as equal.

    Streaming `dropDuplicates` shuffles every row, so all duplicates of a row would land in one
    task. Deduplicating within each partition first reduces this skew and saves state store
    lookups. That pass works in chunks sized in bytes, and the stateful `dropDuplicates` removes
    any remaining duplicates.
    """

    def deduplicate_chunk(chunk: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(chunk)
        return (
            table.group_by(table.column_names, use_threads=False)
            .aggregate([])
            .to_batches()
        )

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, chunk_bytes = [], 0
        for batch in batches:
            chunk.append(batch)
            chunk_bytes += batch.nbytes
            if chunk_bytes >= MAX_CHUNK_BYTES:
                yield from deduplicate_chunk(chunk)
                chunk, chunk_bytes = [], 0
        if chunk:
            yield from deduplicate_chunk(chunk)
        # Python workers are reused across tasks, and Arrow's pool would retain the freed memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(deduplicate_partition, df.schema.toNullable()).dropDuplicates()
