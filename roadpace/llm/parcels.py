"""Shuffle large numbers of narrow integer rows between tasks that operate on arrays.

As Spark rows, n-grams would take several times the space of their text. Instead, a task's rows for each shard are
shuffled together as one message of compressed columns. Data that a shard needs again later is persisted to Parquet.
"""

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from roadpace.llm.arrays import rows_to_batch, run_offsets
from roadpace.llm.corpus import Batches, map_batches
from roadpace.llm.warc import resolve_file_system

_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "kind": pa.int32(),
        "columns": pa.list_(pa.binary()),
        "sender": pa.int32(),
    }
)
MESSAGE_SCHEMA = from_arrow_schema(_ARROW_SCHEMA)
_MESSAGES_PER_BATCH = 32
_TARGET_BATCH_ROWS = 500_000
# Column header: value count, bytes per value, delta-encoding flag, and the base value for the deltas.
_HEADER_FORMAT = "<qB?q"


class ShardMessage(NamedTuple):
    """Non-empty columns of 64-bit integers addressed to one shard. `kind` is a caller-defined message type."""

    shard: int
    kind: int
    columns: Sequence[np.ndarray]
    sender: int = 0


def split_by_shard(
    shard_ids: np.ndarray, kind: int, columns: Sequence[np.ndarray], sender: int = 0
) -> Iterator[ShardMessage]:
    """Yield one message for each run of consecutive rows with the same shard ID."""
    for start, end in pairwise(run_offsets(shard_ids).tolist()):
        yield ShardMessage(
            int(shard_ids[start]),
            kind,
            [column[start:end] for column in columns],
            sender,
        )


def serialize_messages(messages: Iterable[ShardMessage]) -> Iterator[pa.RecordBatch]:
    """Serialize messages into record batches that match `MESSAGE_SCHEMA`."""
    rows = (
        (shard, kind, list(map(_compress_column, columns)), sender)
        for shard, kind, columns, sender in messages
    )
    return (
        rows_to_batch(list(chunk), _ARROW_SCHEMA)
        for chunk in batched(rows, _MESSAGES_PER_BATCH)
    )


def deserialize_messages(batches: Batches) -> Iterator[ShardMessage]:
    """Deserialize messages from record batches produced by `serialize_messages`."""
    for batch in batches:
        for shard, kind, columns, sender in zip(
            *(column.to_pylist() for column in batch.columns), strict=True
        ):
            yield ShardMessage(
                shard, kind, list(map(_decompress_column, columns)), sender
            )


def map_shards(
    messages: DataFrame,
    n_shards: int,
    func: Callable[[int, Iterator[ShardMessage]], Batches],
    schema: StructType | str,
) -> DataFrame:
    """Repartition messages by shard and apply `func` to each non-empty shard's messages, sorted by kind and sender."""

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for shard, shard_messages in groupby(
            deserialize_messages(batches), attrgetter("shard")
        ):
            yield from func(shard, shard_messages)

    shuffled = messages.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", "kind", "sender"
    )
    return map_batches(shuffled, process_partition, schema)


def group_by_kind(
    messages: Iterable[ShardMessage],
) -> Iterator[tuple[int, Iterator[ShardMessage]]]:
    """Group a shard's messages by kind. The messages must already be sorted by kind."""
    return groupby(messages, attrgetter("kind"))


def coalesce_tables(tables: Iterable[Sequence[np.ndarray]]) -> Iterator[np.ndarray]:
    """Concatenate small tables, each a sequence of columns, flushing once `_TARGET_BATCH_ROWS` rows are buffered."""
    buffer, n_rows = [], 0
    for table in tables:
        buffer.append(table)
        n_rows += len(table[0])
        if n_rows >= _TARGET_BATCH_ROWS:
            yield np.hstack(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield np.hstack(buffer)


def write_parquet_file(folder: str, table: pa.Table, **options: object) -> str:
    """Write a Parquet file and return its URI. The file name is unique, so task attempts never collide."""
    filesystem, path = resolve_file_system(folder)
    filesystem.create_dir(path)
    filename = f"{uuid4().hex}.parquet"
    with filesystem.open_output_stream(f"{path}/{filename}") as stream:
        pq.write_table(table, stream, compression="zstd", **options)
    return f"{folder}/{filename}"


def read_parquet_file(uri: str, columns: list[str] | None = None) -> pa.Table:
    """Read a file written by `write_parquet_file`."""
    filesystem, path = resolve_file_system(uri)
    with filesystem.open_input_file(path) as stream:
        return pq.ParquetFile(stream).read(columns, use_threads=False)


def _compress_column(column: np.ndarray) -> bytes:
    """Delta-encode the column if it is ascending, then split it into byte planes and compress it with zstd."""
    is_ascending = bool((column[1:] >= column[:-1]).all())
    base = int(column[0])
    values = np.ascontiguousarray(
        np.diff(column, prepend=base) if is_ascending else column, np.int64
    )
    width = (int(values.view(np.uint64).max(initial=1)).bit_length() + 7) // 8
    planes = values.view(np.uint8).reshape(-1, 8)[:, :width].T.copy()
    return struct.pack(
        _HEADER_FORMAT, len(values), width, is_ascending, base
    ) + pa.compress(planes, "zstd", asbytes=True)


def _decompress_column(data: bytes) -> np.ndarray:
    length, width, is_ascending, base = struct.unpack_from(_HEADER_FORMAT, data)
    planes = np.frombuffer(
        pa.decompress(data[struct.calcsize(_HEADER_FORMAT) :], length * width, "zstd"),
        np.uint8,
    )
    values = np.zeros(length, np.int64)
    for byte_index, plane in enumerate(planes.reshape(width, length)):
        values.view(np.uint8)[byte_index::8] = plane
    return np.cumsum(values) + base if is_ascending else values
