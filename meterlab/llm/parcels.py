"""Shuffle arrays of small records by batching them into one row per sender and target.

Word counts and text fingerprints take a few bytes each, far less than Spark's per-row overhead. So, as in
MLlib's blocked ALS, a task packs all its records for one target into a single binary *message*. Spark
partitions, shuffles and stores the messages, and the target unpacks them into one NumPy array. Senders and
targets are ids of blocks or shards of bounded size.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.frames import union_all
from meterlab.llm.arrays import find_run_offsets, stable_argsort
from meterlab.llm.workspace import Workspace

MESSAGE_SCHEMA = "topic string, target long, sender long, records long, payload binary"

# Smaller payloads are not worth the compression overhead.
_MIN_COMPRESSED_BYTES = 256

# Payloads are large and already compressed. Small row groups limit reader and writer memory use.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


class Topic:
    """A named record type, defined by the NumPy dtype of each field."""

    def __init__(self, name: str, **fields: DTypeLike):
        self.name = name
        self.dtype = np.dtype(list(fields.items()))

    def pack(
        self, sender: int, targets: np.ndarray | int, **fields: np.ndarray
    ) -> pa.Table:
        """Serialize records into one message per target, preserving order. A scalar target receives all records."""
        records = np.empty(len(next(iter(fields.values()))), self.dtype)
        order = slice(None) if np.isscalar(targets) else stable_argsort(targets)
        for name in self.dtype.names:
            records[name] = fields[name][order]
        if np.isscalar(targets):
            unique_targets, offsets = np.array([targets]), np.array([0, len(records)])
        else:
            offsets = find_run_offsets(targets[order])
            unique_targets = targets[order[offsets[:-1]]]
        record_bytes = records.view(np.uint8).reshape(-1, self.dtype.itemsize)
        codec = pa.Codec("zstd", 1)
        payloads = [
            _encode(record_bytes[start:end], codec)
            for start, end in pairwise(offsets.tolist())
        ]
        return pa.table(
            {
                "topic": pa.repeat(self.name, len(payloads)),
                "target": unique_targets.astype(np.int64),
                "sender": np.full(len(payloads), sender, np.int64),
                "records": np.diff(offsets),
                "payload": pa.array(payloads, pa.binary()),
            }
        )

    def unpack(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Deserialize this topic's messages, returning the records ordered by sender and each record's sender."""
        topic_messages = messages.filter(
            pc.equal(messages["topic"], self.name)
        ).sort_by("sender")
        counts = topic_messages["records"].to_numpy()
        record_bytes = np.empty((counts.sum(), self.dtype.itemsize), np.uint8)
        codec = pa.Codec("zstd")
        start = 0
        for count, payload in zip(
            counts.tolist(), topic_messages["payload"].to_pylist()
        ):
            record_bytes[start : start + count] = _decode(
                payload, count, self.dtype.itemsize, codec
            )
            start += count
        return record_bytes.reshape(-1).view(self.dtype), np.repeat(
            topic_messages["sender"].to_numpy(), counts
        )

    def records(self, messages: pa.Table) -> np.ndarray:
        return self.unpack(messages)[0]

    def answers(self, messages: pa.Table, request_targets: np.ndarray) -> np.ndarray:
        """Return the responses to the records sent to ``request_targets``, in the original request order."""
        response_indices = np.empty(len(request_targets), np.int64)
        response_indices[stable_argsort(request_targets)] = np.arange(
            len(request_targets)
        )
        return self.records(messages).take(response_indices)


def filter_by_topic(messages: DataFrame, *topics: Topic) -> DataFrame:
    return messages.filter(F.col("topic").isin([topic.name for topic in topics]))


def map_messages_by_target(
    handler: Callable[[int, pa.Table], Iterable[pa.Table]],
    *message_dfs: DataFrame,
    schema: str = MESSAGE_SCHEMA
) -> DataFrame:
    """Call ``handler`` with each target and all its messages. It must yield at least one table matching ``schema``."""

    def process_group(key: tuple, messages: pa.Table) -> pa.Table:
        return pa.concat_tables(handler(key[0].as_py(), messages))

    return union_all(message_dfs).groupBy("target").applyInArrow(process_group, schema)


def map_each_message(
    handler: Callable[[int, pa.Table], pa.Table],
    messages: DataFrame,
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Call ``handler(target, message)`` for each message, without a shuffle."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, target in enumerate(batch["target"].to_pylist()):
                yield from handler(
                    target, pa.table(batch.slice(row_index, 1))
                ).to_batches()

    return messages.mapInArrow(process_batches, schema)


def store_messages(workspace: Workspace, messages: DataFrame) -> DataFrame:
    """Store messages partitioned by topic, so that reading one topic prunes the others."""
    return workspace.store(messages, ["topic"], _PARQUET_OPTIONS)


def _encode(record_bytes: np.ndarray, codec: pa.Codec) -> bytes:
    """Serialize records, transposing bytes before compression since the high bytes of most fields rarely vary."""
    if record_bytes.size >= _MIN_COMPRESSED_BYTES:
        compressed = codec.compress(record_bytes.T.tobytes(), asbytes=True)
        if len(compressed) < record_bytes.size:
            return compressed
    return record_bytes.tobytes()


def _decode(
    payload: bytes, count: int, record_size: int, codec: pa.Codec
) -> np.ndarray:
    if len(payload) == count * record_size:
        return np.frombuffer(payload, np.uint8).reshape(count, record_size)
    return (
        np.frombuffer(codec.decompress(payload, count * record_size), np.uint8)
        .reshape(record_size, count)
        .T
    )
