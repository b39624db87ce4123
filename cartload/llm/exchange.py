"""Shuffle fixed-width NumPy records in batched messages instead of individual rows.

With one row per shingle or suffix, Spark's row overhead would far exceed the few bytes of payload.
A message is one row holding all records from a ``sender`` to a ``target``. Packing and unpacking
are vectorized, so even with very many targets the cost is no worse than that of plain rows.
"""

import pickle
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.llm.arrays import sizes_to_offsets, runs, radix_argsort

MESSAGE_SCHEMA = "target long, sender long, records binary"
# Sentinel sender id for array messages, which hold a target's own state as whole arrays.
ARRAY_MESSAGE_SENDER = -1

_MESSAGE_COLUMNS = ["target", "sender", "records"]


def pack_records(records: np.ndarray, targets: np.ndarray, sender: int) -> pa.Table:
    """Pack records into one message per target, preserving their order within each target."""
    order = radix_argsort(targets)
    targets = targets[order].astype(np.int64, copy=False)
    starts, sizes = runs(targets)
    offsets = pa.array(sizes_to_offsets(sizes) * records.itemsize, pa.int32())
    buffers = [
        None,
        offsets.buffers()[1],
        pa.py_buffer(records.take(order).view(np.uint8)),
    ]
    payloads = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.table(
        [targets[starts], np.full(len(starts), sender), payloads], _MESSAGE_COLUMNS
    )


def unpack_records(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records in ``messages`` and the sender of each, skipping array messages."""
    messages = messages.filter(pc.not_equal(messages["sender"], ARRAY_MESSAGE_SENDER))
    payloads = messages["records"].combine_chunks()
    counts = pc.binary_length(payloads).to_numpy() // dtype.itemsize
    records = np.frombuffer(payloads.buffers()[2] or b"", dtype, counts.sum())
    return records, np.repeat(messages["sender"].to_numpy(), counts)


def pack_arrays(target: int, *arrays: np.ndarray) -> pa.Table:
    """Serialize arrays of any dtype and length into a single array message."""
    return pa.table(
        [[target], [ARRAY_MESSAGE_SENDER], [pickle.dumps(arrays)]], _MESSAGE_COLUMNS
    )


def unpack_arrays(messages: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Deserialize the single array message among a target's messages."""
    index = pc.index(messages["sender"], ARRAY_MESSAGE_SENDER).as_py()
    return pickle.loads(messages["records"][index].as_buffer())


def get_target(messages: pa.Table | pa.RecordBatch) -> int:
    """Return the target id shared by a group of messages."""
    return messages["target"][0].as_py()


def apply_by_target(
    df: DataFrame,
    handler: Callable[[pa.Table], pa.Table],
    num_partitions: int,
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Apply ``handler`` to each ``target`` group, assigning targets to partitions round-robin."""
    with_partition_id = df.withColumn(
        "task", F.pmod("target", F.lit(num_partitions)).cast("int")
    )
    by_target = with_partition_id.repartitionById(num_partitions, "task").groupBy(
        "task", "target"
    )
    return by_target.applyInArrow(lambda messages: handler(messages), schema)
