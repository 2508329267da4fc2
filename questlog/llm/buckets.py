"""Hashed values packed per bucket, so that Spark shuffles blocks instead of single values.

Tasks over texts find tens of millions of hashed values.  As rows of their own
they would cost more in row headers and sorting than in work.  A task therefore
packs what it found for one bucket into binary columns of one row; Spark shuffles
these rows by bucket, and each bucket is unpacked and compared as arrays.
Buckets cut the hash range evenly; their number follows
``spark.sql.shuffle.partitions``, which a cluster sets by its data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from questlog.llm.words import mix

BUCKETS_PER_PARTITION = 2


def bucket_count(spark: SparkSession) -> int:
    return BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack(hashes: np.ndarray, buckets: int, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket with a binary column for each of the given arrays."""
    bucket = ((mix(hashes) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.uint32)
    order = np.argsort(bucket.astype(np.uint16) if buckets < 1 << 16 else bucket, kind="stable")
    bucket = bucket[order]
    begin = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else np.zeros(0, np.int64)
    bounds = np.append(begin, len(bucket))
    arrays = [pa.array(bucket[begin].astype(np.int32))]
    for values in columns.values():
        values = values[order]
        offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
        arrays.append(pa.Array.from_buffers(pa.binary(), len(begin), [None, offsets, pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))]))
    return pa.record_batch(arrays, ["bucket", *columns])


def unpack(column: pa.ChunkedArray, dtype) -> np.ndarray:
    """All values of a packed column."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
