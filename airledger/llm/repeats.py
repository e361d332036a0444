"""Find duplicate fingerprints in a dataset where most fingerprints are unique."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from airledger.llm.arrays import run_start_mask, mix64, stable_argsort
from airledger.operators.sizing import get_parallelism

# Number of records a task holds in memory at once, on either side of the shuffle.
_RECORDS_PER_BATCH = 500_000

Extractor = Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]]


def find_duplicate_key_records(
    df: DataFrame, extract: Extractor, record_dtype: np.dtype, expected: int
) -> DataFrame:
    """Apply ``extract`` to ``df`` and return exactly those records whose key occurs more than once.

    ``record_dtype`` must include the 64-bit fields ``key`` and ``doc_id``. ``expected`` is the estimated record
    count, used to size the hash buckets. Records are shuffled as binary packets, one per bucket per batch,
    which take about half the space of the equivalent rows.

    Hot keys do not cause skew. Two records per key from each batch are enough for its bucket to detect duplicates;
    the rest are known duplicates and are partitioned by document into buckets with negative ids.
    """
    n_buckets = max(
        expected // _RECORDS_PER_BATCH, 4 * get_parallelism(df.sparkSession)
    )
    schema = pa.schema(
        [(name, pa.from_numpy_dtype(record_dtype[name])) for name in record_dtype.names]
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _rebatch_records(extract(batches)):
            yield _pack_records(records, n_buckets)

    def find_bucket_duplicates(packets: pa.Table) -> pa.Table:
        records = _unpack_records(packets["packet"].to_pylist(), record_dtype)
        if packets["bucket"][0].as_py() >= 0:
            records = records[_find_frequent_key_indices(records["key"], 1)]
        return pa.table(
            [np.ascontiguousarray(records[name]) for name in record_dtype.names],
            schema=schema,
        )

    packets = df.mapInArrow(pack_partition, "bucket BIGINT, packet BINARY")
    return packets.groupBy("bucket").applyInArrow(
        find_bucket_duplicates, from_arrow_schema(schema)
    )


def _rebatch_records(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk)
        if count >= _RECORDS_PER_BATCH:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def _find_frequent_key_indices(keys: np.ndarray, threshold: int) -> np.ndarray:
    """Return the indices of keys that occur more than ``threshold`` times."""
    sorted_keys = np.sort(keys)
    frequent_keys = sorted_keys[threshold:][
        sorted_keys[threshold:] == sorted_keys[:-threshold]
    ]
    return np.flatnonzero(
        pc.is_in(pa.array(keys), pa.array(frequent_keys)).to_numpy(zero_copy_only=False)
    )


def _pack_records(records: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    keys = np.ascontiguousarray(records["key"])
    hot_indices = _find_frequent_key_indices(keys, 2)
    hot_indices = hot_indices[np.argsort(keys[hot_indices], kind="stable")]
    known_duplicates = hot_indices[2:][keys[hot_indices[2:]] == keys[hot_indices[:-2]]]
    bucket_ids = _hash_to_bucket(keys, n_buckets)
    bucket_ids[known_duplicates] = -1 - _hash_to_bucket(
        records["doc_id"][known_duplicates], n_buckets
    )

    order = stable_argsort(bucket_ids)
    bucket_ids = bucket_ids[order]
    starts = np.flatnonzero(run_start_mask(bucket_ids))
    record_bytes = records.view(np.uint8).reshape(len(records), -1).take(order, axis=0)
    # Transpose into byte planes (all first bytes, then all second bytes, etc.) so unused bytes compress well in the shuffle.
    packets = [chunk.T.tobytes() for chunk in np.split(record_bytes, starts[1:])]
    return pa.record_batch(
        {"bucket": bucket_ids[starts], "packet": pa.array(packets, pa.binary())}
    )


def _unpack_records(packets: list[bytes], record_dtype: np.dtype) -> np.ndarray:
    byte_planes = np.hstack(
        [
            np.frombuffer(packet, np.uint8).reshape(record_dtype.itemsize, -1)
            for packet in packets
        ]
    )
    return np.frombuffer(byte_planes.T.tobytes(), record_dtype)


def _hash_to_bucket(values: np.ndarray, n_buckets: int) -> np.ndarray:
    return (((mix64(values.view(np.uint64)) >> 32) * np.uint64(n_buckets)) >> 32).view(
        np.int64
    )
