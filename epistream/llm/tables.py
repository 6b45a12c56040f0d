"""Small helpers for operators that pass Arrow batches through Python."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from epistream.session import fresh_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later stages read the files, so neither a second use nor a lost executor
    computes the rows again.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def shuffle_width(spark: SparkSession) -> int:
    """How many partitions the session deals shuffled rows to."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def unused_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` doesn't have yet."""
    return stem if stem not in df.columns else f"{stem}_{uuid.uuid4().hex[:8]}"


def extended(schema: StructType, added: str) -> StructType:
    """``schema`` with the columns of the DDL string ``added``, replacing namesakes."""
    new = StructType.fromDDL(added)
    return StructType([StructField(f.name, f.dataType, True) for f in schema
                       if f.name not in new.names] + new.fields)


def with_arrays(rows: pa.RecordBatch, **arrays: object) -> pa.RecordBatch:
    """``rows`` with the given columns appended, replacing namesakes."""
    kept = [n for n in rows.schema.names if n not in arrays]
    columns = [rows.column(n) for n in kept] + [
        a if isinstance(a, pa.Array) else pa.array(a) for a in arrays.values()]
    return pa.RecordBatch.from_arrays(columns, names=[*kept, *arrays])


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """``values[bounds[i]:bounds[i + 1]]`` as one binary value each."""
    values = np.ascontiguousarray(values)
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def unpacked(column: pa.Array, dtype: type) -> np.ndarray:
    """All numbers of a binary column, joined."""
    return np.frombuffer(b"".join(v for v in column.to_pylist() if v), dtype=dtype)
