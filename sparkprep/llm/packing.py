"""Packed rows: many small records travel through a shuffle as one compressed binary value."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pack(table: pa.Table, level: int = 4) -> bytes:
    """The table as one zstd-compressed value; a higher level trades CPU time for shuffle bytes."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=level))
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(payload: bytes) -> pa.Table:
    return pa.ipc.open_stream(payload).read_all()


def bucket_count(df: DataFrame, column: str, bytes_per_bucket: int) -> int:
    """Buckets needed so that each gets about the given number of bytes of a text column."""
    total = df.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return 1 + total // bytes_per_bucket
