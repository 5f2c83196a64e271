"""Read a Hadoop SequenceFile dataset as a table of files."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rasterloom.runtime import repartition_by_keys
from rasterloom.sources.folders import scan_files
from rasterloom.storage import DEFAULT_STORAGE, S3_SCHEMES, Storage, to_hadoop_uri
from rasterloom.tasks import Record, map_records

KEY_CLASS = "org.apache.hadoop.io.Text"
VALUE_CLASS = "org.apache.hadoop.io.BytesWritable"

# Header: version 6, key and value class names, no compression and no metadata. It is followed by a
# 16-byte sync marker, which is repeated between records, prefixed with SYNC_ESCAPE.
_CLASS_NAMES = b"".join(
    bytes([len(name)]) + name.encode() for name in (KEY_CLASS, VALUE_CLASS)
)
HEADER = b"SEQ\x06" + _CLASS_NAMES + bytes(6)
SYNC_ESCAPE = b"\xff" * 4

_SYNC_BYTES = 16
_RECORD_SCHEMA = "path string, content binary"


def read_sequencefile(
    spark: SparkSession, source: str, storage: Storage = DEFAULT_STORAGE
) -> DataFrame:
    """Read the records under a folder or glob, with keys as ``path`` and values as ``content``.

    Keys need not be unique. Spark has no DataFrame source for this format, hence the RDD. Stock
    Hadoop cannot access S3, so uncompressed part files there are streamed through ``storage``.
    """
    if source.partition("://")[0].lower() in S3_SCHEMES:
        parts = repartition_by_keys(
            scan_files(spark, source, storage).where("length > 0"), "path"
        )
        return map_records(
            parts.select("uri"),
            partial(_read_part_files, storage=storage),
            _RECORD_SCHEMA,
        )
    records_rdd = spark.sparkContext.sequenceFile(
        to_hadoop_uri(source), KEY_CLASS, VALUE_CLASS
    )
    return spark.createDataFrame(records_rdd, _RECORD_SCHEMA, verifySchema=False)


def _read_part_files(parts: Iterator[Record], storage: Storage) -> Iterator[Record]:
    for part in parts:
        filesystem, path = storage.locate(part["uri"])
        with filesystem.open_input_stream(
            path, compression=None, buffer_size=1 << 20
        ) as stream:
            if not stream.read(len(HEADER) + _SYNC_BYTES).startswith(HEADER):
                raise ValueError(
                    f"{part['uri']} is not a plain SequenceFile of names and bytes"
                )
            while length_prefix := stream.read(4):
                if length_prefix == SYNC_ESCAPE:
                    stream.read(_SYNC_BYTES)
                    continue
                key = stream.read(*struct.unpack(">i", stream.read(4)))
                content = stream.read(*struct.unpack(">i", stream.read(4)))
                name = key[1 if key[0] < 128 else 0x91 - key[0] :]
                yield {"path": name.decode(), "content": content}
