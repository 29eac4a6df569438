"""A Spark data source for the lines of text files, whatever the files are called.

Spark's own text reader skips files whose names begin with ``_`` or ``.`` and does not say
where in its file a line stood. This source reads every file of a folder whose name has the
wanted ending, and gives each line its file's name and the byte it begins at, so that the first
line of a file can be told from an equal one further down. Only a line feed ends a line.

Large files are split into byte ranges that tasks read on their own; a line belongs to the range
that it begins in. Folders can lie on any file system that pyarrow opens by its URI: local or
mounted disks, HDFS, S3 and Google Cloud Storage.

    spark.dataSource.register(TextLines)
    spark.read.format("text_lines").option("suffix", ".csv").load("/data/exports")
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "file_name string, position long, line string"
RANGE_BYTES = 64_000_000
BLOCK_BYTES = 4_000_000
_LINE_FEED = 10


@dataclass
class ByteRange(InputPartition):
    """The lines of a file that begin from byte ``start`` up to, but not at, byte ``end``."""

    path: str
    start: int
    end: int


def _open(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else os.path.abspath(path))


def lines_of_block(block: bytes, name: str, position: int, end: int) -> pa.RecordBatch:
    """The lines of ``block``, which begins with one at byte ``position``, that begin before byte ``end``."""
    content = np.frombuffer(block, np.uint8)
    breaks = np.flatnonzero(content == _LINE_FEED)
    begins = np.concatenate(([0], breaks + 1))
    begins = begins[begins < len(content)]
    stops = np.append(breaks, len(content))[: len(begins)]
    count = int(np.searchsorted(begins, end - position))
    # Without line feeds, every line begins as many bytes earlier as there are lines before it.
    offsets = np.append(begins, stops[-1:] + 1)[: count + 1] - np.arange(count + 1)
    if count:
        offsets[count] = stops[count - 1] - (count - 1)
    text = content[content != _LINE_FEED]
    line = pa.Array.from_buffers(
        pa.string(), count, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(text)]
    )
    return pa.RecordBatch.from_arrays(
        [pa.array([name] * count, pa.string()), pa.array(begins[:count] + position), line], ["file_name", "position", "line"]
    )


class _Reader(DataSourceReader):
    def __init__(self, folder: str, suffix: str, range_bytes: int, block_bytes: int) -> None:
        self.folder, self.suffix, self.range_bytes, self.block_bytes = folder, suffix, range_bytes, block_bytes

    def partitions(self) -> list[InputPartition]:
        from pyarrow import fs

        system, root = _open(self.folder)
        files = [f for f in system.get_file_info(fs.FileSelector(root)) if f.is_file and f.base_name.endswith(self.suffix)]
        ranges = [
            ByteRange(f.base_name, start, min(start + self.range_bytes, f.size))
            for f in sorted(files, key=lambda f: f.base_name)
            for start in range(0, f.size, self.range_bytes)
        ]
        return ranges or [ByteRange("", 0, 0)]

    def read(self, partition: ByteRange) -> Iterator[pa.RecordBatch]:
        if partition.start == partition.end:
            return
        system, root = _open(self.folder)
        with system.open_input_file(f"{root}/{partition.path}") as file:
            # The line that begins at ``start`` is this range's if the byte before it ends a line.
            position = max(0, partition.start - 1)
            file.seek(position)
            held, skipping = b"", partition.start > 0
            while position < partition.end:
                block = file.read(self.block_bytes)
                held += block
                cut = held.find(b"\n") + 1 if skipping else held.rfind(b"\n") + 1
                if skipping and cut:
                    held, position, skipping = held[cut:], position + cut, False
                    cut = held.rfind(b"\n") + 1
                if not block:
                    cut = 0 if skipping else len(held)
                if cut and not skipping:
                    yield lines_of_block(held[:cut], partition.path, position, partition.end)
                    held, position = held[cut:], position + cut
                if not block:
                    return


class TextLines(DataSource):
    """``file_name``, ``position`` and ``line`` of every line in a folder's files.

    Options: ``suffix`` (ending of the file names to read, all by default), ``range_bytes`` (bytes
    of a file that one task reads) and ``block_bytes`` (bytes it holds at a time).
    """

    @classmethod
    def name(cls) -> str:
        return "text_lines"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        options = self.options
        return _Reader(
            options["path"].rstrip("/"),
            options.get("suffix", ""),
            int(options.get("range_bytes", RANGE_BYTES)),
            int(options.get("block_bytes", BLOCK_BYTES)),
        )


def read_text_lines(spark: SparkSession, folder: str, suffix: str = "", **options: int) -> DataFrame:
    """The lines of all files in ``folder`` whose names end with ``suffix``."""
    spark.dataSource.register(TextLines)
    return spark.read.format("text_lines").options(suffix=suffix, **options).load(folder)
