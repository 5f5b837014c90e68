"""Token ids in Arrow IPC files of equal-length sequences.

Documents are sorted by id over all files. Each file holds record batches of
fixed-size lists: ``ids`` (end token after each document, documents one after
the other) and ``mask`` (false for the padding at the end of a file). A reader
maps a file into memory and slices any sequence or document without copying.
An index table says in which file and where each document stands.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparklytics.llm.chunk_table import ChunkTable
from sparklytics.llm.text_map import ROWS_AT_ONCE

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 128
LONGEST_SMALL_VOCABULARY = 1 << 16


@lru_cache(maxsize=2)
def _encoder(path: str) -> ChunkTable:
    """One table for all tasks of a process, so that later tasks find the words known."""
    return ChunkTable(path)


class SequenceWriter:
    """Cuts a stream of ids into sequences and writes them in full batches."""

    def __init__(self, sink, id_type: pa.DataType, length: int, per_batch: int):
        self.id_type, self.length, self.room = id_type, length, length * per_batch
        self.schema = pa.schema([("ids", pa.list_(id_type, length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.parts: list[np.ndarray] = []
        self.held = self.written = 0

    def add(self, ids: np.ndarray) -> int:
        """Append ids and return the position of the first one in the file."""
        start = self.written + self.held
        while self.held + len(ids) >= self.room:
            fits = self.room - self.held
            self.parts.append(ids[:fits])
            ids = ids[fits:]
            self._flush()
        if len(ids):
            self.parts.append(ids)
            self.held += len(ids)
        return start

    def _flush(self) -> None:
        ids = np.concatenate(self.parts).astype(self.id_type.to_pandas_dtype())
        real = len(ids)
        ids = np.pad(ids, (0, -real % self.length))
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length)
                   for x in (ids, np.arange(len(ids)) < real)]
        self.file.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))
        self.parts, self.held, self.written = [], 0, self.written + real

    def close(self) -> None:
        if self.held:
            self._flush()
        self.file.close()


class SequenceFile:
    """Random access to one file; local files are mapped, not read."""

    def __init__(self, folder: str, name: str):
        store, path = pa.fs.FileSystem.from_uri(f"{folder}/{name}")
        local = isinstance(store, pa.fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(path) if local else store.open_input_file(path))
        self.room = len(self._ids(0))

    def _ids(self, batch: int) -> np.ndarray:
        return self.file.get_batch(batch).column(0).flatten().to_numpy()

    def slice(self, start: int, count: int) -> Iterator[np.ndarray]:
        """The ids from ``start`` on, in one view for each batch they lie in."""
        while count > 0:
            batch, at = divmod(start, self.room)
            view = self._ids(batch)[at:at + count]
            yield view
            start, count = start + len(view), count - len(view)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text",
                      length: int = SEQUENCE_LENGTH,
                      per_batch: int = SEQUENCES_PER_BATCH) -> DataFrame:
    """Write all documents below ``folder`` (a URI on shared storage) and return the index.

    Index columns: the id, ``file``, ``first`` (position in the file) and
    ``n_tokens`` with the end token. Null texts give the end token alone; rows
    with a null id come first; rows that share an id each have an entry. A task
    that runs again writes the same content and replaces its file in one step.
    """
    store, root = pa.fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    schema = pa.schema([("id", pa.int64()), ("file", pa.string()), ("first", pa.int64()),
                        ("n_tokens", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        id_type = pa.uint16() if encoder.size <= LONGEST_SMALL_VOCABULARY else pa.uint32()
        files, base = pa.fs.FileSystem.from_uri(folder)
        name = f"part-{TaskContext.get().partitionId():06d}.arrow"
        draft = f"{base}/.{name}-{uuid.uuid4().hex}"
        writer = sink = None
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                if writer is None:
                    sink = files.open_output_stream(draft)
                    writer = SequenceWriter(sink, id_type, length, per_batch)
                first, counts = [], []
                for ids in encoder.encode(part.column(1)):
                    ids = np.append(ids, np.uint32(end_id))
                    first.append(writer.add(ids))
                    counts.append(len(ids))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([name] * len(first)), pa.array(first, pa.int64()),
                     pa.array(counts, pa.int64())], schema=schema)
        if writer is not None:
            writer.close()
            sink.close()
            files.move(draft, f"{base}/{name}")

    index = (docs.select(F.col(id_col).cast("long").alias("id"),
                         F.coalesce(F.col(text_col), F.lit("")).alias("text"))
             .repartitionByRange("id").sortWithinPartitions("id", "text")
             .mapInArrow(write, "id long, file string, first long, n_tokens long"))
    index.write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index").withColumnRenamed("id", id_col)


def read_token_digests(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Read every document back from the files.

    Returns the id, ``start`` (ids of all documents before it, over all files),
    ``n_tokens`` and ``ids_crc32`` (of the ids as 32-bit little-endian integers).
    """
    index = spark.read.parquet(f"{folder}/index")
    # One row for each file.
    sizes = index.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    schema = pa.schema([(id_col, pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_crc32", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: tuple[str, SequenceFile] | None = None
        for batch in batches:
            sums = []
            for name, first, count in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                if opened is None or opened[0] != name:
                    opened = name, SequenceFile(folder, name)
                crc = 0
                for view in opened[1].slice(first, count):
                    crc = zlib.crc32(view.astype("<u4"), crc)
                sums.append(crc)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(4), batch.column(3), pa.array(sums, pa.int64())],
                schema=schema)

    placed = (index.join(offsets, "file")
              .select("id", "file", "first", "n_tokens",
                      (F.col("offset") + F.col("first")).alias("start")))
    return placed.mapInArrow(
        read, f"`{id_col}` long, start long, n_tokens long, ids_crc32 long")
