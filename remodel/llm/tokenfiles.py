"""Token ids on disk: one independent zstandard frame per document.

A file is a run of frames, each holding one document's ids as little-endian
unsigned 32-bit integers. A skippable frame with the document ids follows, and
the seek table comes last: compressed size, size and checksum of every frame,
in the layout of zstandard's seekable format. A reader takes the seek table,
then decompresses only the documents it wants, and any zstandard tool can
unpack the whole file.

Tasks write under names of their own and report them in a table; only files in
that table count, so a task that is run twice leaves no double documents.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remodel.llm import bpe, textbuf
from remodel.session import bound_batches

IDS_MAGIC, SEEK_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
NO_ID = np.iinfo(np.int64).min
ROWS_OUT = 2000


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes frames to an open binary file; :meth:`finish` adds the tables."""

    def __init__(self, out, level: int = 3):
        self.out, self.pack = out, zstandard.ZstdCompressor(level=level).compress
        self.doc_ids: list[int] = []
        self.entries: list[tuple[int, int, int]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        data = ids.astype("<u4").tobytes()
        packed = self.pack(data)
        self.out.write(packed)
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.entries.append((len(packed), len(data), _checksum(data)))

    def finish(self) -> None:
        names = np.array(self.doc_ids, "<i8").tobytes()
        table = np.array(self.entries, ENTRY).tobytes()
        footer = struct.pack("<IBI", len(self.entries), CHECKSUMS, FOOTER_MAGIC)
        self.out.write(struct.pack("<II", IDS_MAGIC, len(names)) + names)
        self.out.write(struct.pack("<II", SEEK_MAGIC, len(table) + len(footer)) + table + footer)


def read_token_file(source, wanted: Iterable[int] | None = None):
    """Yield (doc_id, ids before it in the file, ids) from an open file, all or the wanted ones."""
    size = source.size()
    source.seek(size - 9)
    count, flags, magic = struct.unpack("<IBI", source.read(9))
    if magic != FOOTER_MAGIC or not flags & CHECKSUMS:
        raise ValueError("not a token file")
    tables = 8 + 8 * count + 8 + ENTRY.itemsize * count + 9
    source.seek(size - tables)
    raw = source.read(tables)
    names = np.frombuffer(raw, "<i8", count, 8)
    entries = np.frombuffer(raw, ENTRY, count, 16 + 8 * count)
    at = np.cumsum(entries["packed"], dtype=np.int64) - entries["packed"]
    before = (np.cumsum(entries["size"], dtype=np.int64) - entries["size"]) // 4
    unpack = zstandard.ZstdDecompressor().decompress
    chosen = range(count) if wanted is None else np.flatnonzero(np.isin(names, list(wanted)))
    for k in chosen:
        source.seek(int(at[k]))
        data = unpack(source.read(int(entries["packed"][k])), max_output_size=int(entries["size"][k]))
        if _checksum(data) != entries["checksum"][k]:
            raise ValueError(f"frame {k} is damaged")
        yield (None if names[k] == NO_ID else int(names[k])), int(before[k]), np.frombuffer(data, "<u4")


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text, append ``end_id``, and write files in ascending document id.

    ``folder`` is new and lies in storage that all executors reach. Returns the
    table of files: ``file``, ``part`` (their order), ``docs``, ``tokens``.
    Null texts count as empty; null ids come first; repeated ids all stay.
    """
    bound_batches(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = bpe.load(tokenizer)
        part = TaskContext.get().partitionId()
        files, base = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)
        name, out, writer, tokens = f"part-{part:05d}-{uuid.uuid4().hex}.zst", None, None, 0
        for batch in batches:
            names = batch.column(0).to_pylist()
            for s in textbuf.text_slices(batch.column(1)):
                if writer is None:
                    files.create_dir(base)
                    out = files.open_output_stream(f"{base}/{name}", compression=None)
                    writer = TokenFileWriter(out)
                ids, edges = pairs.encode(s)
                for k in range(len(s)):
                    writer.add(names[s.first + k], np.append(ids[edges[k]:edges[k + 1]], end_id))
                tokens += len(ids) + len(s)
        if writer:
            writer.finish()
            out.close()
            yield pa.RecordBatch.from_pydict(
                {"file": [name], "part": [part], "docs": [len(writer.entries)], "tokens": [tokens]})

    rows = docs.select(F.col(doc_id).cast("long"), F.col(text))
    table = f"{folder}/files"
    (rows.repartitionByRange(rows.columns[0]).sortWithinPartitions(rows.columns[0])
     .mapInArrow(write, "file string, part long, docs long, tokens long")
     .write.parquet(table))
    return docs.sparkSession.read.parquet(table)


def read_token_files(spark: SparkSession, folder: str, wanted: list[int] | None = None) -> DataFrame:
    """Documents of a folder of token files: ``doc_id``, ``start``, ``ids``.

    ``start`` counts the ids of all documents before it in the whole folder.
    With ``wanted``, only those documents are decompressed.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)
        for batch in batches:
            for name, offset in zip(*(c.to_pylist() for c in batch.columns)):
                with files.open_input_file(f"{base}/{name}") as source:
                    rows = []
                    for doc_id, before, ids in read_token_file(source, wanted):
                        rows.append((doc_id, offset + before, ids.tobytes()))
                        if len(rows) == ROWS_OUT:
                            yield _batch(rows)
                            rows = []
                    yield _batch(rows)

    table = spark.read.parquet(f"{folder}/files")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = table.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"))
    return (files.repartition(max(1, table.count()))
            .mapInArrow(read, "doc_id long, start long, ids binary"))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    doc_id, start, ids = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()), pa.array(ids, pa.binary())],
        ["doc_id", "start", "ids"])
