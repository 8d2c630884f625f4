"""Token ids as Arrow stream files of equal-length sequences, for training readers.

All documents form one stream of ids in ascending order of ``doc_id``. Each task writes
its range of documents to a file of its own: record batches of fixed-size lists, ``ids``
and a ``mask`` that tells ids from the padding after the file's last document. Every batch
but the last has the same number of sequences, so a reader that maps the file finds any
sequence by its number without copying or decoding anything. A Parquet table beside the
files lists each file's documents; files that it doesn't name, left by tasks that were run
again, are no part of the result.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from area_analytics.llm.tokenize import PartEncoder

SEQUENCE_LENGTH = 2048
SEQUENCES_IN_BATCH = 256
#: Documents listed in one row of the table beside the files, and ids read back by one task (about).
DOCUMENTS_IN_ROW, IDS_IN_TASK = 1_000, 16_000_000
_FILES = "file string, part int, place bigint, doc_ids array<bigint>, lengths array<bigint>"


@dataclass(frozen=True)
class TokenFormat:
    """Length of the sequences and number type of the ids: 32 bits if ``wide``, else 16."""

    length: int = SEQUENCE_LENGTH
    wide: bool = False

    @property
    def number(self) -> np.dtype:
        return np.dtype("<u4" if self.wide else "<u2")

    @property
    def schema(self) -> pa.Schema:
        number = pa.uint32() if self.wide else pa.uint16()
        return pa.schema([("ids", pa.list_(number, self.length)), ("mask", pa.list_(pa.bool_(), self.length))])

    def batch(self, ids: np.ndarray) -> pa.RecordBatch:
        """The ids as sequences, the last one padded."""
        rows = -(-len(ids) // self.length)
        padded = np.zeros(rows * self.length, dtype=self.number)
        padded[: len(ids)] = ids
        mask = np.arange(len(padded)) < len(ids)
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(values), self.length) for values in (padded, mask)]
        return pa.record_batch(columns, schema=self.schema)


class SequenceFile:
    """Random access to a written file; local files are mapped, so nothing is copied."""

    def __init__(self, path: str):
        system, inner = fs.FileSystem.from_uri(path)
        source = pa.memory_map(inner) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(inner)
        self.batches = list(pa.ipc.open_stream(source))

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence, counted from 0."""
        batch, row = self.batches[number // SEQUENCES_IN_BATCH], number % SEQUENCES_IN_BATCH
        ids, mask = (column[row].values for column in batch.columns)
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def span(self, start: int, length: int) -> np.ndarray:
        """``length`` ids from place ``start`` of the file's stream on."""
        parts = []
        while length > 0:
            batch = self.batches[start // self._in_batch]
            within = start % self._in_batch
            parts.append(batch.column("ids").flatten().slice(within, length).to_numpy())
            start, length = start + len(parts[-1]), length - len(parts[-1])
        return np.concatenate(parts) if parts else np.empty(0, dtype=np.uint32)

    @property
    def _in_batch(self) -> int:
        return SEQUENCES_IN_BATCH * self.batches[0].schema.field("ids").type.list_size


def write_token_files(documents: DataFrame, encoder: PartEncoder, end_id: int, folder: str, form: TokenFormat | None = None) -> None:
    """Writes the ids of all ``documents``, each followed by ``end_id``, to a new ``folder``.

    Needs ``doc_id`` and ``text``; a null text is empty, a null ``doc_id`` comes first, and
    rows with one ``doc_id`` follow each other in the order of a hash of their texts.
    ``folder`` must be reachable by all executors. By default, ids take 16 bits if all ids
    of the vocabulary fit; a ``form`` that is too narrow for them is refused.
    """
    largest = max(encoder.largest_id(), end_id)
    form = form or TokenFormat(wide=largest > np.iinfo(np.uint16).max)
    if largest > np.iinfo(form.number).max:
        raise ValueError(f"ids up to {largest} don't fit into {form.number.itemsize * 8} bits")
    shared = documents.sparkSession.sparkContext.broadcast(encoder)
    folder = folder.rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        path = f"{folder}/ids/part-{part:06d}-{uuid.uuid4().hex[:12]}.arrow"
        writer, waiting, waits, place = _Writer(path, form), [], 0, 0
        full = SEQUENCES_IN_BATCH * form.length
        for batch in batches:
            lengths: list[int] = []
            for ids in shared.value.encode(batch.column("text"), end_id):
                lengths.append(len(ids))
                waiting.append(ids.astype(form.number))
                waits += len(ids)
                if waits < full:
                    continue
                joined = np.concatenate(waiting)
                for start in range(0, waits - full + 1, full):
                    writer.write(joined[start : start + full])
                waiting, waits = [joined[waits - waits % full :].copy()], waits % full
            for first in range(0, len(lengths), DOCUMENTS_IN_ROW):
                some = lengths[first : first + DOCUMENTS_IN_ROW]
                doc_ids = batch.column("doc_id").slice(first, len(some)).to_pylist()
                columns = [[path], pa.array([part], pa.int32()), pa.array([place], pa.int64()), [doc_ids], [some]]
                yield pa.record_batch(columns, names=["file", "part", "place", "doc_ids", "lengths"])
                place += sum(some)
        if waits:
            writer.write(np.concatenate(waiting))
        writer.close()

    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("_hash"))
    # The hash lets a range end within the rows of one doc_id, however many they are.
    ordered = texts.repartitionByRange("doc_id", "_hash").sortWithinPartitions("doc_id", "_hash").select("doc_id", "text")
    ordered.mapInArrow(write, _FILES).write.parquet(f"{folder}/files")


class _Writer:
    """A file that is created with its first ids."""

    def __init__(self, path: str, form: TokenFormat):
        self.path, self.form, self.stream = path, form, None

    def write(self, ids: np.ndarray) -> None:
        if self.stream is None:
            system, inner = fs.FileSystem.from_uri(self.path)
            system.create_dir(inner.rpartition("/")[0], recursive=True)
            self.sink = system.open_output_stream(inner)
            self.stream = pa.ipc.new_stream(self.sink, self.form.schema)
        self.stream.write_batch(self.form.batch(ids))

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()
            self.sink.close()


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a written folder: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before; ``ids`` holds little-endian unsigned
    32-bit numbers.
    """
    files = spark.read.schema(_FILES).parquet(f"{folder.rstrip('/')}/files")
    files = files.withColumn("size", F.expr("aggregate(lengths, 0L, (sum, n) -> sum + n)"))
    sizes = files.groupBy("part").agg(F.sum("size").alias("ids"))
    before = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")  # one row for each file
    total = files.agg(F.count("*").alias("rows"), F.sum("size").alias("ids")).first()
    # The table of files is small, so its rows are dealt by the ids that they stand for.
    tasks = max((total.ids or 0) // IDS_IN_TASK, min(total.rows, spark.sparkContext.defaultParallelism), 1)
    placed = files.join(sizes.select("part", before.alias("before")), "part")
    placed = placed.repartition(int(tasks), F.col("part"), F.expr(f"place div {IDS_IN_TASK}")).sortWithinPartitions("part", "place")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = lru_cache(1)(SequenceFile)
        for batch in batches:
            for row in batch.to_pylist():
                source, lengths = opened(row["file"]), row["lengths"]
                starts = row["place"] + np.cumsum([0, *lengths[:-1]])
                ids = [source.span(int(start), n).astype("<u4").tobytes() for start, n in zip(starts, lengths, strict=True)]
                columns = [row["doc_ids"], starts + row["before"], lengths, ids]
                types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                arrays = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
                yield pa.record_batch(arrays, names=["doc_id", "start", "n_tokens", "ids"])

    return placed.select("file", "place", "doc_ids", "lengths", "before").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
