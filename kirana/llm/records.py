"""Token records: a corpus as binary files that training jobs read in any order.

A file holds one record per document, in ascending order of doc_id over all
files:

    length of the payload     8 bytes
    masked CRC-32 of those    4 bytes
    payload                   1 byte (1: has a doc_id), doc_id in 8 bytes, token ids
    masked CRC-32 of it       4 bytes

All numbers are little-endian. Ids take two bytes if the vocabulary fits, else
four; the file's first byte says which. An index file beside it (``.idx``) has
every record's position as an 8-byte number, for reading in shuffled order. A
masked checksum is rotated by 15 bits and shifted by a constant, so that data
which contain checksums are still told apart.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.bpe import encoder_for, read_definition
from kirana.llm.common import read_table
from kirana.session import work_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
#: Files that a task keeps open while it reads records in shuffled order.
OPEN_FILES = 64


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(doc_id: int | None, ids: np.ndarray) -> bytes:
    payload = struct.pack("<?q", doc_id is not None, doc_id or 0) + ids.tobytes()
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def next_record(stream, kind: str, name: str = "") -> tuple[int | None, np.ndarray] | None:
    """``(doc_id, ids)`` of the record at the stream's position, None at its end; raises ValueError where a checksum or length is wrong."""
    if not (head := stream.read(12)):
        return None
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked_crc(head[:8]):
        raise ValueError(f"damaged record length in {name}")
    payload, check = stream.read(struct.unpack("<Q", head[:8])[0]), stream.read(4)
    if len(check) < 4 or struct.unpack("<I", check)[0] != masked_crc(payload):
        raise ValueError(f"damaged record in {name}")
    known, doc_id = struct.unpack_from("<?q", payload)
    return doc_id if known else None, np.frombuffer(payload, kind, offset=9)


def records_in(stream, name: str = "") -> Iterator[tuple[int | None, np.ndarray]]:
    """All records of a file, in order."""
    kind = f"<u{stream.read(1)[0]}"
    while record := next_record(stream, kind, name):
        yield record


def write_records(docs: DataFrame, definition: str, folder: str, end_id: int | None = END_ID) -> list[tuple[str, int, int]]:
    """Encode ``docs(doc_id, text)`` into files under ``folder``: ``(file, documents, token ids)`` in order.

    NULL texts count as empty; every document ends with ``end_id`` if given.
    Rows without a doc_id come first. A task that is run again writes a new file
    and only the file of the run that counted is returned.
    """
    sent = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(sent.value)
        kind = np.dtype("<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        end = np.array([] if end_id is None else [end_id], kind)
        shard = TaskContext.get().partitionId()
        store, at = fs.FileSystem.from_uri(f"{folder}/{shard:06d}-{uuid.uuid4().hex[:12]}.rec")
        store.create_dir(at.rpartition("/")[0])
        n_tokens, places, place = 0, [], 1
        with store.open_output_stream(at, buffer_size=1 << 20) as out:
            out.write(bytes([kind.itemsize]))
            for batch in batches:
                for k in range(0, batch.num_rows, 500):
                    part = batch.slice(k, 500)
                    for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1))):
                        ids = np.concatenate([np.frombuffer(ids, "<u4").astype(kind), end])
                        record = framed(doc_id, ids)
                        out.write(record)
                        places.append(place)
                        place += len(record)
                        n_tokens += len(ids)
        with store.open_output_stream(f"{at}.idx") as out:
            out.write(np.array(places, "<u8").tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array([shard]), pa.array([at.rpartition("/")[2]]), pa.array([len(places)]), pa.array([n_tokens])],
            ["shard", "file", "docs", "tokens"])

    files = (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
             .mapInArrow(run, "shard long, file string, docs long, tokens long"))
    return [(f"{folder}/{r.file}", r.docs, r.tokens) for r in sorted(files.collect(), key=lambda r: r.shard)]


def read_records(spark: SparkSession, files: list[tuple[str, int, int]]) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every record of ``files``, as ``write_records`` lists them.

    ``start`` counts the ids of all records before; ``ids_crc32`` is over the ids as 32-bit integers.
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if not files:
        return spark.createDataFrame([], schema)
    starts = [0, *accumulate(n for _, _, n in files)]
    sent = spark.sparkContext.broadcast([(f, start) for (f, _, _), start in zip(files, starts)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i in (i for batch in batches for i in batch.column(0).to_pylist()):
            file, start = sent.value[i]
            store, at = fs.FileSystem.from_uri(file)
            rows = []
            with store.open_input_stream(at, buffer_size=1 << 20) as stream:
                for doc_id, ids in records_in(stream, file):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                    if len(rows) == 10_000:
                        yield _batch(rows)
                        rows = []
            if rows:
                yield _batch(rows)

    return spark.range(0, len(files), 1, len(files)).mapInArrow(run, schema)


def shuffled_records(spark: SparkSession, files: list[tuple[str, int, int]], seed: int = 0) -> DataFrame:
    """``(doc_id, ids)`` of every record of ``files`` once, in an order that ``seed`` sets.

    Only positions from the index files are shuffled. Each task then reads its
    records where they lie, so a training job can start each pass with a new seed
    and no copy of the corpus. No files give no rows.
    """
    schema = "doc_id long, ids array<int>"
    if not files:
        return spark.createDataFrame([], schema)
    sent = spark.sparkContext.broadcast([f for f, _, _ in files])

    def positions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i in (i for batch in batches for i in batch.column(0).to_pylist()):
            store, at = fs.FileSystem.from_uri(f"{sent.value[i]}.idx")
            with store.open_input_stream(at) as stream:
                while data := stream.read(8 << 16):
                    places = np.frombuffer(data, "<i8")
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(places), i)), pa.array(places)], ["file", "place"])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(OPEN_FILES)
        def opened(i: int):
            store, at = fs.FileSystem.from_uri(sent.value[i])
            file = store.open_input_file(at)
            return file, f"<u{file.read(1)[0]}"

        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                found = []
                for i, place in zip(*(c.to_pylist() for c in batch.slice(k, 500).columns[:2])):
                    file, kind = opened(i)
                    file.seek(place)
                    found.append(next_record(file, kind, sent.value[i]))
                offsets = np.append(0, np.cumsum([len(ids) for _, ids in found]))
                ids = pa.array(np.concatenate([ids for _, ids in found]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array([d for d, _ in found], pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)],
                                                 ["doc_id", "ids"])

    turn = F.xxhash64(F.lit(seed), "file", "place")
    return (spark.range(0, len(files), 1, len(files)).mapInArrow(positions, "file long, place long").withColumn("turn", turn)
            .repartitionByRange("turn").sortWithinPartitions("turn").mapInArrow(read, schema))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token records and return what the files hold: place, length and checksum of each."""
    folder = work_dir(spark, "token-records")
    return read_records(spark, write_records(read_table(spark, source_dir, "documents"), read_definition(BYTE_TOKENIZER), folder))
