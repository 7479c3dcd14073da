"""Token-id files: one framed binary record per document, and an index of where each stands.

A record is

    8 bytes   length of the payload, unsigned, little-endian
    4 bytes   masked CRC-32 of those 8 bytes
    payload   doc_id (8 bytes, signed), bytes per id (1 byte), the ids
    4 bytes   masked CRC-32 of the payload
    1 byte    line feed

A null doc_id is stored as the lowest 64-bit integer. Files and the records in
them follow ascending doc_id. A file holds a bounded number of bytes, whatever the
number of tasks. The index is a Parquet table beside them, so records can be read
in any order: only the files that hold them are opened.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm.pieces import ENCODED_BYTES, PieceEncoder
from ledgerflow.llm.spans import slices

NO_ID = -(1 << 63)
_HEAD = "<QI"
_PAYLOAD = "<qB"
# Number of the writing task and of the file within it; text order would put 100000 before 99999.
PLACE = r"part-(\d+)-.*-c(\d+)"
FILE_BYTES = 16_000_000
_RECORDS = "doc_id long, ids array<int>"
_INDEX = "file string, offset long, size long, doc_id long, n_tokens long, ids_crc32 long, before long"


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted, so that data that itself holds checksums stays well checked."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: bytes) -> PieceEncoder:
    """One for each tokenizer and Python worker; it serves all tasks that the worker runs."""
    tokenizer = Tokenizer.from_str(tokenizer_json.decode())
    tokenizer.encode_special_tokens = True
    kind = np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.uint32

    def encode(pieces: list[str]) -> list[bytes]:
        return [np.array(x.ids, kind).tobytes() for x in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    return PieceEncoder(encode, kind)


def write_token_files(
    documents: DataFrame, path: str, tokenizer_path: str, end_id: int, file_bytes: int = FILE_BYTES
) -> None:
    """Encode every whole ``text`` with a byte-level tokenizer, add ``end_id``, and write the records under ``path``.

    Strings of special tokens in a text are ordinary text. A null or empty text
    holds the end id alone; repeated ids keep one record each. ``path`` must
    not exist yet. A file ends with the record that takes it to ``file_bytes``.
    """
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_bytes())

    def frame(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json.value)
        end, width = np.array([end_id], encoder.kind).tobytes(), np.dtype(encoder.kind).itemsize
        records, size_so_far = [], 0
        for batch in batches:
            for part in slices(batch, "text", ENCODED_BYTES):
                ids, first = encoder([text or "" for text in part.column("text").to_pylist()])
                data = ids.tobytes()
                cuts = (first * width).tolist()
                for doc, a, b in zip(part.column("doc_id").to_pylist(), cuts, cuts[1:], strict=False):
                    payload = struct.pack(_PAYLOAD, NO_ID if doc is None else doc, width) + data[a:b] + end
                    size = struct.pack("<Q", len(payload))
                    records.append(
                        b"".join((size, struct.pack("<I", masked_crc(size)), payload, struct.pack("<I", masked_crc(payload))))
                    )
                    size_so_far += len(records[-1])
                    if size_so_far >= file_bytes:
                        yield _file(records)
                        records, size_so_far = [], 0
        if records:
            yield _file(records)

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # One row holds the records of one file; the writer adds the last line feed.
    rows = ordered.mapInArrow(frame, "records binary").select(F.col("records").cast("string"))
    rows.write.option("maxRecordsPerFile", 1).text(path)


def _file(records: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([b"\n".join(records)], pa.binary())], names=["records"])


def _walk(content: memoryview) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Offset, size, doc_id and ids of each record; fails on a wrong checksum."""
    at = 0
    while at < len(content):
        size, crc = struct.unpack_from(_HEAD, content, at)
        payload = content[at + 12 : at + 12 + size]
        if crc != masked_crc(content[at : at + 8]) or struct.unpack_from("<I", content, at + 12 + size)[0] != masked_crc(payload):
            raise ValueError(f"damaged record at byte {at}")
        doc, width = struct.unpack_from(_PAYLOAD, payload)
        yield at, size + 17, doc, np.frombuffer(payload[9:], np.uint16 if width == 2 else np.uint32)
        at += size + 17


def index_token_files(spark: SparkSession, path: str, index_path: str) -> DataFrame:
    """Read every record back, check it, and write the index.

    One row per record: ``file``, ``offset``, ``size``, ``doc_id``,
    ``n_tokens``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    integers) and ``start``, the number of ids before it in all files.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content"), strict=True):
                rows, before = [], 0
                for offset, size, doc, ids in _walk(memoryview(content.as_buffer())):
                    crc = zlib.crc32(ids.astype("<u4").tobytes())
                    rows.append((name.as_py(), offset, size, None if doc == NO_ID else doc, len(ids), crc, before))
                    before += len(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), _TYPES, strict=True)],
                    names=_NAMES,
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    files.where("length > 0").select("path", "content").mapInArrow(walk, _INDEX).write.parquet(f"{index_path}/records")
    records = spark.read.schema(_INDEX).parquet(f"{index_path}/records")
    # One small row per file from here on.
    place = (F.regexp_extract("file", PLACE, i).cast("long") for i in (1, 2))
    earlier = Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    files_before = records.groupBy("file").agg(F.sum("n_tokens").alias("ids")).select(
        "file", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("files_before")
    )
    return records.join(files_before, "file").withColumn("start", F.col("before") + F.col("files_before")).drop(
        "before", "files_before"
    )


_NAMES = [column.split()[0] for column in _INDEX.split(", ")]
_TYPES = [pa.string() if column.endswith("string") else pa.int64() for column in _INDEX.split(", ")]


def read_records(spark: SparkSession, wanted: DataFrame) -> DataFrame:
    """Token ids of the index rows in ``wanted``, such as one shuffled share of the index.

    Only the files that these rows name are read; their names pass through the
    calling process.
    """
    places = wanted.groupBy("file").agg(F.collect_list(F.struct("offset", "size")).alias("places"))
    names = [row["file"] for row in places.select("file").collect()]
    if not names:
        return spark.createDataFrame([], _RECORDS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, places in zip(batch.column("content"), batch.column("places").to_pylist(), strict=True):
                data = memoryview(content.as_buffer())
                found = [next(_walk(data[p["offset"] : p["offset"] + p["size"]])) for p in places]
                docs = pa.array([None if doc == NO_ID else doc for _, _, doc, _ in found], pa.int64())
                ids = pa.array([ids.astype(np.int32) for *_, ids in found], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([docs, ids], names=["doc_id", "ids"])

    files = spark.read.format("binaryFile").load(names)
    return files.join(places, files["path"] == places["file"]).select("content", "places").mapInArrow(cut, _RECORDS)
