"""Files of token ids, entropy-coded and in the order of the documents' ids.

A file is a JSON header that describes its sections, then an index of documents,
the frequency table and independent blocks of ids (see ``rans``). Every file can be
decoded alone, and so can each block and each part of a block from its checkpoint.
Spark's text sink writes the files' bytes as they are, so they land through its
commit protocol on any file system; one line feed ends each file.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from synopflow.llm import rans
from synopflow.llm.token_ids import encoder
from synopflow.stored import stored

MAGIC = b"TOKENS1\n"
END_ID = 1
BLOCK_IDS = 1 << 19
FILE_IDS = 8_000_000


def file_bytes(index: pa.Table, ids: np.ndarray, place: tuple[int, int]) -> bytes:
    """One file: ``index`` has a row per document with its id and number of ids."""
    table = rans.Table.of(ids)
    coded = [rans.encode(ids[k:k + BLOCK_IDS], table) for k in range(0, len(ids), BLOCK_IDS)]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, index.schema) as stream:
        stream.write_table(index)
    gaps = np.diff(table.values.astype(np.int64), prepend=0).astype("<u4")
    sections = [zlib.compress(x) for x in (sink.getvalue(), gaps.tobytes(), table.frequencies.astype("<u4").tobytes())]
    header = json.dumps({
        "partition": place[0], "file": place[1], "type": ids.dtype.str, "scale_bits": table.scale_bits,
        "sections": [[len(s), zlib.crc32(s)] for s in sections], "blocks": [b for b, _ in coded]}).encode()
    return b"".join([MAGIC, struct.pack("<II", len(header), zlib.crc32(header)), header, *sections, *(b for _, b in coded)])


def parse_file(content: bytes) -> tuple[dict, pa.Table, np.ndarray]:
    """A file's header, document index and ids; raises ValueError where a checksum differs."""
    if not content.startswith(MAGIC):
        raise ValueError("not a file of token ids")
    size, checksum = struct.unpack_from("<II", content, len(MAGIC))
    at = len(MAGIC) + 8
    described = content[at:at + size]
    if zlib.crc32(described) != checksum:
        raise ValueError("the header's checksum differs")
    header, at = json.loads(described), at + size
    sections = []
    for length, checksum in header["sections"]:
        section, at = content[at:at + length], at + length
        if zlib.crc32(section) != checksum:
            raise ValueError("a section's checksum differs")
        sections.append(zlib.decompress(section))
    values = np.cumsum(np.frombuffer(sections[1], "<u4").astype(np.int64)).astype(header["type"])
    table = rans.Table(values, np.frombuffer(sections[2], "<u4"), header["scale_bits"])
    ids = []
    for block in header["blocks"]:
        ids.append(rans.decode(block, content[at:at + block["bytes"]], table))
        at += block["bytes"]
    return header, pa.ipc.open_stream(sections[0]).read_all(), np.concatenate(ids)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    end_id: int = END_ID,
    file_ids: int = FILE_IDS,
) -> None:
    """Write every document's ids and ``end_id`` to the new folder ``path``, in ascending id order.

    Null and empty texts are ``end_id`` alone; null ids come first; repeated rows are
    written as often as they occur. An empty table leaves a folder without token
    files. A file holds about ``file_ids`` ids, more where one document does.
    """
    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        end = np.array([end_id], encode.dtype).tobytes()
        names, texts, held, n = [], [], 0, 0
        id_type = None

        def finished() -> pa.RecordBatch:
            lengths = pa.array([len(t) // encode.dtype.itemsize for t in texts], pa.int64())
            index = pa.table([pa.array(names, id_type), lengths], ["id", "n_tokens"])
            content = file_bytes(index, np.frombuffer(b"".join(texts), encode.dtype), (TaskContext.get().partitionId(), n))
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

        for batch in batches:
            id_type = batch.column(0).type
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(name)
                texts.append(encode.encode(text.as_py()) + end)
                held += len(texts[-1]) // encode.dtype.itemsize
                if held >= file_ids:
                    yield finished()
                    names, texts, held, n = [], [], 0, n + 1
        if names:
            yield finished()

    ordered = docs.select(F.col(id_col), F.col(text_col)).repartitionByRange(F.col(id_col)).sortWithinPartitions(id_col)
    contents = ordered.mapInArrow(files, "content binary")
    contents.select(F.col("content").cast("string").alias("value")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id", id_type: str = "long", *, with_ids: bool = False) -> DataFrame:
    """One row per document of the files in ``path``.

    ``start`` counts the ids of all documents before it. With ``with_ids`` the
    document's ids follow as little-endian unsigned 32-bit integers.
    """
    schema = f"partition int, file int, {id_col} {id_type}, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                if not len(content.as_py()):
                    continue
                header, index, ids = parse_file(content.as_py())
                ends = np.cumsum(index.column("n_tokens").to_numpy())
                starts = ends - index.column("n_tokens").to_numpy()
                ids = ids.astype("<u4")
                for k in range(0, len(ends), 5_000):
                    parts = [ids[a:b].tobytes() for a, b in zip(starts[k:k + 5_000], ends[k:k + 5_000])]
                    columns = [
                        pa.array([header["partition"]] * len(parts), pa.int32()), pa.array([header["file"]] * len(parts), pa.int32()),
                        index.column("id").slice(k, 5_000).combine_chunks(), pa.array(starts[k:k + 5_000]),
                        index.column("n_tokens").slice(k, 5_000).combine_chunks(), pa.array(map(zlib.crc32, parts), pa.int64())]
                    columns += [pa.array(parts, pa.binary())] * with_ids
                    names = ["partition", "file", id_col, "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids
                    yield pa.RecordBatch.from_arrays([c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns], names)

    found = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    rows = stored(found.select("content").mapInArrow(documents, schema), "token_documents")
    # One row per file; a running total over them gives each file's first position.
    totals = rows.groupBy("partition", "file").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("partition", "file", (F.sum("total").over(Window.orderBy("partition", "file")) - F.col("total")).alias("before"))
    joined = rows.join(F.broadcast(before), ["partition", "file"])
    return joined.withColumn("start", F.col("start") + F.col("before")).drop("partition", "file", "before")
