"""WARC archives of pages, with repeated payloads written as revisit records.

Every record is a gzip member of its own, as WARC readers expect, and an index says in which
file and at which byte it begins. Tasks write files under names of their own; the index is
written through Spark's commit protocol, so it names only the files of tasks that
finished, and what others left behind is removed.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from io import BytesIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synopflow.llm.hash_filter import hash_filter, may_hold_column
from synopflow.streaming.storage import delete_path, list_names, make_dirs

END = "\r\n\r\n"
DIGEST = "sha256:"
MEDIA_TYPE = "application/http; msgtype=response"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Fields that WARC doesn't define, which readers skip: the ids of a page and of the response it repeats.
PAGE_ID, REPEATED_ID = "Page-ID", "Repeated-Page-ID"
MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 2_000
INDEX = pa.schema([("page_id", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
READ_SCHEMA = ("page_id string, record_id string, record_type string, target_uri string, payload_bytes long, payload_digest string, "
               "refers_to string, payload string, intact boolean")


def resolve_revisits(pages: DataFrame, id_col: str, url_col: str, html_col: str, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Pages with their payload's digest and, for repeats, the id and URL of the response they refer to.

    Only ids, URLs and digests are shuffled to find the repeats, counted before the
    shuffle where a digest is frequent. Of the pages themselves only those whose payload
    repeats are joined with what was found; a filter of fixed size lets the others pass by.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("order"), F.col(url_col).alias("url"), payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha2(payload, 256).alias("payload_digest"))
    first = F.min(F.struct(F.col("order").isNull(), "order", "id", "url"))
    originals = rows.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest").agg(
        first.alias("original"), F.count("*").alias("copies")).where("copies > 1").select(
        "payload_digest", F.col("original.id").alias("original_id"), F.col("original.url").alias("original_url"))
    repeated = hash_filter(originals.select(F.xxhash64("payload_digest")))
    marked = rows.drop("order").withColumn("may_repeat", may_hold_column(repeated, F.xxhash64("payload_digest")))
    found = marked.where("may_repeat").join(originals, "payload_digest", "left")
    is_repeat = F.col("original_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("original_id"))
    repeats = found.select(
        "id", "url", F.when(~is_repeat, F.col("payload")).alias("payload"), "payload_bytes", "payload_digest",
        *(F.when(is_repeat, F.col(c)).alias(c) for c in ("original_id", "original_url")))
    return marked.where("NOT may_repeat").select(
        "id", "url", "payload", "payload_bytes", "payload_digest", F.lit(None).cast("string").alias("original_id"),
        F.lit(None).cast("string").alias("original_url")).unionAll(repeats)


def _uri(url: str | None) -> str | None:
    return None if url is None else "%20".join("".join(c if c > " " else " " for c in url).split(" "))


def record(page: dict, written_at: str) -> bytes:
    """One WARC record with fresh headers, from a row of ``resolve_revisits``."""
    repeats = page["payload"] is None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}{END}".encode()
    block = http + (b"" if repeats else page["payload"].encode())
    fields = {
        "WARC-Type": "revisit" if repeats else "response", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": written_at,
        "WARC-Target-URI": _uri(page["url"]), "WARC-Payload-Digest": DIGEST + page["payload_digest"], PAGE_ID: page["id"],
        "WARC-Profile": PROFILE if repeats else None, "WARC-Refers-To-Target-URI": _uri(page["original_url"]),
        "WARC-Refers-To-Date": written_at if repeats else None, REPEATED_ID: page["original_id"],
        "Content-Type": MEDIA_TYPE, "Content-Length": str(len(block)),
    }
    headers = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{headers}\r\n".encode() + block + END.encode()


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    written_at: str | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write one record per page to WARC files under ``path``/records, with an index under ``path``/index.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one with the
    smallest id is a response and the others are revisit records, which hold the
    HTTP headers alone and refer to it. A null payload is empty; a null URL or id is left
    out; repeated rows with one id are each a record of the same kind, with a record id of its own.
    ``written_at`` (default: now) becomes the records' date. A file holds ``records_per_file``
    records at most. ``path`` is a folder that all executors can write to.
    """
    spark = pages.sparkSession
    date = written_at or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder = f"{path}/records"
    make_dirs(spark, folder)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        files, inside = FileSystem.from_uri(folder)
        name, file, index = "", None, []
        for batch in batches:
            for page in (row for k in range(0, batch.num_rows, 100) for row in batch.slice(k, 100).to_pylist()):
                if file is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    file = files.open_output_stream(f"{inside}/{name}", compression=None)
                coder = zlib.compressobj(wbits=31)
                offset = file.tell()
                file.write(coder.compress(record(page, date)) + coder.flush())
                index.append({"page_id": page["id"], "file": name, "offset": offset, "length": file.tell() - offset})
                if len(index) == records_per_file:
                    file.close()
                    yield pa.RecordBatch.from_pylist(index, INDEX)
                    file, index = None, []
        if file:
            file.close()
            yield pa.RecordBatch.from_pylist(index, INDEX)

    resolved = resolve_revisits(pages, id_col, url_col, html_col, min_revisit_bytes)
    resolved.mapInArrow(written, "page_id string, file string, offset long, length long").write.parquet(f"{path}/index")
    left = spark.createDataFrame([(name,) for name in list_names(spark, folder)], "file string")
    for row in left.join(spark.read.parquet(f"{path}/index"), "file", "left_anti").toLocalIterator():
        delete_path(spark, f"{folder}/{row.file}")


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one archive, found by their stated lengths.

    ``intact`` says for a response whether its payload has the stated length and digest.
    """
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        version, *lines = content[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record starts at byte {at}")
        headers = dict(line.split(": ", 1) for line in lines)
        block = content[end + 4:end + 4 + int(headers["Content-Length"])]
        at = end + 4 + len(block) + len(END)
        http, _, payload = block.partition(b"\r\n\r\n")
        length = int(http.rpartition(b"Content-Length: ")[2])
        digest = headers["WARC-Payload-Digest"].removeprefix(DIGEST)
        response = headers["WARC-Type"] == "response"
        yield {
            "page_id": headers.get(PAGE_ID), "record_id": headers["WARC-Record-ID"], "record_type": headers["WARC-Type"],
            "target_uri": headers.get("WARC-Target-URI"), "payload_bytes": length, "payload_digest": digest, "refers_to": headers.get(REPEATED_ID),
            "payload": payload.decode() if response else None,
            "intact": len(payload) == length and hashlib.sha256(payload).hexdigest() == digest if response else None,
        }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives that ``write_archives`` left in ``path``.

    Revisit records have no payload of their own; their length and digest are those
    of the payload they refer to.
    """
    types = {"payload_bytes": pa.int64(), "intact": pa.bool_()}
    schema = pa.schema([(c.split()[0], types.get(c.split()[0], pa.string())) for c in READ_SCHEMA.split(", ")])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                found, size = [], 0
                # A stream reads one member after the other; decompressing at once would copy the rest for each.
                with gzip.open(BytesIO(content.as_py())) as archive:
                    parsed = parse_archive(archive.read())
                for record in parsed:
                    found.append(record)
                    size += record["payload_bytes"]
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found, size = [], 0
                yield pa.RecordBatch.from_pylist(found, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(f"{path}/records")
    return files.select("content").mapInArrow(records, READ_SCHEMA)
