"""Write and read WARC 1.1 archives as a table of payload chunks.

A record is a sequence of rows with the same `record_id` and increasing `chunk_no`. The writer and reader stream these
rows through the codec, so memory usage depends on the chunk size rather than the record or file size. Tasks open the
files with `pyarrow.fs`, which supports shared mounts, HDFS, S3 and GCS.
"""

import gzip
import hashlib
import io
import zlib
from collections import namedtuple
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    length,
    lit,
    md5,
    regexp_replace,
    regexp_substr,
    sequence,
    sha2,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from roadpace.llm.arrays import rows_to_batch
from roadpace.llm.corpus import broadcast_if_small, map_batches, read_corpus
from roadpace.sources.folders import Folder
from roadpace.sources.scratch import materialize, materialized, create_scratch_folder

CHUNK_BYTES = 1 << 20
MIN_REVISIT_BYTES = 100
PAGE_ID_HEADER = "X-Page-ID"
CHUNKS_SCHEMA = pa.schema(
    [
        ("record_id", pa.string()),
        ("chunk_no", pa.int64()),
        ("is_last", pa.bool_()),
        ("data", pa.binary()),
        ("bytes_so_far", pa.int64()),
        ("sha256_so_far", pa.string()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("archive", pa.string()),
    ]
)
_Chunk = namedtuple("_Chunk", CHUNKS_SCHEMA.names)
# Profile URI defined by the WARC standard for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CRLF = "\r\n"
_MAX_LINE_BYTES = 1 << 24
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1024
_GZIP_LEVEL = 3
_GZIP_WBITS = 31


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> int:
    """Write one record per row of `page_id`, `url` and `html` to a new or empty folder and return the record count.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least `MIN_REVISIT_BYTES`
    are deduplicated: the smallest `page_id` is written as a response and the others as revisits of it. A row with a
    null id is always a response, and a null URL is written as `about:blank`. Duplicate rows produce duplicate records.
    Each record is a separate gzip member. A task renames its file only once it is complete, so retries leave no
    partial or duplicate archives.
    """
    output_folder = Folder(pages.sparkSession, output_dir)
    if output_folder.names():
        raise FileExistsError(f"{output_dir} is not empty")
    output_folder.create()
    output_uri = output_folder.address()
    payloads = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("digest", sha2("payload", 256))
    duplicate_digests = (
        payloads.where(length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
        .where(col("first_id") < col("last_id"))
    )
    with materialized(duplicate_digests.drop("last_id")) as first_ids:
        records = payloads.join(broadcast_if_small(first_ids), "digest", "left")
        chunks = _split_into_chunks(
            records, captured_at or datetime.now(UTC), chunk_bytes
        )
        record_counts = map_batches(
            chunks, lambda batches: _write_archive(batches, output_uri), "records long"
        )
        return record_counts.agg(F.sum("records")).first()[0] or 0


def _split_into_chunks(
    records: DataFrame, captured_at: datetime, chunk_bytes: int
) -> DataFrame:
    """Serialize each record into consecutive `data` rows, with headers in the first and trailing CRLFs in the last."""
    is_revisit = coalesce(col("page_id") > col("first_id"), lit(False))
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_headers = _header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    warc_headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": regexp_replace(
            coalesce("url", lit("about:blank")), r"[\x00-\x20]", "%20"
        ),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("first_id")),
        PAGE_ID_HEADER: col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_headers) + length(body),
    }
    header_bytes = concat(_header_block("WARC/1.1", warc_headers), http_headers).cast(
        "binary"
    )
    last_chunk_no = greatest(ceil(length(body) / chunk_bytes) - 1, lit(0)).cast("int")
    data = concat(
        when(col("chunk_no") == 0, col("head")).otherwise(lit(b"")),
        substring("body", col("chunk_no") * chunk_bytes + 1, chunk_bytes),
        when(col("chunk_no") == col("last"), lit(2 * _CRLF.encode())).otherwise(
            lit(b"")
        ),
    )
    return (
        records.select(
            header_bytes.alias("head"), body.alias("body"), last_chunk_no.alias("last")
        )
        .withColumn("chunk_no", explode(sequence(lit(0), "last")))
        .select(data.alias("data"), (col("chunk_no") == col("last")).alias("is_last"))
    )


def _header_block(start_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block from the start line, the non-null fields and a terminating blank line."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws(_CRLF, lit(start_line), *lines, lit(_CRLF))


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so ids are deterministic and a revisit can reference its response without a lookup."""
    hex_digest = md5(
        concat_ws(":", coalesce(col(page_id_col).cast("string"), "url"), "digest")
    )
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_archive(
    batches: Iterable[pa.RecordBatch], output_uri: str
) -> Iterator[pa.RecordBatch]:
    task_context = TaskContext.get()
    file_system, path = resolve_file_system(output_uri)
    temp_path = f"{path}/_attempt-{task_context.taskAttemptId()}"
    record_count, compressor = 0, None
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as output:
        for batch in batches:
            for data, is_last in zip(
                batch["data"], batch["is_last"].to_pylist(), strict=True
            ):
                compressor = compressor or zlib.compressobj(
                    _GZIP_LEVEL, wbits=_GZIP_WBITS
                )
                output.write(compressor.compress(data.as_buffer()))
                if is_last:
                    output.write(compressor.flush())
                    record_count, compressor = record_count + 1, None
    if record_count:
        file_system.move(
            temp_path, f"{path}/part-{task_context.partitionId():06}.warc.gz"
        )
    else:
        file_system.delete_file(temp_path)
    yield pa.record_batch({"records": [record_count]})


def read_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files at `path` as `CHUNKS_SCHEMA` rows. Each file is read by a single task.

    The payload is the HTTP body for HTTP records and the entire content block otherwise. Every chunk includes the
    cumulative size and SHA-256 of the payload, and the last chunk also includes the record's `headers` with lowercase
    names. An empty payload yields one empty chunk. A truncated or malformed archive raises an error naming the file.
    """

    def read_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_uri in batch["path"].to_pylist():
                try:
                    yield from _batch_chunks(
                        _read_archive_chunks(archive_uri, chunk_bytes)
                    )
                except (
                    EOFError,
                    KeyError,
                    ValueError,
                    gzip.BadGzipFile,
                    zlib.error,
                ) as error:
                    raise ValueError(
                        f"{archive_uri} is not a whole WARC file: {error!r}"
                    ) from error

    # Select only the paths, so Spark lists the files and distributes them by size without loading their contents.
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return archives.select("path").mapInArrow(
        read_archives, from_arrow_schema(CHUNKS_SCHEMA)
    )


def _read_archive_chunks(archive_uri: str, chunk_bytes: int) -> Iterator[_Chunk]:
    file_system, path = resolve_file_system(archive_uri)
    with file_system.open_input_stream(path, compression=None) as raw_stream:
        stream = io.BufferedReader(
            gzip.GzipFile(fileobj=raw_stream) if path.endswith(".gz") else raw_stream
        )
        while line := stream.readline(_MAX_LINE_BYTES):
            if line.startswith(b"WARC/"):
                yield from _read_record_chunks(stream, archive_uri, chunk_bytes)
            elif line.strip():
                raise ValueError("expected the start of a record")


def _read_record_chunks(
    stream: BinaryIO, archive_uri: str, chunk_bytes: int
) -> Iterator[_Chunk]:
    headers = _read_headers(stream)
    remaining = int(headers["content-length"])
    if remaining < 0:
        raise ValueError("negative length")
    in_http_headers = headers.get("content-type", "").startswith("application/http")
    while in_http_headers and remaining:
        line = stream.readline(min(remaining, _MAX_LINE_BYTES))
        remaining = remaining - len(line)
        in_http_headers = bool(line.strip())
    digest = hashlib.sha256()
    for chunk_no, start in enumerate(range(0, max(remaining, 1), chunk_bytes)):
        end = min(start + chunk_bytes, remaining)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise EOFError("the file ends inside a record")
        digest.update(data)
        chunk_headers = headers if end == remaining else None
        yield _Chunk(
            headers["warc-record-id"],
            chunk_no,
            end == remaining,
            data,
            end,
            digest.hexdigest(),
            chunk_headers,
            archive_uri,
        )


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline(_MAX_LINE_BYTES).rstrip().decode(errors="replace"):
        if line[0] in " \t":
            headers[name] += f" {line.strip()}"
        else:
            name, value = line.split(":", 1)
            name = name.lower()
            headers[name] = value.strip()
    return headers


def _batch_chunks(chunks: Iterable[_Chunk]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for chunk in chunks:
        rows.append(chunk)
        buffered_bytes += len(chunk.data) + _ROW_BYTES
        if buffered_bytes >= _BATCH_BYTES:
            yield rows_to_batch(rows, CHUNKS_SCHEMA)
            rows, buffered_bytes = [], 0
    yield rows_to_batch(rows, CHUNKS_SCHEMA)


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI, percent-encoding it and mapping `s3a` to `s3`."""
    scheme, location = uri.split(":", 1)
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


def resolve_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with the size and digest of its full payload computed from the bytes read.

    A revisit inherits both from the referenced record, whose `page_id` is returned as `refers_to`; they are null if
    that record is missing. `intact` indicates whether the digest matches the declared one, and is null if the record
    does not declare a SHA-256 digest.
    """
    headers = col("headers")
    records = materialize(
        chunks.where("is_last").select(
            "record_id",
            headers[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id"),
            col("bytes_so_far").alias("payload_bytes"),
            col("sha256_so_far").alias("payload_digest"),
            headers["warc-type"].alias("record_type"),
            headers["warc-target-uri"].alias("url"),
            regexp_substr(
                headers["warc-payload-digest"], lit("(?<=^sha256:)[0-9a-f]{64}$")
            ).alias("declared"),
            coalesce(headers["warc-refers-to"], "record_id").alias("holder_id"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    metadata = struct("page_id", "payload_bytes", "payload_digest")
    originals = (
        records.where(~is_revisit)
        .groupBy(col("record_id").alias("holder_id"))
        .agg(F.min(metadata).alias("holder"))
    )
    resolved_metadata = when(is_revisit, col("holder")).otherwise(metadata)
    return records.join(materialize(originals), "holder_id", "left").select(
        "page_id",
        resolved_metadata["payload_bytes"].alias("payload_bytes"),
        resolved_metadata["payload_digest"].alias("payload_digest"),
        "record_type",
        when(is_revisit, col("holder.page_id")).alias("refers_to"),
        "url",
        (resolved_metadata["payload_digest"] == col("declared")).alias("intact"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, using revisit records for duplicate payloads, and return the records read back."""
    output_dir = create_scratch_folder(spark, "warc")
    write_warc(read_corpus(spark, data_dir, "pages"), output_dir)
    return resolve_records(read_chunks(spark, output_dir)).drop("url")
