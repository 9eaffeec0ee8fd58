"""Write pages to WARC archives, and read archives of any size in parallel splits.

Gzip is not splittable, but an archive is a sequence of small gzip members. Each task scans its byte range for the
gzip magic number and accepts a candidate as a member if it decodes to a WARC header and a complete record. A task
owns the records that start in its range, and reads past the end of the range to finish the last one.

Tasks open the files directly, on a mounted file system, HDFS, S3, Google Cloud Storage or Azure.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from annals.llm.frames import stored
from annals.llm.warc_format import (
    ArchiveReader,
    CorruptRange,
    Record,
    encode,
    split_http,
)
from annals.operators.groups import first_per_group, aggregate_by_keys
from annals.operators.joins import lookup_join
from annals.session import tidying_up
from annals.sinks.files import Folder

RECORD_SCHEMA = """
    file string, offset bigint, record_type string, record_id string, url string, refers_to string,
    headers map<string,string>, http_head string, payload binary, payload_bytes bigint, payload_digest string,
    problem string"""

# The WARC profile for a revisit whose payload is identical to that of the record it refers to.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_NO_URL = "about:blank"

_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_DECLARED_SHA1 = re.compile(r"sha1:([A-Z2-7]{32})")

# Read tasks flush a batch once it reaches _BATCH_BYTES. Each record counts as its payload size plus _RECORD_BYTES.
_BATCH_BYTES = 2**22
_RECORD_BYTES = 2**10


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system and the path within it."""
    scheme, authority, fs_path = re.fullmatch(
        r"(?s)(?:(\w+):(//[^/]*)?)?(.*)", path
    ).groups()
    if scheme in (None, "file"):
        return pyarrow.fs.LocalFileSystem(), fs_path
    return pyarrow.fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:{authority or '//'}{quote(fs_path)}"
    )


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _record_id(capture: dict) -> str:
    return f"<urn:uuid:{uuid.UUID(capture['name'], version=3)}>"


def _target_uri(capture: dict) -> str:
    return _UNSAFE_HEADER_CHARS.sub(
        lambda match: quote(match[0]), capture["url"] or _NO_URL
    )


def _encode_page(page: dict, date: str, level: int) -> bytes:
    """Encode a page as a response record, or as a revisit record with no payload if it has an ``original``."""
    headers = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": _record_id(page["capture"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["capture"]),
        "WARC-Payload-Digest": f"sha1:{_base32(page['sha1'])}",
        "Page-ID": page["capture"]["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original"]:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(page["original"])
        headers["WARC-Refers-To-Target-URI"] = _target_uri(page["original"])
        headers["WARC-Refers-To-Date"] = date
    return encode(headers, _HTTP_HEAD % page["size"] + page["payload"], level)


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's ``capture`` with its ``payload``, or with the ``original`` capture if it is a duplicate."""
    payloads = pages.selectExpr(
        "CAST(page_id AS bigint)",
        "url",
        "CAST(coalesce(html, '') AS binary) AS payload",
    )
    # SHA-1 is vulnerable to collision attacks, so compare payloads by SHA-256 and use SHA-1 only for the digest header.
    hashed = payloads.selectExpr(
        "*", "length(payload) AS size", "sha2(payload, 256) AS content"
    )
    capture_id_sql = "md5(to_json(struct(page_id, url, content)))"
    captures = hashed.selectExpr(
        f"struct(page_id, url, {capture_id_sql} AS name) AS capture",
        "size",
        "content",
        "payload",
    )

    payload_groups = aggregate_by_keys(
        captures.where(f"size >= {min_revisit_bytes}"),
        ["content"],
        original="max(capture)",
        copies="count(*)",
    )
    duplicates = stored(
        payload_groups.where("copies > 1").drop("copies"), "repeated-payloads"
    )
    return lookup_join(captures, duplicates, ["content"]).selectExpr(
        "capture",
        "size",
        "unhex(sha1(payload)) AS sha1",
        "if(original.name != capture.name, original, NULL) AS original",
        "if(original.name != capture.name, X'', payload) AS payload",
    )


@tidying_up
def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 3,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, in one ``.warc.gz`` file per task.

    The payload is the UTF-8 encoded HTML. Among pages with identical payloads, the one with the highest id (then URL)
    is written as a response. The rest are revisits, which refer to it and omit the payload. The id is stored in the
    ``Page-ID`` header.

    Null HTML becomes an empty payload, and payloads are never truncated. A null id sorts lowest and gets no header.
    A null or empty URL becomes ``about:blank``, and spaces and control characters in URLs are percent-encoded.
    Duplicate rows produce duplicate records with the same record id. Extra columns are ignored, and empty input
    leaves an empty folder.

    Each file is moved into place once complete and named by partition id, so task retries do not duplicate records.

    Args:
        folder: A new folder accessible to all executors.
        min_revisit_bytes: Payloads shorter than this are always written as responses.
        captured_at: The timestamp of the records. Defaults to the current time.
        level: The gzip compression level, from 0 to 9.

    Returns:
        The ``file`` and the number of ``records`` of each archive, once all are written.

    Raises:
        FileExistsError: The folder is not empty.
    """
    output_folder = Folder(pages.sparkSession, folder)
    if output_folder.names("*"):
        raise FileExistsError(folder)
    output_path = output_folder.make()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        fs, fs_path = _resolve_filesystem(output_path)
        file_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        temp_name = f"_{uuid.uuid4().hex}.tmp"
        record_count = 0
        with fs.open_output_stream(
            f"{fs_path}/{temp_name}", compression=None
        ) as stream:
            for batch in chain([first_batch], batches):
                stream.write(
                    b"".join(
                        _encode_page(page, date, level) for page in batch.to_pylist()
                    )
                )
                record_count += len(batch)
        fs.move(f"{fs_path}/{temp_name}", f"{fs_path}/{file_name}")
        yield pa.record_batch(
            {"file": [f"{output_path}/{file_name}"], "records": [record_count]}
        )

    written_files = _deduplicate_payloads(pages, min_revisit_bytes).mapInArrow(
        write_partition, "file string, records bigint"
    )
    return stored(written_files, "archives")


def _record_to_row(record: Record | CorruptRange) -> dict:
    if isinstance(record, CorruptRange):
        return {"offset": record.offset, "problem": f"{record.length} unreadable bytes"}
    headers, payload = record.headers, record.block
    row = {
        "offset": record.offset,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "headers": headers,
    }
    if headers.get("content-type", "").startswith("application/http"):
        http_head, payload = split_http(record.block)
        row["http_head"] = http_head.decode("latin-1")
    if row["record_type"] != "revisit":
        digest = _base32(hashlib.sha1(payload).digest())
        row.update(payload=payload, payload_bytes=len(payload), payload_digest=digest)
        declared_digest = _DECLARED_SHA1.fullmatch(
            headers.get("warc-payload-digest", "")
        )
        if (
            declared_digest
            and declared_digest[1] != digest
            and "warc-truncated" not in headers
        ):
            row["problem"] = "the payload does not have its declared digest"
    return row


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = 2**25, strict: bool = True
) -> DataFrame:
    """Read the ``.warc.gz`` files under ``path`` as one ``RECORD_SCHEMA`` row per record.

    ``payload`` is the HTTP message body, or the whole block for non-HTTP records, and ``payload_digest`` is its base32
    SHA-1. Both are null for a revisit until ``resolve_revisits`` fills them in. Missing headers become nulls, and an
    empty file or folder yields no rows. A record is read in full even if it spans several splits. Archives nested in
    a payload are not unpacked. A file compressed as a single gzip member is supported, but is read by one task.

    Args:
        split_bytes: The size of each input split. Does not affect the result.
        strict: Fail on corrupt bytes or a digest mismatch. If false, each yields a row with ``problem`` set, and
            reading resumes at the next valid member.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be positive")
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, fs_path = _resolve_filesystem(split["path"])
            with fs.open_input_file(fs_path) as file:
                for record in ArchiveReader(file).records(
                    split["start"], split["stop"]
                ):
                    row = _record_to_row(record) | {"file": split["path"]}
                    if strict and "problem" in row:
                        raise ValueError(
                            f"{row['file']} at byte {row['offset']}: {row['problem']}"
                        )
                    rows.append(row)
                    buffered_bytes += row.get("payload_bytes", 0) + _RECORD_BYTES
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    split_starts = files.where("length > 0").selectExpr(
        "path", "length", f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    )
    splits = split_starts.selectExpr(
        "path", "start", f"least(start + {split_bytes}L, length) AS stop"
    )
    (total_bytes,) = files.selectExpr("coalesce(sum(length), 0)").first()
    # Pack small files and very small splits into shared partitions.
    num_partitions = max(
        total_bytes // max(split_bytes, _BATCH_BYTES) + 1,
        spark.sparkContext.defaultParallelism,
    )
    return splits.repartition(num_partitions).mapInArrow(read_partition, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns (those present in ``records``) from the record it refers to.

    Adds that record's headers as ``original_headers``. A revisit whose original is missing keeps its nulls. If
    several originals share an id, the first by file and offset is used. ``records`` is scanned three times, so
    materialize it first, dropping ``payload`` if only sizes and digests are needed.
    """
    payload_cols = [
        name
        for name in ("payload", "payload_bytes", "payload_digest")
        if name in records.columns
    ]
    records = records.drop("original_headers")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop(*payload_cols)
    non_revisits = records.where(~is_revisit)
    referenced = non_revisits.join(
        revisits.selectExpr("refers_to AS record_id").distinct(),
        "record_id",
        "left_semi",
    )
    originals = first_per_group(referenced, ["record_id"], "file, offset")
    payload_lookup = originals.selectExpr(
        "record_id AS refers_to", *payload_cols, "headers AS original_headers"
    )
    return non_revisits.unionByName(
        lookup_join(revisits, payload_lookup, ["refers_to"]), allowMissingColumns=True
    )
