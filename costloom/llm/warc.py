"""Write WARC 1.1 archives and read them through an index.

Each record is a separate gzip member, and the index stores its file, offset, length, URL and payload digest.
A reader first selects index rows, with any filter or join, and then fetches only those records: their
byte ranges are sorted, and nearby ranges are coalesced into one read.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from costloom.llm.frames import broadcast_if_small
from costloom.operators.joins import null_safe_join
from costloom.sources.folders import Folder
from costloom.sources.scratch import materialize, release

_RECORD_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()),
    ("refers_to", pa.int64()),
]
_INDEX_SCHEMA = pa.schema(
    [
        *_RECORD_FIELDS,
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
_RECORD_SCHEMA = pa.schema([*_RECORD_FIELDS, ("payload", pa.binary())])

# The standard WARC profile for a revisit whose payload is identical to that of another record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Non-alphanumeric characters that are allowed in a URI.
_URI_PUNCTUATION = "!#$%&'()*+,-./:;=?@[]_~"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BATCH_BYTES = 4 << 20

# Maximum records per file, because a file's index rows are buffered in memory until it is closed.
_FILE_RECORDS = 100_000

Row = dict[str, Any]


def write_archives(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record for each row of ``pages_df`` (page_id, url, html) to a new folder, and return the index.

    The payload is the UTF-8 encoded html. Identical payloads of at least ``min_revisit_bytes`` are deduplicated:
    the page with the largest page_id is stored as a response and the others as revisits of it. A task rolls over
    to a new file at ``file_bytes``. Files are named by content hash, so a retried task overwrites its earlier
    output, and the index lists only files from successful attempts.

    A null html is written as an empty payload, and html is never truncated. A null url is ``about:blank`` in the
    record and null in the index. A null page_id ranks lowest. Duplicate rows each get a record, and rows that tie
    for the largest page_id are all responses. Empty input returns an empty index. Other columns are ignored.
    """
    spark = pages_df.sparkSession
    output_folder = Folder(spark, folder)
    if output_folder.has("index"):
        raise FileExistsError(f"{folder} already holds archives")
    folder_uri = output_folder.uri()
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payloads_df = pages_df.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    originals_df = materialize(
        payloads_df.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
        .selectExpr(
            "content", "original.page_id AS original_id", "original.url AS original_url"
        )
    )
    records_df = payloads_df.join(
        broadcast_if_small(originals_df), "content", "left"
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "nullif(original_id, page_id) AS refers_to",
        "original_url",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_format_record(page, warc_date) for page in _iter_rows(batches))
        members = (
            (entry, zlib.compress(record, compression_level, _GZIP_WBITS))
            for entry, record in records
        )
        for first_member in members:
            yield from _batches(
                _write_file(chain([first_member], members), folder_uri, file_bytes),
                _INDEX_SCHEMA,
            )

    records_df.mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{folder}/index")
    release(originals_df)
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of the archives in ``folder``: one row per record, with its file, offset and length."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_records(
    index_df: DataFrame,
    folder: str,
    gap_bytes: int = 64 << 10,
    read_bytes: int = 1 << 20,
) -> DataFrame:
    """Fetch one record for each row of ``index_df``.

    Records that start in the same ``read_bytes`` block of a file go to one task, which fetches them in one read
    unless they are more than ``gap_bytes`` apart. The url comes from the index; all other fields are parsed from
    the record. A revisit has a null ``payload``, and the size and digest of the payload it refers to. A record that
    does not match its digest in the index fails the job. Duplicate rows are preserved, empty input returns no rows,
    and other columns are ignored.
    """
    folder_uri = Folder(index_df.sparkSession, folder).uri()

    def fetch(entries: Iterable[Row]) -> Iterator[Row]:
        fs, path = _open_folder(folder_uri)
        for file_name, file_entries in groupby(entries, itemgetter("file")):
            with fs.open_input_file(f"{path}/{file_name}") as archive:
                for group in coalesce_ranges(file_entries, gap_bytes, read_bytes):
                    start = group[0]["offset"]
                    data = memoryview(
                        archive.read_at(_end_offset(group[-1]) - start, start)
                    )
                    for entry in group:
                        member = data[
                            entry["offset"] - start : _end_offset(entry) - start
                        ]
                        yield _parse_record(zlib.decompress(member, _GZIP_WBITS), entry)

    return (
        index_df.select("file", "offset", "length", "url", "payload_digest")
        .repartition("file", expr(f"offset DIV {read_bytes}"))
        .sortWithinPartitions("file", "offset")
        .mapInArrow(
            lambda batches: _batches(fetch(_iter_rows(batches)), _RECORD_SCHEMA),
            from_arrow_schema(_RECORD_SCHEMA),
        )
    )


def read_pages(index_df: DataFrame, folder: str) -> DataFrame:
    """Return the page_id, url and html for each row of ``index_df``, resolving revisits to the original html.

    Each response is fetched once, however many selected revisits refer to it and whether or not it is selected itself.
    A page written with a null html is read back with an empty string. Empty input returns no rows.
    """
    join_keys = ["payload_digest", "holder"]
    requested_df = index_df.selectExpr(
        "page_id", "url", "payload_digest", "coalesce(refers_to, page_id) AS holder"
    )
    responses_df = read_index(index_df.sparkSession, folder).where(
        "record_type = 'response'"
    )
    to_fetch_df = null_safe_join(
        responses_df.withColumnRenamed("page_id", "holder"),
        requested_df[join_keys].distinct(),
        join_keys,
        "left_semi",
    )
    records_df = read_records(to_fetch_df.dropDuplicates(join_keys), folder)
    payloads_df = materialize(
        records_df.selectExpr(
            "payload_digest", "page_id AS holder", "string(payload) AS html"
        )
    )
    return null_safe_join(requested_df, payloads_df, join_keys).select(
        "page_id", "url", "html"
    )


def coalesce_ranges(
    entries: Iterable[Row], gap_bytes: int, read_bytes: int
) -> Iterator[list[Row]]:
    """Group one file's index rows, sorted by offset, into runs of nearby byte ranges to fetch in one read each."""
    run: list[Row] = []
    for entry in entries:
        if run and (
            entry["offset"] - _end_offset(run[-1]) > gap_bytes
            or entry["offset"] - run[0]["offset"] >= read_bytes
        ):
            yield run
            run = []
        run.append(entry)
    if run:
        yield run


def _end_offset(entry: Row) -> int:
    return entry["offset"] + entry["length"]


def _format_record(page: Row, warc_date: str) -> tuple[Row, bytes]:
    """Return a page's index row (without file, offset and length) and its serialized WARC record."""
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    entry = {
        "page_id": page["page_id"],
        "url": page["url"],
        "record_type": "revisit" if is_revisit else "response",
        "payload_bytes": len(payload),
        "payload_digest": _digest(payload),
        "refers_to": page["refers_to"],
    }

    def build_record_id(page_id: int | None, url: str | None) -> str:
        name = f"{_encode_uri(url)} {page_id} {warc_date} {entry['payload_digest']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    content_block = header if is_revisit else header + payload
    warc_fields = {
        "WARC-Type": entry["record_type"],
        "WARC-Record-ID": build_record_id(page["page_id"], page["url"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{entry['payload_digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(content_block),
    }
    if is_revisit:
        warc_fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": build_record_id(page["refers_to"], page["original_url"]),
            "WARC-Refers-To-Target-URI": _encode_uri(page["original_url"]),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": page["refers_to"],
        }
    return entry, _format_header("WARC/1.1", warc_fields) + content_block + b"\r\n\r\n"


def _parse_record(record: bytes, entry: Row) -> Row:
    warc_fields, body = _split_header(record)
    http_fields, payload = _split_header(body[: int(warc_fields["Content-Length"])])
    is_revisit = warc_fields["WARC-Type"] == "revisit"
    digest = (
        warc_fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if is_revisit
        else _digest(payload)
    )
    if digest != entry["payload_digest"]:
        raise OSError(
            f"the record at byte {entry['offset']} of {entry['file']} does not match the index"
        )
    return {
        "page_id": int(warc_fields["Page-ID"]) if "Page-ID" in warc_fields else None,
        "url": entry["url"],
        "record_type": warc_fields["WARC-Type"],
        "payload_bytes": (
            int(http_fields["Content-Length"]) if is_revisit else len(payload)
        ),
        "payload_digest": digest,
        "refers_to": int(warc_fields["Refers-To-Page-ID"]) if is_revisit else None,
        "payload": None if is_revisit else payload,
    }


def _format_header(start_line: str, fields: Row) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _split_header(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _encode_uri(url: str | None) -> str:
    """Percent-encode line breaks and other URL characters that are not allowed in a header."""
    return quote(url or "about:blank", safe=_URI_PUNCTUATION)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _write_file(
    members: Iterator[tuple[Row, bytes]], folder_uri: str, file_bytes: int
) -> Iterator[Row]:
    """Write gzip members until the input ends or the file is full, then commit the file and return its index rows."""
    fs, path = _open_folder(folder_uri)
    fs.create_dir(path)
    temp_path = f"{path}/.{uuid.uuid4().hex}.open"
    content_hash = hashlib.sha256()
    entries = []
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        for entry, member in members:
            entries.append(entry | {"offset": archive.tell(), "length": len(member)})
            archive.write(member)
            content_hash.update(member)
            if archive.tell() >= file_bytes or len(entries) == _FILE_RECORDS:
                break
    file_name = f"{content_hash.hexdigest()[:32]}.warc.gz"
    fs.move(temp_path, f"{path}/{file_name}")
    return (entry | {"file": file_name} for entry in entries)


def _open_folder(folder_uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{folder_uri.replace('s3a://', 's3://', 1)}/archives")


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[Row]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _batches(rows: Iterable[Row], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, estimated_bytes = [], 0
    for row in rows:
        buffer.append(row)
        estimated_bytes += 1024 + len(row.get("payload") or b"")
        if estimated_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, estimated_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
