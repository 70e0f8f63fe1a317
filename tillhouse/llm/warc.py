"""Web archives: writing pages as WARC 1.1, reading records back, and assembling them into captures.

A WARC header and a WARC block both end in a blank line. Using that as the line separator lets Spark's text
data source write and read the files, with its usual streaming, compression, commit and retry behaviour, on any
file system that Spark supports.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    get,
    isnull,
    lit,
    lpad,
    md5,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    sort_array,
    struct,
    substring,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.arrays import bind
from tillhouse.llm.documents import text_or_empty
from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize

RESPONSE = "response"
REVISIT = "revisit"
REQUEST = "request"
METADATA = "metadata"
UNREADABLE = "unreadable"
# The metadata record field that holds the page id.
PAGE_ID_FIELD = "page-id"

_LINE, _BLANK_LINE = "\r\n", "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8 << 20

# Maps each output column to its WARC header field.
_HEADER_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(["file", *_HEADER_FIELDS], pa.string())
    | {
        "concurrent_to": pa.list_(pa.string()),
        "head": pa.string(),
        "payload": pa.binary(),
    }
)


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 in uppercase base32, the conventional WARC digest format."""

    def hex_to_base32(digest: Column) -> Column:
        groups = (
            lpad(conv(substring(digest, pos, 10), 16, 32), 8, "0")
            for pos in range(1, 40, 10)
        )
        return translate(
            concat(*groups),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return bind(sha1(payload), hex_to_base32)


def extract_header_field(head: Column, name: str) -> Column:
    """Extract the named field from a record's ``head``, or null if it is missing or empty."""
    return nullif(
        regexp_extract(head, rf"(?im)^\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


def write_archives(pages: DataFrame, output_dir: str, captured_at: datetime) -> None:
    """Write a request, a response or revisit, and a metadata record for each page, as gzip files in a new directory.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. ``captured_at`` is in UTC.
    Payloads are deduplicated: the page with the smallest id gets the response and the others get revisit
    records. Null ids sort last, and the URL breaks ties. Exact duplicate rows are written again with the same
    record ids. Null html becomes an empty payload and a missing URL becomes 'about:blank'. Whitespace in URLs
    is percent-encoded.
    """
    url = coalesce(nullif(text_or_empty("url"), lit("")), lit("about:blank"))
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    html = text_or_empty("html")
    page = struct(isnull("page_id").alias("no_id"), "page_id", url.alias("url")).alias(
        "page"
    )
    with_digest = pages.select(
        page, html.alias("html"), payload_digest(html).alias("digest")
    )

    by_payload = with_digest.groupBy("digest").agg(
        F.min("page").alias("original"), count("*").alias("copies")
    )
    originals = materialize(by_payload.where("copies > 1").drop("copies"))
    captures = lookup_join(with_digest, originals, ["digest"], "left").select(
        _build_capture_records(captured_at)
    )
    captures.write.option("zlib.compress.level", "BEST_SPEED").text(
        output_dir, compression="gzip", lineSep=_BLANK_LINE
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files at ``path`` into one row per record. Files may be gzipped whole or per record.

    The columns are ``file``, ``record_type``, ``record_id``, ``target_uri``, ``date``, ``refers_to``,
    ``declared_digest``, the array ``concurrent_to``, ``head`` and ``payload``. The head is the header of an HTTP
    message or the fields of a metadata record, and the payload is the rest of the block as raw bytes.
    A malformed section or a truncated record produces a row of type 'unreadable'.

    Each file is parsed sequentially in one task, since a payload may look like a record. Gzipped files are
    parsed by the task that reads them. Spark may split other files, so those are shuffled to restore their order.
    """
    scan = spark.read.text(path, lineSep=_BLANK_LINE)
    chunk_cols = col("_metadata.file_path").alias("file"), col("value").cast("binary")
    order_cols = col("_metadata.file_block_start").alias(
        "split"
    ), monotonically_increasing_id().alias("number")
    is_gzipped = col("_metadata.file_name").endswith(".gz")
    split_chunks = scan.where(~is_gzipped).select(*chunk_cols, *order_cols)
    sorted_chunks = (
        split_chunks.repartition("file")
        .sortWithinPartitions("file", "split", "number")
        .drop("split", "number")
    )
    chunks = scan.where(is_gzipped).select(*chunk_cols).union(sorted_chunks)
    return chunks.mapInArrow(_parse_files, from_arrow_schema(_RECORD_SCHEMA))


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit: the record as ``response``, its ``request`` and a ``metadata`` array.

    Each record is a struct of the columns of ``records``, which is read several times and should be materialized.
    Records belong to the same capture, even across files, if one is concurrent to the other or both are to a
    third; metadata may also be concurrent to the request alone. ``request`` is null if there is none, and the
    smallest if there are several. Requests and metadata are deduplicated within and across files, so they have
    no ``file`` field, and are dropped if they have no response. Empty input gives empty output.
    """
    ids = array_distinct(
        array_compact(
            array_prepend(coalesce("concurrent_to", array()), col("record_id"))
        )
    )
    is_response = col("record_type").isin(RESPONSE, REVISIT)
    response_links = records.where(is_response).select(
        explode(ids).alias("id"), col("record_id").alias("capture")
    )
    request_links = records.where(col("record_type") == REQUEST).select(
        "record_id", explode("concurrent_to")
    )
    id_to_capture = response_links.union(request_links).distinct()

    record = struct("*").alias("record")
    related = records.where(col("record_type").isin(REQUEST, METADATA)).drop("file")
    related = related.select(record, explode(ids).alias("id"))
    related_by_capture = (
        lookup_join(related, id_to_capture, ["id"])
        .groupBy("capture")
        .agg(collect_set("record").alias("companions"))
    )
    responses = records.where(is_response).select(
        record, col("record_id").alias("capture")
    )

    def filter_by_type(record_type: str) -> Column:
        matches = F.filter(
            coalesce("companions", array()), lambda rec: rec.record_type == record_type
        )
        return sort_array(array_distinct(matches))

    return lookup_join(responses, related_by_capture, ["capture"], "left").select(
        col("record").alias(RESPONSE),
        get(filter_by_type(REQUEST), 0).alias(REQUEST),
        filter_by_type(METADATA).alias(METADATA),
    )


def resolve_revisits(captures: DataFrame, *columns: Column) -> DataFrame:
    """Add an ``original`` struct with the given columns, taken from the capture that stores the payload.

    For a response, that is the capture itself. For a revisit, it is the referenced capture, or null if missing.
    """
    is_revisit = col("response.record_type") == REVISIT
    with_original = captures.withColumn("original", when(~is_revisit, struct(*columns)))
    originals = with_original.where(~is_revisit).groupBy(
        col("response.record_id").alias("holder")
    )
    originals = originals.agg(F.min("original").alias("held"))
    revisits = with_original.where(is_revisit).withColumn(
        "holder", col("response.refers_to")
    )
    resolved = lookup_join(revisits, originals, ["holder"], "left").withColumn(
        "original", col("held")
    )
    return with_original.where(~is_revisit).unionByName(
        resolved.select(with_original.columns)
    )


def _build_capture_records(captured_at: datetime) -> Column:
    """Serialize a capture's three records from the ``page``, ``html``, ``digest`` and nullable ``original`` columns."""
    page, original, html, digest = (
        col(name) for name in ("page", "original", "html", "digest")
    )
    is_revisit = original.isNotNull() & (original != page)

    def build_record_id(source_page: Column, record_type: str) -> Column:
        id_hash = md5(
            concat_ws(
                " ",
                lit(f"{record_type} {captured_at}"),
                digest,
                source_page.url,
                source_page.page_id,
            )
        )
        return regexp_replace(
            id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    def format_record(
        record_type: str, content_type: str, block: Column, fields: dict[str, Column]
    ) -> Column:
        default_fields = {
            "WARC-Type": lit(record_type),
            "WARC-Record-ID": build_record_id(page, record_type),
            "WARC-Date": lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
            "WARC-Target-URI": page.url,
        }
        content_fields = {
            "Content-Type": lit(content_type),
            "Content-Length": octet_length(block),
        }
        return concat(
            _format_header(lit("WARC/1.1"), default_fields | fields | content_fields),
            block,
        )

    host, target = (
        regexp_extract(page.url, r"://([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    request = _format_header(
        concat(lit("GET /"), target, lit(" HTTP/1.1")), {"Host": host}
    )
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length(html),
    }
    response = concat(
        _format_header(lit("HTTP/1.1 200 OK"), http_fields),
        when(is_revisit, "").otherwise(html),
    )
    metadata = concat_ws("", lit(f"{PAGE_ID_FIELD}: "), page.page_id, lit(_LINE))

    concurrent_fields = {"WARC-Concurrent-To": build_record_id(page, RESPONSE)}
    response_fields = {
        "WARC-Type": when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Payload-Digest": concat(lit("sha1:"), digest),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, build_record_id(original, RESPONSE)),
        "WARC-Refers-To-Target-URI": when(is_revisit, original.url),
    }
    return concat_ws(
        _BLANK_LINE,
        format_record(
            REQUEST, "application/http; msgtype=request", request, concurrent_fields
        ),
        format_record(
            RESPONSE, "application/http; msgtype=response", response, response_fields
        ),
        format_record(METADATA, "application/warc-fields", metadata, concurrent_fields),
    )


def _format_header(start_line: Column, fields: dict[str, Column]) -> Column:
    """Format a header as the start line, one line per non-null field, and a blank line."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws(_LINE, start_line, *lines, lit(_LINE))


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        row
        for batch in batches
        for row in zip(*(column.to_numpy(False) for column in batch.columns))
    )
    rows, batch_bytes = [], 0
    for file, file_chunks in groupby(chunks, itemgetter(0)):
        for fields, block in _split_records(map(itemgetter(1), file_chunks)):
            rows.append(_record_to_row(file, fields, block))
            batch_bytes += len(block) + 1024
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _split_records(chunks: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and block of each record, given a file split into chunks on blank lines."""
    blank_line = _BLANK_LINE.encode()
    unreadable = ({"warc-type": UNREADABLE}, b"")
    buffer = bytearray()
    fields = None
    is_resyncing = False
    for chunk in chunks:
        buffer += chunk + blank_line
        while buffer:
            if fields is None:
                header, separator, rest = buffer.lstrip().partition(blank_line)
                if not separator:
                    break
                buffer, fields = rest, _parse_header(header)
                if fields is None and not is_resyncing:
                    yield unreadable
                is_resyncing = fields is None
            elif len(buffer) >= (length := int(fields["content-length"])) + len(
                blank_line
            ):
                yield fields, bytes(buffer[:length])
                buffer = buffer[length + len(blank_line) :]
                fields = None
            else:
                break
    if fields is not None:
        yield unreadable


def _parse_header(header: bytes) -> dict[str, str] | None:
    """Parse a WARC header into a dict keyed by lowercase name, joining repeated fields with spaces; None if invalid."""
    version, *lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split(_LINE)
    )
    fields = {}
    for line in lines:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]} {value}" if name in fields else value
    return (
        fields
        if version.startswith("WARC/") and fields.get("content-length", "").isdecimal()
        else None
    )


def _record_to_row(file: str, fields: dict[str, str], block: bytes) -> dict:
    content_type = fields.get("content-type", "")
    head = b""
    payload = block
    if content_type.startswith(("application/http", "application/warc-fields")):
        head, _, payload = block.partition(_BLANK_LINE.encode())
    return {column: fields.get(name) for column, name in _HEADER_FIELDS.items()} | {
        "file": file,
        "concurrent_to": fields.get("warc-concurrent-to", "").split(),
        "head": head.decode(errors="replace"),
        "payload": payload,
    }
