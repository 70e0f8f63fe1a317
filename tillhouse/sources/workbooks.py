"""Read folders of spreadsheet files into DataFrames. Files are parsed in parallel, each by a single task."""

from __future__ import annotations

import hashlib
import sys
import uuid
from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import url_decode

from tillhouse.sources import xlsx
from tillhouse.sources.files import Folder, read_file_stream
from tillhouse.tables import LINE_COLUMNS, REQUIRED_HEADERS, SHEET_ROWS

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BINARY_FILE_DDL = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_UNPACKED_DDL = (
    f"{SHEET_ROWS.ddl}, header_cells int, missing_columns string, digest string"
)
_ROWS_PER_BATCH = 10_000

# Sentinel row emitted once per file, with no row number and no cells.
_FILE_ROW = (None, {})


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``file_name`` and ``file_bytes`` for every file in a folder, including empty files.

    Spark treats names starting with '.' or '_' as hidden, so upload under a hidden name and then rename.
    """
    return _select_file_columns(
        spark.read.format("binaryFile").load(folder)
    ).unionByName(empty_files(spark, folder))


def stream_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``file_name`` and ``file_bytes`` for each non-empty file arriving in a folder."""
    return _select_file_columns(
        read_file_stream(spark, folder, "binaryFile", _BINARY_FILE_DDL, files_per_batch)
    )


def empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the zero-byte files in a folder. Spark's scans skip them, but they indicate failed uploads."""
    names = pa.array(Folder(spark, folder).empty_files(), pa.string())
    return spark.createDataFrame(
        pa.table({"file_name": names, "file_bytes": pa.repeat(b"", len(names))})
    )


def _select_file_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "substring_index(path, '/', -1) AS file_name", "content AS file_bytes"
    )


def unpack_workbooks(files_df: DataFrame) -> DataFrame:
    """Parse the first sheet of each workbook as strings, mapped to the 26 line columns by position.

    The output has one row per data row, plus a sentinel row per file with a null ``row_nr``, so files without
    data still appear. Every row includes the file's header cell count (``header_cells``) and missing required
    headers (``missing_columns``), so it can be validated without a join. A file that cannot be fully parsed
    yields only its sentinel row, with both columns null. ``digest`` is the SHA-256 of the file.

    Files are parsed by the tasks that read them. Spark distributes a folder's files across all cores and,
    with the default split size, assigns at most 32 to a task.
    """
    return files_df.select("file_name", "file_bytes").mapInArrow(
        _unpack_files, _UNPACKED_DDL
    )


def _unpack_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for name, content in _iter_files(batches):
        try:
            # Buffer the output until the whole sheet is parsed. XLSX limits a sheet to 1,048,576 rows.
            parsed_batches = list(_unpack_file(name, content))
        except xlsx.DAMAGE:
            parsed_batches = [_record_batch(name, [_FILE_ROW], None, None)]
        digest = hashlib.sha256(content).hexdigest()
        yield from (
            batch.append_column("digest", pa.repeat(digest, len(batch)))
            for batch in parsed_batches
        )


def _unpack_file(name: str, content: bytes) -> Iterator[pa.RecordBatch]:
    rows = xlsx.Workbook(content).rows()
    chunk = list(islice(rows, _ROWS_PER_BATCH))
    header = list(chunk.pop(0)[1].values()) if chunk and chunk[0][0] == 1 else []
    missing_columns = (
        ",".join(required for required in REQUIRED_HEADERS if required not in header)
        or None
    )
    chunk.append(_FILE_ROW)
    while chunk:
        yield _record_batch(name, chunk, len(header), missing_columns)
        chunk = list(islice(rows, _ROWS_PER_BATCH))


def _record_batch(
    name: str, rows: list[tuple], header_cells: int | None, missing_columns: str | None
) -> pa.RecordBatch:
    def make_constant_array(
        value: str | int | None, data_type: pa.DataType
    ) -> pa.Array:
        return pa.repeat(pa.scalar(value, data_type), len(rows))

    columns = {
        "file_name": make_constant_array(name, pa.string()),
        "row_nr": pa.array([row_number for row_number, _ in rows], pa.int64()),
    }
    for column_index, column in enumerate(LINE_COLUMNS):
        columns[column] = pa.array(
            [cells.get(column_index) for _, cells in rows], pa.string()
        )
    columns["header_cells"] = make_constant_array(header_cells, pa.int32())
    columns["missing_columns"] = make_constant_array(missing_columns, pa.string())
    return pa.record_batch(columns)


def _iter_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for name, content in zip(batch["file_name"], batch["file_bytes"]):
            yield name.as_py(), content.as_py()


def export_uploads(uploads_df: DataFrame, folder: str) -> None:
    """Write each upload to a folder as a file named after its ``file_name``. Writes run on the executors.

    Characters that would hide a file or allow path traversal are percent-encoded; see ``decode_upload_name``.
    """
    target = Folder(uploads_df.sparkSession, folder)
    target.make()
    parsed_uri = urlsplit(target.uri, allow_fragments=False)
    scheme = "s3" if parsed_uri.scheme == "s3a" else parsed_uri.scheme
    uri = f"{scheme}://{parsed_uri.netloc}{quote(parsed_uri.path)}"

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = pyarrow.fs.FileSystem.from_uri(uri)
        for name, content in _iter_files(batches):
            # Write to a hidden temporary file first, so a failed task cannot expose a partial file to readers.
            temp_path = f"{path}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                stream.write(content)
            fs.move(temp_path, f"{path}/{_escape_file_name(name)}")
        return iter(())

    uploads_df.select("file_name", "file_bytes").mapInArrow(
        write_files, "file_name string"
    ).count()


def decode_upload_name(file_name: Column) -> Column:
    """Decode a file name written by ``export_uploads`` back to the original upload name."""
    return url_decode(file_name)


def _escape_file_name(name: str) -> str:
    encoded = quote(name, safe="")
    return (
        f"%{ord(encoded[0]):02X}{encoded[1:]}"
        if encoded.startswith((".", "_"))
        else encoded
    )
