"""The ``warc`` data source, for local, HDFS and object store paths supported by pyarrow."""

import io
import operator
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadbay.llm.warc.records import (
    RECORD_END,
    CorruptArchiveError,
    Record,
    serialise_record,
    read_records,
)
from loadbay.sinks.folders import Folder

# WARC headers exposed as dedicated columns.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
COLUMNS = {
    "file": "string",
    "record_offset": "bigint",
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "bigint",
    "other_headers": "map<string, string>",
    "http_headers": "string",
    "payload": "binary",
    "damage": "string",
}
SUFFIXES = (".warc", ".warc.gz", ".wet.gz", ".wat.gz")

_BLOCK_COLUMNS = {"http_headers", "payload"}
_FILTER_COLUMNS = {"file", "record_offset", "content_length", *HEADER_COLUMNS}
_COMPARISONS: dict[type, Callable[[Any, Any], bool]] = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, candidates: value in candidates,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_HTTP_HEADERS_END = re.compile(rb"\r?\n\r?\n")
_BATCH_ROWS = 2_000
_BATCH_BYTES = 8 << 20
_BUFFER_BYTES = 1 << 20
# Opening a file costs about as much as reading this many bytes.
_OPEN_COST_BYTES = 1 << 20


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: Column | None = None,
    partition_bytes: int = 32 << 20,
    keep_going: bool = False,
) -> DataFrame:
    """Read ``columns`` of the records matching ``where`` from an archive or a folder of archives.

    Filters on the type, length and other header columns are pushed down. A content block is decoded
    only if its record passes them and ``payload`` or ``http_headers`` is selected. Missing headers
    are null, and a folder without archives yields no rows. A corrupt file fails the job or, with
    ``keep_going``, yields a final row with only ``file`` and ``damage`` set.
    """
    _register_data_source(spark)
    reader = spark.read.format("warc").schema(
        ", ".join(f"{c} {COLUMNS[c]}" for c in columns)
    )
    reader = reader.options(
        partitionBytes=partition_bytes, keepGoing=keep_going, pushFilters=True
    )
    records_df = reader.load(Folder(spark, path).full_path())
    # Only ``where`` may be pushed down to the source, so a generator blocks downstream filters.
    filtered_df = records_df if where is None else records_df.where(where)
    return filtered_df.select(F.inline(F.array(F.struct(*columns))))


def write_warc(
    df: DataFrame, path: str, file_bytes: int = 256 << 20, level: int = 3
) -> None:
    """Append rows with a subset of ``COLUMNS`` to a folder, in files of about ``file_bytes``.

    Files are committed only after all tasks succeed, so task retries cannot duplicate records.
    """
    _register_data_source(df.sparkSession)
    writer = (
        df.write.format("warc")
        .mode("append")
        .options(fileBytes=file_bytes, level=level)
    )
    writer.save(Folder(df.sparkSession, path).full_path())


class WarcDataSource(datasource.DataSource):
    """Reads and writes one row per WARC record.

    Spark 4.1 reuses the filters last pushed down to a loaded Python source in all later scans.
    Enable ``pushFilters`` only if every scan of the loaded DataFrame uses the same filters.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(map(" ".join, COLUMNS.items()))

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only ever added to; use the mode 'append'")
        return WarcWriter(self.options)


@dataclass
class FileGroup(datasource.InputPartition):
    """The files read by one task. Archives are not safely splittable, so each is read whole."""

    paths: list[str]


class WarcReader(datasource.DataSourceReader):
    """Plans input partitions, pushes down header filters and reads records."""

    def __init__(self, options: Mapping[str, str], schema: StructType):
        self._path = options["path"]
        self._partition_bytes = int(options.get("partitionBytes", 32 << 20))
        self._keep_going = options.get("keepGoing", "false").lower() == "true"
        self._takes_filters = options.get("pushFilters", "false").lower() == "true"
        self._schema = to_arrow_schema(schema)
        self._filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        if not self._takes_filters:
            return filters
        self._filters = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[FileGroup]:
        groups, remaining_bytes = [], 0
        for archive in sorted(
            _list_archives(self._path), key=lambda info: (-info.size, info.path)
        ):
            if archive.size >= remaining_bytes:
                groups.append(FileGroup([]))
                remaining_bytes = self._partition_bytes
            groups[-1].paths.append(archive.path)
            remaining_bytes -= archive.size + _OPEN_COST_BYTES
        return groups or [FileGroup([])]

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        rows, payload_bytes = [], 0
        for path in partition.paths:
            for row in self._rows(path):
                rows.append(row)
                payload_bytes += len(row.get("payload", b""))
                if len(rows) >= _BATCH_ROWS or payload_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self._schema)
                    rows, payload_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, path: str) -> Iterator[dict[str, Any]]:
        needs_block = not _BLOCK_COLUMNS.isdisjoint(self._schema.names)
        with _resolve_path(self._path)[0].open_input_file(path) as file:
            buffered = io.BufferedReader(file, _BUFFER_BYTES)
            try:
                for record in read_records(buffered, file.size()):
                    row = _build_header_row(path, record)
                    if self._passes(row):
                        yield row | _parse_block_columns(record) if needs_block else row
            except CorruptArchiveError as error:
                if not self._keep_going:
                    raise CorruptArchiveError(f"{path}: {error}") from error
                if self._passes(row := {"file": path, "damage": str(error)}):
                    yield row

    def _passes(self, row: Mapping[str, Any]) -> bool:
        return all(_evaluate_filter(condition, row) for condition in self._filters)


@dataclass
class WrittenFiles(datasource.WriterCommitMessage):
    """Commit message listing the files that a successful task wrote to the staging folder."""

    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes to a unique hidden staging folder and moves the files into place on commit."""

    def __init__(self, options: Mapping[str, str]):
        self._path = options["path"]
        self._file_bytes = int(options.get("fileBytes", 256 << 20))
        self._level = int(options.get("level", 3))
        self._staging = f"_staging-{uuid.uuid4().hex}"

    def write(self, batches: Iterator[pa.RecordBatch]) -> WrittenFiles:
        filesystem, staging = self._made_staging_folder()
        records = (
            serialise_record(*_row_to_headers_and_block(row), self._level)
            for batch in batches
            for offset in range(0, len(batch), _BATCH_ROWS)
            for row in batch.slice(offset, _BATCH_ROWS).to_pylist()
        )
        names, record = [], next(records, None)
        while record:
            names.append(f"part-{uuid.uuid4().hex}.warc.gz")
            with filesystem.open_output_stream(
                f"{staging}/{names[-1]}", None, _BUFFER_BYTES
            ) as file:
                while record and file.tell() <= self._file_bytes:
                    file.write(record)
                    record = next(records, None)
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles]) -> None:
        filesystem, staging = self._made_staging_folder()
        for name in (name for message in messages for name in message.names):
            filesystem.move(f"{staging}/{name}", f"{posixpath.dirname(staging)}/{name}")
        filesystem.delete_dir(staging)

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        filesystem, staging = self._made_staging_folder()
        filesystem.delete_dir(staging)

    def _made_staging_folder(self) -> tuple[fs.FileSystem, str]:
        filesystem, folder = _resolve_path(self._path)
        filesystem.create_dir(f"{folder}/{self._staging}")
        return filesystem, f"{folder}/{self._staging}"


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    # Spark looks up a Python data source in the thread's active session, whichever session uses it.
    session_class = spark.sparkContext._jvm.org.apache.spark.sql.classic.SparkSession
    session_class.setActiveSession(spark._jsparkSession)


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and the path in it. As in Spark, local paths aren't percent-encoded."""
    location = re.sub("^file:(//)?", "", path)
    filesystem, fs_path = fs.FileSystem.from_uri(
        location if "://" in location else posixpath.abspath(location)
    )
    return filesystem, fs_path.rstrip("/")


def _list_archives(path: str) -> list[fs.FileInfo]:
    """List the archives under ``path`` recursively, or ``path`` itself if it is a file.

    Hidden files and subfolders, whose names start with ``_`` or ``.``, are skipped.
    """
    filesystem, root = _resolve_path(path)
    if (info := filesystem.get_file_info(root)).is_file:
        return [info]
    return [
        info
        for info in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        if info.is_file
        and info.path.endswith(SUFFIXES)
        and not re.search("/[_.]", info.path.removeprefix(root))
    ]


def _build_header_row(path: str, record: Record) -> dict[str, Any]:
    other_headers = dict(record.headers)
    del other_headers["content-length"]
    row = {
        column: other_headers.pop(name.lower(), None)
        for column, name in HEADER_COLUMNS.items()
    }
    location = {
        "file": path,
        "record_offset": record.offset,
        "content_length": record.length,
    }
    return row | location | {"other_headers": other_headers}


def _parse_block_columns(record: Record) -> dict[str, Any]:
    """Split an HTTP message into headers and raw body; return other blocks whole as the payload."""
    block = record.read_block()
    if (
        not record.headers.get("content-type", "")
        .lower()
        .startswith("application/http")
    ):
        return {"payload": block}
    headers, *body = _HTTP_HEADERS_END.split(block, maxsplit=1)
    return {"http_headers": headers.decode("latin-1"), "payload": b"".join(body)}


def _row_to_headers_and_block(row: Mapping[str, Any]) -> tuple[dict[str, str], bytes]:
    warc_headers = [(name, row.get(column)) for column, name in HEADER_COLUMNS.items()]
    warc_headers += row.get("other_headers") or []
    http_headers = row.get("http_headers")
    block = row.get("payload") or b""
    if http_headers is not None:
        block = http_headers.encode("latin-1") + RECORD_END + block
    return {name: value for name, value in warc_headers if value is not None}, block


def _is_header_filter(condition: datasource.Filter) -> bool:
    if isinstance(condition, datasource.Not):
        return _is_header_filter(condition.child)
    if isinstance(condition, datasource.In) and None in condition.value:
        return False
    is_supported = type(condition) in (
        *_COMPARISONS,
        datasource.IsNull,
        datasource.IsNotNull,
    )
    return is_supported and ".".join(condition.attribute) in _FILTER_COLUMNS


def _evaluate_filter(
    condition: datasource.Filter, row: Mapping[str, Any]
) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where ``None`` means unknown."""
    if isinstance(condition, datasource.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row.get(condition.attribute[0])
    if isinstance(condition, (datasource.IsNull, datasource.IsNotNull)):
        return (value is None) == isinstance(condition, datasource.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )
