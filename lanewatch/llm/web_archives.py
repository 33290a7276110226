"""Write and read ZIP-packaged web archives in the WACZ layout.

A package holds WARC files under `archive/`, gzipped per record and stored without ZIP compression, and the offset
of every record under `indexes/`. Reading therefore never extracts the package. The ZIP central directories provide
a table of members and the indexes a table of records; joining the two gives each record's byte range in the package.
That table can be filtered before any record is fetched, and many tasks can read one package in parallel.

Tasks open paths with `pyarrow.fs`, so any file system accessible to both PyArrow and Spark is supported.
"""

import gzip
import hashlib
import io
import json
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.llm.steps import get_shuffle_partitions
from lanewatch.llm.warc import parse_records
from lanewatch.llm.zip_directory import DEFLATED, STORED, read_directory
from lanewatch.plans.joins import broadcast_if_small
from lanewatch.plans.scratch import materialize
from lanewatch.sources.folders import OwnedFolder

_WARC_NAME = "data.warc.gz"
_INDEX_NAME = "index.cdx.gz"
_GZIP_MAGIC = b"\x1f\x8b"
# Records in the same split of a package go to one task, and nearby records are coalesced into reads of about the fetch size.
_SPLIT_BYTES, _FETCH_BYTES = 2**22, 2**20
_BATCH_ROWS = 256

_MEMBER_SCHEMA = pa.schema(
    {"archive": pa.string(), "name": pa.string(), "method": pa.int32()}
    | dict.fromkeys(("offset", "stored_size", "size"), pa.int64())
)


def write_archives(records: DataFrame, path: str) -> None:
    """Write the output of `warc.build_page_records` to the new directory `path`, one package per partition.

    Each task writes to a hidden temporary file and then renames it, so a failed or retried task leaves no
    partial package.
    """
    folder = OwnedFolder(records.sparkSession, path)
    counts = records.mapInArrow(
        partial(_write_package, folder=folder.uri()), "records long"
    )
    counts.write.format("noop").mode("append").save()


def _write_package(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    rows = _iter_rows(batches)
    if (first_row := next(rows, None)) is None:
        return
    (fs, path), task_context = FileSystem.from_uri(folder), TaskContext.get()
    name = f"part-{task_context.partitionId():05d}.wacz"
    temp_path = f"{path}/.{name}.{task_context.taskAttemptId()}"
    with fs.open_output_stream(
        temp_path, buffer_size=_FETCH_BYTES
    ) as file, zipfile.ZipFile(file, "w") as package:
        index_lines, size, digest = [], 0, hashlib.sha256()
        with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
            for row in chain([first_row], rows):
                compressed = gzip.compress(row["record"], compresslevel=1, mtime=0)
                warc.write(compressed)
                digest.update(compressed)
                index_lines.append(_format_index_line(row, size, len(compressed)))
                size += len(compressed)
        index = gzip.compress(
            "".join(sorted(index_lines)).encode(), compresslevel=1, mtime=0
        )
        package.writestr(f"indexes/{_INDEX_NAME}", index)
        resources = [
            {
                "name": member,
                "path": f"{parent}/{member}",
                "hash": f"sha256:{checksum.hexdigest()}",
                "bytes": length,
            }
            for parent, member, checksum, length in (
                ("archive", _WARC_NAME, digest, size),
                ("indexes", _INDEX_NAME, hashlib.sha256(index), len(index)),
            )
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(manifest))
    fs.move(temp_path, f"{path}/{name}")
    yield pa.record_batch({"records": [len(index_lines)]})


def _format_index_line(row: dict, offset: int, length: int) -> str:
    """Format a CDXJ line: the SURT key (URL with its host reversed), the timestamp, and a JSON object."""
    host, path_and_query = re.match(
        r"(?:\w+://)?(?:www\.)?([^/?#]*)([^#]*)", row["url"].lower()
    ).groups()
    location = {"offset": offset, "length": length, "filename": _WARC_NAME}
    fields = {
        "url": row["url"],
        "mime": row["mime"],
        "status": 200,
        "digest": row["digest"],
    } | location
    key = f"{','.join(reversed(host.split('.')))}){path_and_query or '/'}"
    timestamp = re.sub("[^0-9]", "", row["date"])
    return f"{key} {timestamp} {json.dumps(fields)}\n"


def list_members(spark: SparkSession, path: str) -> DataFrame:
    """List the `name`, `method`, data `offset` and sizes of the members of each `archive` (.wacz or .zip) under `path`."""
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True)
        .load(path)
    )
    schema = "archive string, name string, method int, offset long, stored_size long, size long"
    return files.select(F.col("_metadata.file_path").alias("archive")).mapInArrow(
        _read_members, schema
    )


def _read_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        with _open(row["archive"]) as file:
            try:
                yield from _iter_batches(
                    (row | member._asdict() for member in read_directory(file)),
                    _MEMBER_SCHEMA,
                )
            except ValueError as error:
                raise ValueError(f"cannot read {row['archive']}: {error}") from error


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read all index entries under `path` as `url`, `timestamp`, `mime`, `digest`, `archive`, `position`, `length`.

    To avoid silent data loss, the job fails if a package has WARC files but no index, or if an index entry does
    not lie within a WARC member stored without ZIP compression.
    """
    members = materialize(list_members(spark, path))
    is_index = F.col("name").rlike(r"\Aindexes/.*\.cdxj?(\.gz)?\z")
    is_warc = F.col("name").rlike(r"\Aarchive/.*\.warc(\.gz)?\z")
    index_status = members.groupBy("archive").agg(
        (F.bool_or(is_warc) & ~F.bool_or(is_index)).alias("unindexed")
    )
    if unindexed := index_status.filter("unindexed").first():
        raise ValueError(f"{unindexed.archive} has no index")

    indexes = members.filter(is_index).repartition(
        get_shuffle_partitions(spark), "archive", "name"
    )
    lines = indexes.mapInArrow(_read_index_lines, "archive string, line string")
    parts = F.split("line", " ", 3)
    json_schema = ", ".join(
        f"{name} string"
        for name in ("url", "mime", "digest", "offset", "length", "filename")
    )
    entries = lines.select(
        "archive",
        F.get(parts, 1).alias("timestamp"),
        F.from_json(F.get(parts, 2), json_schema).alias("it"),
    )
    warcs = members.filter(is_warc & (F.col("method") == STORED)).select(
        "archive",
        F.substring_index("name", "/", -1).alias("filename"),
        "offset",
        "size",
    )
    resolved_entries = entries.withColumn(
        "filename", F.substring_index("it.filename", "/", -1)
    )
    resolved_entries = resolved_entries.join(
        broadcast_if_small(warcs), ["archive", "filename"], "left"
    )
    start = F.col("it.offset").try_cast("long")
    length = F.col("it.length").try_cast("long")
    bounds_error = F.raise_error(
        F.concat(F.lit("an index points outside the stored WARC files of "), "archive")
    )
    position = F.when(
        (start >= 0) & (start + length <= F.col("size")), F.col("offset") + start
    ).otherwise(bounds_error)
    return resolved_entries.select(
        "it.url",
        "timestamp",
        "it.mime",
        "it.digest",
        "archive",
        position.alias("position"),
        length.alias("length"),
    )


def _read_index_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"archive": pa.string(), "line": pa.string()})
    for member in _iter_rows(batches):
        with _open(member["archive"]) as file:
            stream = file.get_stream(member["offset"], member["stored_size"])
            if member["method"] == DEFLATED:
                stream = io.BytesIO(
                    zlib.decompress(stream.read(member["stored_size"]), -zlib.MAX_WBITS)
                )
            elif member["method"] != STORED:
                raise ValueError(
                    f"an index of {member['archive']} is compressed in an unknown way"
                )
            if member["name"].endswith(".gz"):
                stream = gzip.GzipFile(fileobj=stream, mode="rb")
            lines = (
                line.strip()
                for line in io.TextIOWrapper(stream, "utf-8", "replace", newline="\n")
            )
            # Lines starting with "!" are index metadata.
            entries = (line for line in lines if line and not line.startswith("!"))
            yield from _iter_batches(
                ({"archive": member["archive"], "line": line} for line in entries),
                schema,
            )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records referenced by `read_index` rows as `archive`, `position` and the `parse_records` columns."""
    locations = index.select("archive", "position", "length")
    # Index rows are tiny compared with their records. Without an explicit count, Spark would coalesce them into a few partitions.
    num_partitions = get_shuffle_partitions(index.sparkSession)
    splits = locations.repartition(
        num_partitions, "archive", F.floor(F.col("position") / _SPLIT_BYTES)
    )
    sorted_splits = splits.sortWithinPartitions("archive", "position")
    return parse_records(
        sorted_splits.mapInArrow(
            _fetch_records, "archive string, position long, record binary"
        )
    )


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"archive": pa.string(), "position": pa.int64(), "record": pa.binary()}
    )
    for archive, rows in groupby(_iter_rows(batches), itemgetter("archive")):
        with _open(archive) as file:
            for _, fetch_group in groupby(
                rows, lambda row: row["position"] // _FETCH_BYTES
            ):
                yield pa.RecordBatch.from_pylist(
                    _attach_records(file, list(fetch_group)), schema
                )


def _attach_records(file: pa.NativeFile, rows: list[dict]) -> list[dict]:
    start = rows[0]["position"]
    data = file.read_at(
        max(row["position"] + row["length"] for row in rows) - start, start
    )
    for row in rows:
        record = data[row["position"] - start : row["position"] - start + row["length"]]
        row["record"] = (
            gzip.decompress(record) if record.startswith(_GZIP_MAGIC) else record
        )
    return rows


def _open(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(quote(uri, safe=punctuation))
    return fs.open_input_file(path)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _iter_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while batch_rows := list(islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)
