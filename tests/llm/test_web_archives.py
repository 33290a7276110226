"""All pages and archives in this file are synthetic test data, and some are intentionally corrupted."""

import gzip
import io
import json
import zipfile
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from lanewatch.llm import queries
from lanewatch.llm.warc import build_page_records
from lanewatch.llm.web_archives import read_index, read_records, write_archives
from lanewatch.llm.zip_directory import DEFLATED, STORED, read_directory
from tests.compare import assert_same_rows, collect_records
from tests.llm.corpus import edge_case_rows, run_sql, create_corpus_df

PAGE_COLUMNS = "page_id", "url", "html"
HTTP_RESPONSE = b"HTTP/1.0 404 Not Found\r\nServer: a\r\n b\r\nSet-Cookie: x\r\nSet-Cookie: y\r\n\r\n\xff\r\n\r\n\x00"
WARC_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 4\r\n\r\n\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nwarc-type:response\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
    % (len(HTTP_RESPONSE), HTTP_RESPONSE),
]


def build_external_package(
    warc_method: int = STORED, indexed: bool = True, comment: bytes = b"", cut: int = 0
) -> bytes:
    """Build a WACZ package that mimics third-party output: a plain WARC and a deflated index with numbers as strings."""
    byte_ranges = [
        (0, len(WARC_RECORDS[0])),
        (len(WARC_RECORDS[0]), len(WARC_RECORDS[1]) - cut),
    ]
    entries = (
        {
            "url": f"u{offset}",
            "offset": str(offset),
            "length": str(length),
            "filename": "é.warc",
        }
        for offset, length in byte_ranges
    )
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        archive.comment = comment
        archive.writestr("pages/pages.jsonl", "{}")
        archive.writestr("archive/é.warc", b"".join(WARC_RECORDS), warc_method)
        if indexed:
            lines = [
                "!meta 0 {}",
                *(f"key 2020 {json.dumps(entry)}" for entry in entries),
            ]
            archive.writestr("indexes/index.cdxj", "\n".join(lines), DEFLATED)
    return buffer.getvalue()


@pytest.mark.parametrize("zip64", [False, True])
def test_locates_zip_members_from_central_directory(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    data = build_external_package(
        comment=b"PK\x05\x06 is the signature of the end record"
    )
    assert (b"PK\x06\x06" in data) == zip64
    pages, warc, index = read_directory(pa.BufferReader(data))
    assert (warc.name, warc.method, data[warc.offset :][: warc.size]) == (
        "archive/é.warc",
        STORED,
        b"".join(WARC_RECORDS),
    )
    assert (data[pages.offset :][: pages.size], index.method) == (b"{}", DEFLATED)


def test_reads_zip64_directory_exceeding_standard_entry_limit():
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        for i in range(66_000):
            archive.writestr(str(i), "")
    assert sum(1 for _ in read_directory(pa.BufferReader(buffer.getvalue()))) == 66_000


@pytest.mark.parametrize(
    "data",
    [b"", b"PK\x05\x06", build_external_package()[:-1], build_external_package()[10:]],
    ids=range(4),
)
def test_rejects_corrupt_zip_file(data):
    with pytest.raises(ValueError, match="ZIP"):
        list(read_directory(pa.BufferReader(data)))


def test_reads_third_party_package(spark, tmp_path):
    (tmp_path / "a b%20é.wacz").write_bytes(build_external_package())
    index_df = read_index(spark, str(tmp_path))
    resource, response = sorted(
        read_records(index_df).collect(), key=lambda row: row.position
    )
    assert (resource.payload, resource.http_status, resource.http_headers) == (
        b"\r\n\r\n",
        None,
        None,
    )
    assert (response.headers["warc-type"], response.http_status, response.payload) == (
        "response",
        404,
        HTTP_RESPONSE[-6:],
    )
    assert response.http_headers == {"server": "a b", "set-cookie": "x"}
    assert read_records(index_df.filter("url = 'u0'")).collect() == [resource]


@pytest.mark.parametrize(
    "fault, message",
    [
        ({"indexed": False}, "no index"),
        ({"warc_method": DEFLATED}, "outside"),
        ({"cut": 9}, "damaged"),
    ],
)
def test_invalid_package_raises_instead_of_dropping_records(
    spark, tmp_path, fault, message
):
    (tmp_path / "a.wacz").write_bytes(build_external_package(**fault))
    with pytest.raises((ValueError, PySparkException), match=message):
        read_records(read_index(spark, str(tmp_path))).collect()


def test_archives_round_trip_and_are_readable_by_standard_tools(spark, tmp_path):
    large_html = "é" * 50
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (2, "http://b.example/", large_html),
        (1, "http://a.example/x y\r\nZ: 1", large_html),
        (3, None, warc_like_html),
    ]
    write_archives(
        build_page_records(
            create_corpus_df(spark, rows, PAGE_COLUMNS),
            datetime(2020, 1, 2, tzinfo=UTC),
        ),
        str(tmp_path / "out"),
    )
    records = read_records(read_index(spark, str(tmp_path / "out"))).collect()
    first, second, third = sorted(records, key=lambda row: row.headers["page-id"])
    assert [row.payload for row in (first, second, third)] == [
        large_html.encode(),
        b"",
        warc_like_html.encode(),
    ]
    assert (
        second.headers["warc-refers-to"]
        == first.headers["warc-record-id"]
        != second.headers["warc-record-id"]
    )
    assert first.headers["warc-target-uri"] == "http://a.example/x%20y%0D%0AZ:%201"
    assert (third.headers["warc-target-uri"], third.headers["warc-date"]) == (
        "about:blank",
        "2020-01-02T00:00:00Z",
    )
    warcs = [
        zipfile.ZipFile(file).read("archive/data.warc.gz")
        for file in (tmp_path / "out").iterdir()
    ]
    assert gzip.decompress(b"".join(warcs)).count(b"WARC/1.1\r\nWARC-Type: ") == 3
    with pytest.raises(FileExistsError):
        write_archives(
            build_page_records(create_corpus_df(spark, rows, PAGE_COLUMNS)),
            str(tmp_path / "out"),
        )


DUPLICATE_ROWS = [(page_id, "x" * (99 + page_id % 2)) for page_id in range(40, 0, -1)]


@pytest.mark.parametrize(
    "rows",
    [[*DUPLICATE_ROWS, (None, "x" * 100), *edge_case_rows()], []],
    ids=["odd", "empty"],
)
def test_revisit_records_match_sql_on_edge_cases(spark, tmp_path, rows):
    create_corpus_df(
        spark,
        [(page_id, f"http://example.org/{page_id}", html) for page_id, html in rows],
        PAGE_COLUMNS,
    ).write.parquet(f"{tmp_path}/pages.parquet")
    assert_same_rows(
        queries.web_archive(spark, str(tmp_path)),
        run_sql(str(tmp_path), queries.WEB_ARCHIVE_SQL, "pages"),
    )


def test_sample_data_matches_sql(spark, sample_dir):
    result = collect_records(queries.web_archive(spark, sample_dir))
    assert_same_rows(result, run_sql(sample_dir, queries.WEB_ARCHIVE_SQL, "pages"))
