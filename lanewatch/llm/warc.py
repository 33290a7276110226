"""Serialize pages to WARC 1.1 records (ISO 28500) and parse records into columns, using column expressions."""

import re
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.plans.columns import with_column_evaluated_once
from lanewatch.plans.joins import broadcast_if_small

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
# Control characters and space, which would terminate a header or an index field.
_UNSAFE_IN_URI = [*range(0x21), 0x7F]
# Extension field, permitted by the standard, that stores the page id.
PAGE_ID = "Page-ID"


def build_page_records(
    pages: DataFrame, captured_at: datetime | None = None, min_revisit_bytes: int = 100
) -> DataFrame:
    """Serialize each row of `pages` to a WARC `record`, with `url`, `date`, `mime` and `digest` columns for indexing.

    The payload is `html` encoded as UTF-8. Identical payloads of at least `min_revisit_bytes` are deduplicated: the
    page with the lowest `page_id` is stored as a response record, and the rest become revisit records that refer to it.

    Null `html` becomes an empty payload and a null URL becomes `about:blank`. Rows tied on the lowest id are all
    responses, as are duplicates whose ids are all null. Other columns are ignored. Empty input returns no rows.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    df = pages.select(
        "page_id", _escape_uri("url").alias("url"), payload.alias("payload")
    )
    df = with_column_evaluated_once(
        df, "digest", F.concat(F.lit("sha256:"), F.sha2("payload", 256))
    )
    first_page = F.min(
        F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
    ).alias("first")
    dedup_candidates = df.filter(F.octet_length("payload") >= min_revisit_bytes)
    digest_groups = dedup_candidates.groupBy("digest").agg(
        first_page, F.count("*").alias("n")
    )
    originals = (
        digest_groups.filter("n > 1")
        .select("digest", "first.*")
        .toDF("digest", "first_id", "first_url")
    )
    df = df.join(broadcast_if_small(originals), "digest", "left")

    date = F.lit(
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    is_revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("first_id")
    )
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.octet_length("payload"),
        },
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", "url"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.col("digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("first_id", "first_url")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("first_url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        PAGE_ID: F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    record = F.concat(
        _format_header("WARC/1.1", fields), http_header, body, F.lit(_BLANK_LINE)
    )
    mime = F.when(is_revisit, "warc/revisit").otherwise("text/html")
    return df.select(
        "url", date.alias("date"), mime.alias("mime"), "digest", record.alias("record")
    )


def _escape_uri(url_col: str) -> Column:
    uri = escaped = F.coalesce(
        F.nullif(F.make_valid_utf8(url_col), F.lit("")), F.lit("about:blank")
    )
    for code in _UNSAFE_IN_URI:
        escaped = F.replace(escaped, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    return F.when(
        uri.rlike(f"[{re.escape(bytes(_UNSAFE_IN_URI).decode())}]"), escaped
    ).otherwise(uri)


def _record_id(page_id_col: str, url_col: str) -> Column:
    """Derive a deterministic UUID from the record's content, so a revisit can reference a response not yet written."""
    content_hash = F.md5(F.concat_ws(" ", page_id_col, url_col, "digest"))
    return F.regexp_replace(
        content_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header, including its terminating blank line. Null fields are omitted."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat(
        F.concat_ws("\r\n", F.lit(first_line), *lines).cast("binary"),
        F.lit(_BLANK_LINE),
    )


def parse_records(df: DataFrame) -> DataFrame:
    """Replace the binary `record` column with its parsed `headers`, `http_status`, `http_headers` and `payload`.

    Headers are maps with lowercase keys, and a repeated field keeps its first value. If the record holds no HTTP
    message, the payload is its entire content block and both HTTP columns are null. The job fails if a record
    does not start with `WARC/` or is shorter than its Content-Length.
    """
    record = F.col("record")
    header = F.col("header")
    block = F.col("block")
    df = with_column_evaluated_once(df, "header", _extract_header(record))
    df = with_column_evaluated_once(df, "headers", _parse_header_fields(header))
    length = F.col("headers")["content-length"].try_cast("int")
    is_valid = F.startswith(record, F.lit(b"WARC/")) & (
        F.octet_length(header) + length <= F.octet_length(record)
    )
    content = F.when(is_valid, F.substring(record, F.octet_length(header) + 1, length))
    df = with_column_evaluated_once(
        df, "block", content.otherwise(F.raise_error("a WARC record is damaged"))
    )

    is_http = F.col("headers")["content-type"].ilike("application/http%")
    df = with_column_evaluated_once(
        df.drop("record", "header"), "header", F.when(is_http, _extract_header(block))
    )
    status = F.regexp_extract(header.cast("string"), r"\AHTTP/\S+ (\d{3})", 1).try_cast(
        "int"
    )
    payload = F.substring(
        block, F.zeroifnull(F.octet_length(header)) + 1, F.octet_length(block)
    )
    parsed_columns = {
        "http_status": status,
        "http_headers": _parse_header_fields(header),
        "payload": payload,
    }
    return df.withColumns(parsed_columns).drop("header", "block")


def _extract_header(message: Column) -> Column:
    header_text = F.substring_index(message.cast("string"), _BLANK_LINE.decode(), 1)
    return F.substring(message, 1, F.octet_length(header_text) + len(_BLANK_LINE))


def _parse_header_fields(header: Column) -> Column:
    def add_field(fields: Column, line: Column) -> Column:
        name = F.lower(F.substring_index(line, ":", 1))
        value = F.btrim(F.substr(line, F.length(name) + 2), F.lit(" \t"))
        return F.when(
            fields[name].isNull(), F.map_concat(fields, F.create_map(name, value))
        ).otherwise(fields)

    unfolded = F.regexp_replace(
        F.make_valid_utf8(header.cast("string")), r"\r\n[ \t]+", " "
    )
    lines = F.regexp_extract_all(unfolded, F.lit(r"\n([!-9;-~]+:[^\r]*)"), 1)
    return F.aggregate(lines, F.create_map().cast("map<string, string>"), add_field)
