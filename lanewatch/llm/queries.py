"""Queries that apply each corpus operator to a full table, as functions of `(spark, data_dir)`.

`data_dir` holds each table as `NAME.parquet`: `documents` (`doc_id`, `text`, `lang`, `source`, `n_chars`), `labels`
(`doc_id`, `quality`), `benchmark` (`item_id`, `text`) and `pages` (`page_id`, `url`, `html`). Where an operator
produces texts, spans or files, its query reports their sizes and digests, so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.llm.decontamination import find_leaks
from lanewatch.llm.html_extraction import extract_text
from lanewatch.llm.jaccard_join import link_documents
from lanewatch.llm.packing import pack_pieces
from lanewatch.llm.quality_classifier import MIN_GOOD_SCORE, is_held_out, score_quality
from lanewatch.llm.quality_rules import apply_quality_rules
from lanewatch.llm.secret_scan import KNOWN_PATTERNS, scan_secrets
from lanewatch.llm.sharding import assign_shards, record_size
from lanewatch.llm.spans import total_span_length
from lanewatch.llm.suffix_dedup import remove_repeats
from lanewatch.llm.tokens import tokenize_into_pieces
from lanewatch.llm.warc import PAGE_ID, build_page_records
from lanewatch.llm.web_archives import read_index, read_records, write_archives
from lanewatch.plans.joins import broadcast_if_small
from lanewatch.plans.scratch import materialize, create_scratch_folder


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the weighted vote of the quality rules."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return apply_quality_rules(read_corpus_table(spark, data_dir)).select(
        "doc_id", *count_columns, "base_failed", "kept", "probability"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per known pattern, a digest of those matches, and all secret spans.

    Spans are formatted as `kind:start:end` and cover the whole match, so an assignment's span includes its keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(read_corpus_table(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in KNOWN_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*KNOWN_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 24
) -> DataFrame:
    """Return each document's shard and slot. Balancing by `bytes` cannot guarantee a `grown_shard`, so it is null."""
    sizes_df = read_corpus_table(spark, data_dir).select(
        "doc_id",
        record_size().alias("size"),
        F.zeroifnull(F.crc32("text")).alias("text_crc32"),
    )
    return assign_shards(sizes_df, F.col("size"), num_shards).select(
        *sizes_df.columns,
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


BALANCED_SHARDS_SQL = """
WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 8 AS size FROM documents),
cut AS (
    SELECT doc_id, size,
           (2 * sum(size) OVER (ORDER BY doc_id NULLS FIRST ROWS UNBOUNDED PRECEDING) - size) * 24
               // (2 * sum(size) OVER ()) AS shard
    FROM sized
)
SELECT doc_id, size, shard::INT AS shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id NULLS FIRST) - 1 AS slot
FROM cut
"""


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte windows and return how much of each document was removed, with a digest of the rest."""
    return remove_repeats(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        total_span_length(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality score and class, and whether its label was held out of training."""
    scored_df = score_quality(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    predicted = (F.col("score") >= MIN_GOOD_SCORE).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = extract_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to packaged web archives, read them back, and summarize each page's record.

    A revisit record has no payload, so its size and digest come from the response it refers to.
    """
    scratch_dir = create_scratch_folder(spark, "archives")
    path = (scratch_dir / "pages").path
    headers = F.col("headers")
    write_archives(
        build_page_records(read_corpus_table(spark, data_dir, "pages")), path
    )
    summary_df = read_records(read_index(spark, path)).select(
        headers[PAGE_ID.lower()].cast("long").alias("page_id"),
        headers["warc-type"].alias("record_type"),
        F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "response"
        ),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    records_df = materialize(summary_df)
    scratch_dir.remove()

    responses_df = records_df.filter("record_type = 'response'")
    revisits_df = records_df.filter("record_type = 'revisit'")
    originals_df = responses_df.join(
        revisits_df.select("response").distinct(), "response", "semi"
    ).drop("record_type")
    originals_df = broadcast_if_small(
        originals_df.withColumnRenamed("page_id", "refers_to").distinct()
    )
    resolved_df = revisits_df.drop("payload_bytes", "payload_digest").join(
        originals_df, "response", "left"
    )
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).select(
        *columns
    )


WEB_ARCHIVE_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
),
referring AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count, and closest item with its edit distance."""
    leaks_df = find_leaks(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return leaks_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.get("leaks", 0)["item_id"].alias("item_id"),
        F.get("leaks", 0)["edits"].alias("edits"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with a checksum of its token ids and its position in a 4096-token sequence."""
    pieces_df = tokenize_into_pieces(read_corpus_table(spark, data_dir))
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return link_documents(read_corpus_table(spark, data_dir))


JACCARD_JOIN_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
numbered AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
shingles AS (
    SELECT DISTINCT doc_id,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
               AS shingle
    FROM numbered QUALIFY place <= greatest(n - 4, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
),
links AS (
    SELECT common.doc_id, other
    FROM common JOIN sizes a ON a.doc_id = common.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)
),
reached(doc_id, node) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT reached.doc_id, other FROM reached JOIN links ON links.doc_id = node
)
SELECT doc_id, size AS n_shingles, (SELECT min(node) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""
