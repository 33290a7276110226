"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` contains the `labels` and `benchmark` tables.
It receives the full output of the previous stage, and all but the last preserve the columns of `docs`, including
any extra ones. Null and empty texts, null and duplicate ids, and empty tables are handled as each operator documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.llm.decontamination import drop_leaks
from lanewatch.llm.jaccard_join import drop_near_duplicates
from lanewatch.llm.packing import pack_pieces
from lanewatch.llm.quality_classifier import (
    MIN_GOOD_SCORE,
    is_held_out,
    train_quality_model,
)
from lanewatch.llm.queries import read_corpus_table
from lanewatch.llm.secret_scan import redact_secrets
from lanewatch.llm.steps import low_disk_usage
from lanewatch.llm.tokens import tokenize_into_pieces
from lanewatch.plans.scratch import IterationCheckpointer


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as empty text."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return docs.filter(train_quality_model(docs, labels).score() >= MIN_GOOD_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id per group. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker and recompute `n_chars`. No documents are dropped."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids`, their checksum and its position in a sequence."""
    return pack_pieces(
        tokenize_into_pieces(docs).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table, checkpointing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    checkpointer = IterationCheckpointer()
    with low_disk_usage(spark):
        for _, stage in STAGES:
            docs, _ = checkpointer.write(stage(spark, docs, sf_dir))
    return docs
