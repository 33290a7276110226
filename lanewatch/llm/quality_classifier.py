"""Score document quality with a model trained on a small labelled set.

Word vectors are learned from both labelled and unlabelled texts. The classifier on top of them is trained on a
bounded sample of the labelled texts. Both have a fixed size, so scoring takes a single pass with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.network import Network, fit_network
from lanewatch.llm.texts import map_texts
from lanewatch.llm.word_vectors import (
    POOLED_SIZE,
    POOLED_WEIGHTS,
    learn_word_vectors,
    pool_word_vectors,
)

# The threshold is below 0.5 because dropping a good document costs more than keeping a borderline one.
MIN_GOOD_SCORE = 0.3
_FOLDS = 5


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a document is in the 20% evaluation holdout. Documents with a null id are never held out."""
    return F.coalesce(
        F.crc32(F.col(id_column).cast("string")) % _FOLDS == 0, F.lit(False)
    )


@dataclass(frozen=True)
class QualityModel:
    word_vectors: Broadcast
    network: Network

    def score(self, column: str | Column = "text") -> Column:
        """Return the probability that a text is good, based only on its full content. Null is treated as empty."""
        vectors, network = self.word_vectors, self.network
        return map_texts(
            lambda texts: pa.array(
                network.probabilities(pool_word_vectors(texts, vectors.value))
            ),
            "double",
            column,
        )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000
) -> QualityModel:
    """Train a quality model on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `quality` of 0 or 1).

    The network is trained on at most `max_training_rows` labelled rows, sampled by id hash. Labels with nulls or no
    matching document are ignored, and multiple labels for a document are averaged. Unless both classes are present,
    all texts get the same score (0.5 if there are no labels). Other columns are ignored.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(learn_word_vectors(docs))

    def embed_texts(texts: pa.Array) -> pa.Array:
        flat_values = pa.array(pool_word_vectors(texts, vectors.value).ravel())
        return pa.FixedSizeListArray.from_arrays(flat_values, POOLED_SIZE).cast(
            pa.list_(pa.float32())
        )

    mean_labels = labels.groupBy("doc_id").agg(F.avg("quality").alias("label")).dropna()
    sampled_labels = (
        mean_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_training_rows)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    sort_key = F.xxhash64("doc_id", "text")
    features = map_texts(embed_texts, "array<float>")
    training_rows = examples.select(
        sort_key.alias("order"), "label", F.explode(F.array(features)).alias("features")
    )
    # Apply the limit again after the join, since `doc_id` may not be unique.
    table = training_rows.orderBy("order").limit(max_training_rows).toArrow()
    feature_matrix = np.asarray(table["features"].combine_chunks().flatten()).reshape(
        -1, POOLED_SIZE
    )
    return QualityModel(
        vectors, fit_network(feature_matrix, np.asarray(table["label"]), POOLED_WEIGHTS)
    )


def score_quality(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000
) -> DataFrame:
    """Train on the labels outside the holdout set (`is_held_out`) and add a `score` in [0, 1] to every row.

    All rows are preserved regardless of id, and identical texts get identical scores. Null text is treated as
    empty. An existing `score` column is overwritten. Empty input returns no rows.
    """
    model = train_quality_model(docs, labels.filter(~is_held_out()), max_training_rows)
    return docs.withColumn("score", model.score())
