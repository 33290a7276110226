"""Group near-duplicate documents using an exact Jaccard similarity self-join on word shingles.

Each step reduces the problem size without losing any link (a pair that meets the similarity threshold):

1. Deduplicate identical texts into one shingle set, weighted by the number of copies.
2. Prune sets that have too many unshared shingles to meet the threshold. Counting shingles in a fixed fraction of
   the hash space across the corpus is enough to rule out most sets.
3. Reduce the remaining sets to their shared shingles, sorted by ascending frequency. Sets that become identical,
   such as instances of one template, share a `twin_key` and have the same matches, so only one is joined.
4. Apply prefix filtering: two linked sets must share a shingle in their prefixes. Each such shingle maps to a bucket
   (`home`), keyed by the smallest id of any set containing it, and a set is replicated once to each of its buckets.
   Near-duplicates map to mostly the same buckets, which keeps replication low.
5. Join the sets in each bucket in a single task with `set_skipping`, splitting large buckets into tiles. Tasks return
   only counts and a spanning forest, never the pairs, and the forests are merged into connected components.
"""

from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.components import connected_components
from lanewatch.llm.set_skipping import join_tile
from lanewatch.llm.shingles import shingle_set
from lanewatch.llm.steps import in_few_files, low_disk_usage
from lanewatch.llm.texts import sanitize_text
from lanewatch.plans.fanout import cached
from lanewatch.plans.joins import null_safe_join, broadcast_if_small
from lanewatch.plans.scratch import IterationCheckpointer, materialize

# Fraction of the hash space sampled in step 2, as a multiple of the allowed unshared fraction (1 - threshold).
_PRUNING_MARGIN = 1.5
# Fixed overhead per set in a tile, in tokens. Limits the number of sets, and therefore pairs, per tile.
_MEMBER_COST = 2000


def link_documents(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_tokens: int = 1_000_000,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row of `docs`.

    Two rows are linked if the `shingle_set`s of their full `text` have a Jaccard similarity of at least `threshold`.
    `n_links` is the number of other rows linked to a row, and `component_id` is the smallest `doc_id` in its connected
    component, including its own. `tile_tokens` is the approximate token limit per join side in a task and does not
    affect the result.

    Null texts and texts with no words have no shingles or links. Duplicate rows are linked like any other copies.
    Null ids are ignored when choosing `component_id`, which is null only if all ids in the component are null.
    Other columns are ignored. Empty input returns no rows.
    """
    doc_digests = docs.select("doc_id", _text_digest(F.col("text")).alias("digest"))
    component_id = F.when(F.col("n_links") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    return doc_digests.join(
        _link_texts(docs, width, threshold, tile_tokens), "digest"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_tokens: int = 1_000_000,
) -> DataFrame:
    """Keep exactly one row per `link_documents` component, choosing the smallest id and preserving all columns."""
    texts = _link_texts(docs, width, threshold, tile_tokens)
    linked_texts = broadcast_if_small(
        texts.filter("n_links > 0").select("digest", "component_id", "is_first")
    )
    hashed_docs = docs.select(
        F.struct("*").alias("row"), _text_digest(F.col("text")).alias("digest")
    )
    representatives = hashed_docs.join(linked_texts, "digest").filter(
        F.col("is_first") & F.col("row.doc_id").eqNullSafe(F.col("component_id"))
    )
    unlinked_docs = hashed_docs.join(linked_texts, "digest", "anti")
    return (
        unlinked_docs.select("row")
        .union(representatives.dropDuplicates(["digest"]).select("row"))
        .select("row.*")
    )


def _text_digest(text: Column) -> Column:
    return F.unhex(F.left(F.sha2(sanitize_text(text), 256), F.lit(32)))


def _meets_threshold(overlap: Column, total: Column, threshold: Fraction) -> Column:
    return overlap.cast("long") * threshold.denominator >= total * threshold.numerator


def _link_texts(
    docs: DataFrame, width: int, threshold: float, tile_tokens: int
) -> DataFrame:
    """Return `digest`, `size`, `n_links`, `component_id` and `is_first` for each distinct text.

    `is_first` marks the representative text of each component.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the width at least 1"
        )
    ratio = Fraction(threshold).limit_denominator(10_000)
    text_checkpointer = IterationCheckpointer()
    set_checkpointer = IterationCheckpointer()
    with low_disk_usage(docs.sparkSession):
        texts, counts = text_checkpointer.write(
            _deduplicate_texts(docs, width, ratio), texts=F.count("*")
        )
        compact = partial(in_few_files, about=counts["texts"])
        full_sets, _ = set_checkpointer.write(
            _build_full_shingle_sets(
                docs,
                broadcast_if_small(compact(_filter_candidate_texts(texts, ratio))),
                width,
            )
        )
        postings = full_sets.select("id", F.explode("tokens").alias("token"))
        token_checkpointer = IterationCheckpointer()
        shared_tokens, _ = token_checkpointer.write(_find_shared_tokens(postings))
        with cached(
            _build_reduced_sets(texts, postings.join(shared_tokens, "token"), ratio)
        ) as reduced_sets:
            set_keys = materialize(compact(reduced_sets.select("id", "twin_key")))
            distinct_sets, _ = set_checkpointer.write(_deduplicate_sets(reduced_sets))
        token_checkpointer.discard()

        tile_results = materialize(
            compact(_join_tiles(distinct_sets, ratio, tile_tokens))
        )
        components = connected_components(
            tile_results.select("id", "root"), counts["texts"]
        )
        set_links, _ = set_checkpointer.write(
            compact(
                _summarize_set_links(distinct_sets, tile_results, components, ratio)
            )
        )
        representatives = broadcast_if_small(
            compact(_select_group_representatives(set_links))
        )
        near_duplicates = set_keys.join(
            set_links.drop("first").join(representatives, "group"), "twin_key"
        )
        text_links, _ = text_checkpointer.write(
            compact(_summarize_text_links(texts, near_duplicates))
        )
    return text_links


def _deduplicate_texts(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return one row per distinct text, with a new `id`, its `first` document and the `tokens` sampled for step 2."""
    shingles = shingle_set(
        width, min(max(_PRUNING_MARGIN * float(1 - threshold), 0.1), 1.0)
    )
    shingled_docs = docs.select(
        "doc_id", _text_digest(F.col("text")).alias("digest"), shingles.alias("set")
    )
    texts = shingled_docs.groupBy("digest").agg(
        F.count("*").alias("copies"),
        F.min("doc_id").alias("doc_id"),
        F.any_value("set").alias("set"),
    )
    first_doc = F.struct(
        F.isnull("doc_id").alias("lacks_id"), "doc_id", "digest"
    ).alias("first")
    return texts.select(
        F.monotonically_increasing_id().alias("id"), first_doc, "copies", "set.*"
    )


def _filter_candidate_texts(texts: DataFrame, threshold: Fraction) -> DataFrame:
    postings_by_token = texts.select("id", F.explode("tokens").alias("token")).groupBy(
        "token"
    )
    unshared_tokens = postings_by_token.agg(
        F.count("*").alias("sets"), F.min("id").alias("id")
    ).filter("sets = 1")
    unshared_counts = unshared_tokens.groupBy("id").agg(F.count("*").alias("unshared"))
    size = F.col("size")
    is_candidate = (size > 0) & _meets_threshold(
        size - F.zeroifnull("unshared"), size, threshold
    )
    return (
        texts.join(unshared_counts, "id", "left")
        .filter(is_candidate)
        .select("id", "first.doc_id", "first.digest")
    )


def _build_full_shingle_sets(
    docs: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Compute all `tokens` of each candidate text from its first document. Duplicate rows produce duplicate sets."""
    hashed_docs = docs.select(
        "doc_id", _text_digest(F.col("text")).alias("digest"), "text"
    )
    candidate_docs = null_safe_join(
        hashed_docs, candidates, ["doc_id", "digest"], "inner"
    )
    return candidate_docs.select("id", shingle_set(width)["tokens"].alias("tokens"))


def _find_shared_tokens(postings: DataFrame) -> DataFrame:
    """Return tokens that occur in more than one set, with their `frequency` and bucket key (`home`)."""
    aggregates = (
        F.count("*").alias("frequency"),
        F.min("id").alias("home"),
        F.max("id").alias("last"),
    )
    return postings.groupBy("token").agg(*aggregates).filter("home < last").drop("last")


def _build_reduced_sets(
    texts: DataFrame, shared_postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return texts with enough shared `tokens` (sorted rarest first) and their prefix bucket keys (`homes`)."""
    rarest_first = F.sort_array(
        F.collect_set(F.struct("frequency", "token", "home"))
    ).alias("shared")
    sorted_sets = texts.drop("tokens").join(
        shared_postings.groupBy("id").agg(rarest_first), "id"
    )
    suffix_length = F.call_function(
        "div", F.col("size") * threshold.numerator - 1, F.lit(threshold.denominator)
    )
    prefix_length = (F.size("shared") - suffix_length).cast("int")
    tokens = F.col("shared.token")
    dedup_key = F.concat_ws(" ", F.xxhash64("size", tokens), F.xxhash64(tokens, "size"))
    columns = {
        "tokens": tokens,
        "homes": F.slice("shared.home", 1, prefix_length),
        "twin_key": dedup_key,
    }
    return sorted_sets.filter(prefix_length > 0).withColumns(columns).drop("shared")


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    aggregates = (
        F.min("id").alias("id"),
        F.min("first").alias("first"),
        F.sum("copies").alias("weight"),
    )
    common_columns = (
        F.any_value(name).alias(name) for name in ("size", "tokens", "homes")
    )
    return sets.groupBy("twin_key").agg(*aggregates, *common_columns)


def _join_tiles(sets: DataFrame, threshold: Fraction, tile_tokens: int) -> DataFrame:
    """Self-join each bucket, hash-partitioning skewed buckets into one tile per partition and per partition pair."""
    bucketed_sets = sets.drop("twin_key", "first").withColumn(
        "home", F.explode(F.array_distinct("homes"))
    )
    required_parts = F.ceil(F.sum(F.col("size") + _MEMBER_COST) / tile_tokens).alias(
        "parts"
    )
    skewed_buckets = broadcast_if_small(
        bucketed_sets.groupBy("home").agg(required_parts).filter("parts > 1")
    )
    n_parts = F.coalesce("parts", F.lit(1))
    other_part = F.col("other")
    part = F.pmod(F.xxhash64("id"), n_parts)
    members = bucketed_sets.join(skewed_buckets, "home", "left").withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_parts - 1))
    )
    tile_columns = {
        "tile": F.least(part, other_part) * n_parts + F.greatest(part, other_part),
        "side": F.signum(part - other_part).cast("int"),
    }

    def process_tile(tile: pa.Table) -> pa.Table:
        return join_tile(tile, threshold)

    return (
        members.withColumns(tile_columns)
        .groupBy("home", "tile")
        .applyInArrow(process_tile, "id long, root long, links long")
    )


def _summarize_set_links(
    sets: DataFrame, tile_results: DataFrame, components: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the component (`group`) and external link count (`links`) for each `twin_key` with at least one link.

    `weight` is set only if the sets sharing that key also link to each other.
    """
    has_internal_links = _meets_threshold(
        F.size("tokens"), 2 * F.col("size") - F.size("tokens"), threshold
    )
    combined = sets.select(
        "id",
        "twin_key",
        "first",
        F.when(has_internal_links, F.col("weight")).alias("weight"),
    )
    for df in (tile_results.drop("root"), components.toDF("id", "group")):
        combined = combined.unionByName(df, allowMissingColumns=True)
    set_columns = (F.max(name).alias(name) for name in ("twin_key", "first", "weight"))
    set_links = combined.groupBy("id").agg(
        *set_columns,
        F.sum("links").alias("links"),
        F.coalesce(F.max("group"), "id").alias("group"),
    )
    return set_links.dropna("all", subset=["weight", "links"]).drop("id")


def _select_group_representatives(set_links: DataFrame) -> DataFrame:
    representatives = set_links.groupBy("group").agg(F.min("first").alias("first"))
    return representatives.select("group", "first.doc_id", "first.digest").toDF(
        "group", "lead_id", "lead_digest"
    )


def _summarize_text_links(texts: DataFrame, near_duplicates: DataFrame) -> DataFrame:
    """Compute the link count and component of each distinct text.

    The count includes exact duplicates, other documents with the same `twin_key` if they meet the threshold, and
    that key's external links.
    """
    copies = F.col("copies")
    digest = F.col("first.digest")
    n_links = (
        copies - 1 + F.zeroifnull(F.col("weight") - copies) + F.zeroifnull("links")
    )
    return texts.join(near_duplicates, "id", "left").select(
        digest,
        "size",
        F.when(F.col("size") > 0, n_links).otherwise(0).alias("n_links"),
        F.coalesce("lead_id", "first.doc_id").alias("component_id"),
        (F.coalesce("lead_digest", digest) == digest).alias("is_first"),
    )
