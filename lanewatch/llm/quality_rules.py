"""Quality filtering by weak supervision.

Each rule uses a few text statistics to vote good, vote bad or abstain. No labels are needed: rule accuracies are
estimated by expectation-maximisation from how the rules agree across the corpus (Dawid and Skene, 1979). Texts are
then filtered on their probability of being good, so a single unreliable rule cannot reject a text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.arrays import (
    lengths_to_offsets,
    get_binary_buffers,
    run_start_mask,
    distinct,
    mix_hash64,
)
from lanewatch.llm.texts import Words, map_texts, window_hashes
from lanewatch.plans.scratch import materialize

SIGNALS = (
    "n_words",  # runs of characters other than ASCII whitespace
    "word_chars",  # code points in words
    "n_symbols",  # characters in SYMBOLS
    "n_dup_lines",  # non-blank lines that duplicate an earlier line
    "n_repeat_words",  # words in n-grams of length REPEAT_WINDOW that occur more than once in the text
    "n_lines",  # non-blank lines
    "n_distinct_words",
    "n_stutters",  # words identical to the previous word
    "n_upper_words",  # uppercase words
    "n_plain_words",  # alphabetic words, ignoring leading and trailing punctuation
    "n_stop_words",
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
# Punctuation that commonly precedes or follows a word in prose.
_PUNCTUATION = ".,;:?¿¡()\"'«»„“”‘’"
# The most common function words in English, German, French and Spanish.
_STOP_WORDS = (
    "the of and to a in is that for with it as was "
    "der die und den von zu das mit ist ein "
    "le la les de des et un une du est "
    "el que y en los del se las por"
).split()

GOOD, ABSTAIN, BAD = 1, 0, -1
# Fitting collects one count per vote pattern to the driver, and there are at most 3 ** MAX_RULES patterns.
MAX_RULES = 12


def text_signals(column: str | Column = "text") -> Column:
    """Return a struct of the `SIGNALS` counts for the full text. All counts are 0 for null or empty text."""
    return map_texts(
        _count_signals, ", ".join(f"{name} long" for name in SIGNALS), column
    )


def _count_signals(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    trimmed_vocab = pc.utf8_trim(words.vocabulary, _PUNCTUATION)
    vocab_bytes, offsets = get_binary_buffers(words.vocabulary)
    vocab_signals = {
        "word_chars": pc.utf8_length(words.vocabulary),
        "n_symbols": np.diff(
            lengths_to_offsets(np.isin(vocab_bytes, list(SYMBOLS)))[offsets]
        ),
        "n_upper_words": pc.utf8_is_upper(words.vocabulary),
        "n_plain_words": pc.utf8_is_alpha(trimmed_vocab),
        "n_stop_words": pc.is_in(pc.ascii_lower(trimmed_vocab), pa.array(_STOP_WORDS)),
    }
    counts = {
        name: words.totals(np.asarray(values)[words.codes])
        for name, values in vocab_signals.items()
    }
    text_word_keys = words.owners << 32 | words.codes
    counts["n_words"] = words.counts
    counts["n_distinct_words"] = np.bincount(
        distinct(text_word_keys) >> 32, minlength=len(texts)
    )
    counts["n_stutters"] = words.totals(~run_start_mask(text_word_keys))
    counts["n_repeat_words"] = words.totals(
        _in_repeated_window(text_word_keys, words.window_starts(REPEAT_WINDOW))
    )
    counts["n_lines"], counts["n_dup_lines"] = _count_total_and_duplicate_lines(texts)
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in SIGNALS], SIGNALS
    )


def _in_repeated_window(
    text_word_keys: np.ndarray, window_starts: np.ndarray
) -> np.ndarray:
    hashes = window_hashes(mix_hash64(text_word_keys), REPEAT_WINDOW)[window_starts]
    order = np.argsort(hashes)
    is_run_start = run_start_mask(hashes[order])
    repeated_starts = window_starts[order[~(is_run_start & np.roll(is_run_start, -1))]]
    repeated_mask = np.zeros(len(text_word_keys), bool)
    for offset in range(REPEAT_WINDOW):
        repeated_mask[repeated_starts + offset] = True
    return repeated_mask


def _count_total_and_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = np.asarray(pc.binary_length(pc.ascii_ltrim_whitespace(lines.values))) > 0
    text_indices = np.asarray(pc.list_parent_indices(lines)).astype(np.int64)[has_word]
    codes = np.asarray(lines.values.dictionary_encode().indices)[has_word]
    line_counts = np.bincount(text_indices, minlength=len(texts))
    return line_counts, line_counts - np.bincount(
        distinct(text_indices << 32 | codes) >> 32, minlength=len(texts)
    )


def vote(is_good: Column, is_bad: Column) -> Column:
    """Return `BAD` if `is_bad` is true, otherwise `GOOD` if `is_good` is true, otherwise `ABSTAIN`."""
    return F.when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)


def default_rules() -> dict[str, Column]:
    """Return the default vote expressions over the `SIGNALS` columns, keyed by rule name."""

    def ratio(signal: str, denominator: str = "n_words") -> Column:
        return F.try_divide(signal, denominator)

    n_words = F.col("n_words")
    mean_word_length = ratio("word_chars")
    dup_line_ratio = ratio("n_dup_lines", "n_lines")
    # Vocabulary size grows roughly as a power of length (Heaps' law), so the exponent is comparable across lengths.
    lexical_diversity = F.try_divide(F.log("n_distinct_words"), F.log(n_words))
    return {
        "length": vote(n_words >= 50, n_words < 20),
        "word_length": vote(
            mean_word_length.between(3.5, 7), ~mean_word_length.between(3, 10)
        ),
        "symbols": vote(ratio("n_symbols") < 0.02, ratio("n_symbols") > 0.1),
        "plain_words": vote(
            ratio("n_plain_words") > 0.85, ratio("n_plain_words") < 0.7
        ),
        "stop_words": vote(
            ratio("n_stop_words") > 0.12,
            (ratio("n_stop_words") < 0.05) & (n_words >= 40),
        ),
        "capitals": vote(ratio("n_upper_words") < 0.1, ratio("n_upper_words") > 0.4),
        "repeated_lines": vote(
            (dup_line_ratio == 0) & (F.col("n_lines") > 2), dup_line_ratio > 0.3
        ),
        "repeated_phrases": vote(
            ratio("n_repeat_words") < 0.05, ratio("n_repeat_words") > 0.3
        ),
        "stutter": vote(ratio("n_stutters") < 0.05, ratio("n_stutters") > 0.2),
        "variety": vote(lexical_diversity > 0.85, lexical_diversity < 0.8),
    }


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text, and each rule's accuracy on good and bad texts, excluding abstentions."""

    good_share: float
    accuracies: Mapping[str, tuple[float, float]]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a text is good, given its `votes` struct."""
        log_odds = F.lit(float(np.log(self.good_share / (1 - self.good_share))))
        for name, (sensitivity, specificity) in self.accuracies.items():
            good_weight = float(np.log(sensitivity / (1 - specificity)))
            bad_weight = float(np.log((1 - sensitivity) / specificity))
            log_odds += (
                F.when(votes[name] == GOOD, good_weight)
                .when(votes[name] == BAD, bad_weight)
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(votes: DataFrame, max_iterations: int = 500) -> LabelModel:
    """Estimate rule accuracies from all rows of `votes`, which has one column per rule.

    Spark counts the rows for each vote pattern, and EM runs on those counts on the driver. Pseudo-counts keep the
    estimates for a small or uniform corpus close to the prior that rules are mostly correct.
    """
    if len(votes.columns) > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules can be weighed")
    signs = [
        F.coalesce(F.signum(name), F.lit(ABSTAIN)).cast("byte").alias(name)
        for name in votes.columns
    ]
    *columns, counts = map(
        np.asarray, votes.groupBy(*signs).agg(F.count("*")).toArrow().columns
    )
    order = np.lexsort(columns)
    patterns = np.column_stack(columns)[order]
    counts = counts[order]
    good_votes = (patterns == GOOD).astype(float)
    bad_votes = (patterns == BAD).astype(float)

    # Low-quality text usually fails in only one respect, so initialise from the BAD vote count, not a majority vote.
    posterior = 0.5 ** bad_votes.sum(axis=1)
    for _ in range(max_iterations):
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        prior = (good_counts.sum() + 8) / (counts.sum() + 10)
        sensitivity = (good_counts @ good_votes + 9.5) / (
            good_counts @ (good_votes + bad_votes) + 10
        )
        specificity = np.maximum(
            (bad_counts @ bad_votes + 1) / (bad_counts @ (good_votes + bad_votes) + 3),
            1 - sensitivity,
        )
        log_likelihood_ratio = good_votes @ np.log(
            sensitivity / (1 - specificity)
        ) + bad_votes @ np.log((1 - sensitivity) / specificity)
        previous_posterior = posterior
        posterior = prior / (prior + (1 - prior) * np.exp(-log_likelihood_ratio))
        if np.allclose(previous_posterior, posterior, rtol=0, atol=1e-9):
            break
    accuracies = zip(sensitivity.tolist(), specificity.tolist(), strict=True)
    return LabelModel(float(prior), dict(zip(votes.columns, accuracies, strict=True)))


def apply_quality_rules(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    min_probability: float = 0.5,
    passthrough_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return `passthrough_columns`, the `SIGNALS` for `text` and the filtering decision for each row of `docs`.

    `base_failed` flags texts rejected regardless of votes: fewer than 20 words, or over 30% of words in repeated
    windows. For other texts, `kept` is true if `probability`, given the `votes` struct, is at least `min_probability`.

    Null text has no words, so it is rejected. Ids may be null or duplicated; each duplicate row is evaluated and
    counted in the estimate separately. Other columns are ignored. Empty input returns no rows.
    """
    rules = default_rules() if rules is None else rules
    with_signals = docs.select(
        F.struct(*passthrough_columns).alias("carried"), text_signals().alias("signals")
    )
    with_votes = materialize(with_signals.select("carried.*", "signals.*")).withColumn(
        "votes", F.struct(*(rule.alias(name) for name, rule in rules.items()))
    )
    probability = fit_label_model(with_votes.select("votes.*")).probability(
        F.col("votes")
    )
    base_failed = (F.col("n_words") < 20) | (
        100 * F.col("n_repeat_words") > 30 * F.col("n_words")
    )
    passes_filter = ~base_failed & (probability >= min_probability)
    return with_votes.withColumns(
        {"base_failed": base_failed, "kept": passes_filter, "probability": probability}
    )
