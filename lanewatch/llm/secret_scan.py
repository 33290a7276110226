"""Find and redact credentials using only built-in Spark functions.

Known formats are matched by regex. In addition, every long run of key-like characters is a candidate, and is
reported if it passes each test of the randomness battery and is significantly more random than ordinary text
of its length. A corpus has so many candidates that some text would pass by chance, so significance is set by
Benjamini-Hochberg control of the false discovery rate, stratified by encoding and length bucket.

Texts are scanned twice, once to count the candidates and once to classify them, and are never shuffled.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.llm.randomness import chi_squared_z, normal_tail, run_battery
from lanewatch.llm.spans import complement_spans, let, prefix_scan, span
from lanewatch.llm.texts import sanitize_text


@dataclass(frozen=True)
class SecretPattern:
    """A regex matched left to right without overlaps. Capture `group` holds the secret and must end the match."""

    pattern: str
    min_length: int
    group: int = 0


KNOWN_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        group=2,
    ),
    "access": SecretPattern(r"AKIA[A-Z0-9]{16,}", 20),
    "hex": SecretPattern(r"[0-9a-f]{24,}", 24),
}
SECRET_KINDS = (*KNOWN_PATTERNS, "random")
_CANDIDATE_PATTERN = SecretPattern(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}", 20)

# In a given test, one random string in a thousand exceeds this critical value.
_CRITICAL_Z = 3.29
# Assumed minimum contribution of each symbol of ordinary text to the battery's combined statistic.
_TEXT_EFFECT_SIZE = 1.0
# Evidence is a z-score, quantized to integer steps and capped so that its histogram is bounded.
_STEPS_PER_SIGMA, _MAX_STEPS = 20, 200


def _find_matches(
    text: Column, rule: SecretPattern, whole_matches: bool = False
) -> Column:
    """Return an array of the `start`, `end` and `value` of each secret matching `rule`. Offsets are in code points."""

    def build_match(end: Column, value: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def locate_matches(raw_matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(raw_matches))
        offset_deltas = F.zip_with(
            gaps, raw_matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        values = (
            F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
            if rule.group
            else raw_matches
        )
        spans = F.zip_with(
            let(offset_deltas, lambda deltas: prefix_scan(deltas, add)),
            values,
            build_match,
        )
        if whole_matches and rule.group:
            spans = F.zip_with(
                spans,
                raw_matches,
                lambda s, match: s.withField("start", s["end"] - F.length(match)),
            )
        return F.when(F.size(raw_matches) > 0, spans).otherwise(F.array())

    matches = let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), locate_matches)
    return F.filter(matches, lambda match: F.length(match["value"]) >= rule.min_length)


def _stratum(stats: Column) -> Column:
    """Return a candidate's stratum key: its encoding and log-scale length bucket (two buckets per doubling)."""
    return F.concat_ws(
        ":",
        stats["encoding"],
        F.floor(2 * F.log2(stats["length"] / _CANDIDATE_PATTERN.min_length)),
    )


def _evidence_score(stats: Column) -> Column:
    """Score how far the combined statistic is below the minimum expected of ordinary text; 0 if any test fails."""
    max_z = F.greatest(
        stats["uniformity"], F.abs(stats["runs"]), F.abs(stats["serial"])
    )
    evidence_z = -chi_squared_z(
        stats["combined"], stats["freedom"], _TEXT_EFFECT_SIZE * stats["length"]
    )
    score = F.least(
        F.greatest(F.floor(evidence_z * _STEPS_PER_SIGMA), F.lit(0)), F.lit(_MAX_STEPS)
    )
    return F.when(max_z <= _CRITICAL_Z, score).otherwise(0)


def compute_evidence_thresholds(
    docs_df: DataFrame, false_discovery_rate: float = 0.05
) -> dict[str, int]:
    """Return the minimum significant evidence score for each stratum with discoveries, across all of `docs_df`."""
    tokens = F.regexp_extract_all(sanitize_text(), F.lit(_CANDIDATE_PATTERN.pattern), 0)
    stats_df = docs_df.select(
        F.explode_outer(F.transform(tokens, run_battery)).alias("tests")
    ).dropna()
    stats = F.col("tests")
    histogram_df = stats_df.groupBy(
        _stratum(stats).alias("stratum"), _evidence_score(stats).alias("evidence")
    ).count()
    window = Window.partitionBy("stratum")
    rank = F.sum("count").over(window.orderBy(F.desc("evidence")))
    num_candidates = F.sum("count").over(window)
    critical_values_df = histogram_df.withColumn(
        "allowed", false_discovery_rate * rank / num_candidates
    )
    significant_df = critical_values_df.filter(
        (F.col("evidence") > 0)
        & (normal_tail(F.col("evidence") / _STEPS_PER_SIGMA) <= F.col("allowed"))
    )
    return dict(significant_df.groupBy("stratum").agg(F.min("evidence")).collect())


def find_secret_spans(
    text: Column, thresholds: Mapping[str, int], whole_matches: bool = False
) -> Column:
    """Return an array of each secret's `kind`, `start` and `end`, sorted by start and then in `SECRET_KINDS` order."""
    min_scores = F.create_map(
        *(F.lit(x) for entry in thresholds.items() for x in entry)
    ).cast("map<string, long>")

    def is_significant(candidate: Column) -> Column:
        return let(
            run_battery(candidate["value"]),
            lambda s: _evidence_score(s) >= F.try_element_at(min_scores, _stratum(s)),
        )

    def add_kind_index(kind_index: int, matches: Column) -> Column:
        return F.transform(
            matches,
            lambda m: F.struct(
                m["start"].alias("start"),
                F.lit(kind_index).alias("kind"),
                m["end"].alias("end"),
            ),
        )

    def resolve_kind_name(secret: Column) -> Column:
        kind = F.get(F.lit(list(SECRET_KINDS)), secret["kind"])
        return F.struct(
            kind.alias("kind"),
            secret["start"].alias("start"),
            secret["end"].alias("end"),
        )

    def find_spans(content: Column) -> Column:
        known_matches = (
            _find_matches(content, rule, whole_matches)
            for rule in KNOWN_PATTERNS.values()
        )
        by_kind = enumerate(
            [
                *known_matches,
                F.filter(_find_matches(content, _CANDIDATE_PATTERN), is_significant),
            ]
        )
        return F.transform(
            F.sort_array(F.concat(*(add_kind_index(*entry) for entry in by_kind))),
            resolve_kind_name,
        )

    return let(text, find_spans)


def scan_secrets(
    docs_df: DataFrame, false_discovery_rate: float = 0.05, whole_matches: bool = False
) -> DataFrame:
    """Add a `secrets` column with the result of `find_secret_spans` on each row's full `text`.

    Offsets are in code points with exclusive ends, and spans of different kinds may overlap. An assignment's span
    covers its value, or starts at its keyword if `whole_matches` is set. Null or empty text has no spans.

    All rows are preserved regardless of id, and candidates in duplicate rows are counted each time. An existing
    `secrets` column is replaced. Empty input returns no rows.
    """
    thresholds = compute_evidence_thresholds(docs_df, false_discovery_rate)
    return docs_df.withColumn(
        "secrets", find_secret_spans(sanitize_text(), thresholds, whole_matches)
    )


def redact_secrets(
    docs_df: DataFrame, marker: str = "[REDACTED]", false_discovery_rate: float = 0.05
) -> DataFrame:
    """Replace the spans of `text` that `scan_secrets` finds with `marker`. Other content and nulls are unchanged."""
    text = sanitize_text()

    def redact(secrets: Column) -> Column:
        monotonic_spans = F.zip_with(
            secrets["start"], prefix_scan(secrets["end"], F.greatest), span
        )
        merged = complement_spans(
            complement_spans(monotonic_spans, F.length(text)), F.length(text)
        )
        return F.when(
            F.size(secrets) > 0,
            let(merged, lambda spans: _replace_spans(text, spans, marker)),
        ).otherwise(F.col("text"))

    return docs_df.withColumn(
        "text",
        let(
            find_secret_spans(
                text, compute_evidence_thresholds(docs_df, false_discovery_rate)
            ),
            redact,
        ),
    )


def _replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace each span of `text` with `marker`.

    Slicing UTF-8 requires a scan from the start, so slices are taken from UTF-32, with four bytes per code point.
    """
    next_starts = F.array_append(
        F.slice(spans["start"], 2, F.size(spans)), F.length(text)
    )

    def join_segments(utf32_bytes: Column) -> Column:
        def slice_with_marker(start: Column, end: Column) -> Column:
            segment = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(
                F.concat(F.lit(marker.encode("utf-32-be")), segment), "UTF-32"
            )

        return F.array_join(
            F.zip_with(spans["end"], next_starts, slice_with_marker), ""
        )

    return F.concat(
        F.substring(text, 1, spans[0]["start"]),
        let(F.encode(text, "UTF-32"), join_segments),
    )
