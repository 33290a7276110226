"""A battery of randomness tests for short strings, as column expressions.

A generated key draws its symbols uniformly and independently from the alphabet of its encoding. Words, identifiers,
paths and counters do not, and three tests tell them apart: chi-squared for uniformity, and the runs test and
serial correlation for independence (Knuth, The Art of Computer Programming, volume 2, section 3.3).
"""

import math
import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewatch.llm.spans import let

# Ordered by alphabet size. A string is assigned the first encoding that contains all of its symbols.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
    "mixed": "+/-_" + digits + ascii_uppercase + ascii_lowercase,
}
# Letters in descending order of frequency in English.
_LETTERS = "etaoinsrhldcumfpgwybvkxjqz"
_SYMBOLS_BY_FREQUENCY = "_-/" + _LETTERS + _LETTERS.upper() + digits + "+"

# The usual condition for a chi-squared test: an expected count of five symbols per cell.
_SYMBOLS_PER_CELL, _MAX_CELLS = 5, 8
# Correlation between the runs and serial statistics of a uniform random sequence.
_RUNS_SERIAL_CORRELATION = 0.75


def normal_tail(z: Column) -> Column:
    """Approximate P(Z > z) to within 0.3% for all z >= 0 (Börjesson and Sundberg, 1979)."""
    return (
        F.exp(-z * z / 2)
        / math.sqrt(2 * math.pi)
        / (0.661 * z + 0.339 * F.sqrt(z * z + 5.51))
    )


def chi_squared_z(
    statistic: Column, dof: Column, noncentrality: Column | float = 0.0
) -> Column:
    """Approximate the z-score of a possibly noncentral chi-squared statistic (Patnaik; Wilson and Hilferty)."""
    mean = dof + noncentrality
    variance = 2 * (dof + 2 * noncentrality) / (9 * mean * mean)
    return (F.cbrt(statistic / mean) - 1 + variance) / F.sqrt(variance)


def run_battery(token: Column) -> Column:
    """Run the randomness tests on a string of at least ten symbols from the largest alphabet in `ENCODINGS`.

    Returns a struct of its `encoding` and `length`; `uniformity`, `runs` and `serial`, each roughly standard normal
    for a random string; and the three `combined` into one chi-squared statistic with `freedom` degrees of freedom.
    """
    length = F.length(token)
    num_cells = F.least(F.floor(length / _SYMBOLS_PER_CELL), F.lit(_MAX_CELLS)).cast(
        "int"
    )

    def compute_statistics(encoding: Column) -> Column:
        return let(
            _standardize_symbols(token, encoding["alphabet"]),
            lambda values: F.struct(
                encoding["name"].alias("encoding"),
                _chi_squared(token, encoding["by_frequency"], num_cells).alias(
                    "chi_squared"
                ),
                _serial_correlation_z(
                    F.transform(values, lambda value: F.signum(value))
                ).alias("runs"),
                _serial_correlation_z(values).alias("serial"),
            ),
        )

    def summarize(stats: Column) -> Column:
        serial_residual = stats["serial"] - _RUNS_SERIAL_CORRELATION * stats["runs"]
        combined = (
            stats["chi_squared"]
            + stats["runs"] ** 2
            + serial_residual**2 / (1 - _RUNS_SERIAL_CORRELATION**2)
        )
        return F.struct(
            stats["encoding"].alias("encoding"),
            length.alias("length"),
            chi_squared_z(stats["chi_squared"], num_cells - 1).alias("uniformity"),
            stats["runs"].alias("runs"),
            stats["serial"].alias("serial"),
            combined.alias("combined"),
            (num_cells + 1).alias("freedom"),
        )

    return let(let(_infer_encoding(token), compute_statistics), summarize)


def _infer_encoding(token: Column) -> Column:
    def match_encoding(name: str, alphabet: str) -> Column:
        by_frequency = "".join(sorted(alphabet, key=_SYMBOLS_BY_FREQUENCY.index))
        fields = (
            F.lit(name).alias("name"),
            F.lit(alphabet).alias("alphabet"),
            F.lit(by_frequency).alias("by_frequency"),
        )
        return F.when(~token.rlike(f"[^{re.escape(alphabet)}]"), F.struct(*fields))

    return F.coalesce(
        *(match_encoding(name, alphabet) for name, alphabet in ENCODINGS.items())
    )


def _standardize_symbols(token: Column, alphabet: Column) -> Column:
    """Return each symbol's index in the alphabet, scaled to mean 0 and variance 1."""
    alphabet_size = F.length(alphabet)
    mean = (alphabet_size + 1) / 2
    stddev = F.sqrt((alphabet_size * alphabet_size - 1) / 12)
    return F.transform(
        F.split(token, ""), lambda symbol: (F.instr(alphabet, symbol) - mean) / stddev
    )


def _serial_correlation_z(values: Column) -> Column:
    """Return the z-score of the lag-1 serial correlation. For an array of signs, a high score means few runs."""

    def compute_z_score(series: Column) -> Column:
        num_pairs = F.size(series) - 1
        products = F.zip_with(
            F.slice(series, 1, num_pairs),
            F.slice(series, 2, num_pairs),
            lambda x, y: x * y,
        )
        return F.aggregate(
            products, F.lit(0.0), lambda acc, product: acc + product
        ) / F.sqrt(num_pairs)

    return let(values, compute_z_score)


def _chi_squared(token: Column, by_frequency: Column, num_cells: Column) -> Column:
    """Compute the chi-squared statistic for uniformity of the token's symbols.

    A key is too short for per-symbol counts, so symbols with similar frequencies in prose are binned into one cell.
    """
    size = F.length(by_frequency)
    symbol_cells = F.transform(
        F.split(token, ""),
        lambda symbol: F.floor((F.instr(by_frequency, symbol) - 1) * num_cells / size),
    )

    def compute_term(cell_ids: Column, cell: Column) -> Column:
        expected = (
            F.size(cell_ids)
            * (F.ceil((cell + 1) * size / num_cells) - F.ceil(cell * size / num_cells))
            / size
        )
        return (
            F.size(F.filter(cell_ids, lambda cell_id: cell_id == cell)) - expected
        ) ** 2 / expected

    def sum_terms(cell_ids: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), num_cells - 1),
            F.lit(0.0),
            lambda acc, i: acc + compute_term(cell_ids, i),
        )

    return let(symbol_cells, sum_terms)
