"""Statistical randomness tests for short tokens, implemented with built-in Spark functions.

Each token is matched to the narrowest encoding that covers its characters, then tested for
uniformity over that alphabet, runs and serial correlation (Knuth, "The Art of Computer
Programming", volume 2, section 3.3.2). For a random token of any length, the combined chi-squared
statistic is close to its degrees of freedom. For words, names and paths it grows with length, so
the longer the token, the stronger the evidence from a small statistic that it is not ordinary text.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from latebird.llm.arrays import let, total

# Character classes whose frequencies differ between ordinary text and encoded data.
_CHARACTER_CLASSES = (
    string.digits,
    "AEIOUaeiou",
    "BCDFGHJKLMNPQRSTVWXYZ",
    "bcdfghjklmnpqrstvwxyz",
    "+/",
)


@dataclass(frozen=True)
class Encoding:
    """An encoding's alphabet and the regex that matches its tokens.

    ``excess_per_character`` is a conservative estimate of what ordinary text adds to the statistic.
    """

    name: str
    alphabet: str
    pattern: str
    excess_per_character: float


# Ordered from narrowest to widest. The URL-safe characters - and _ are mapped to + and /.
ENCODINGS = (
    Encoding("hex", string.digits + "abcdef", "^[0-9a-f]+$", 0.5),
    Encoding("hex", string.digits + "ABCDEF", "^[0-9A-F]+$", 0.5),
    Encoding(
        "base32", string.ascii_uppercase + "234567", "^[A-Z]*+[2-7][A-Z2-7]*+$", 0.5
    ),
    Encoding("base36", string.digits + string.ascii_lowercase, "^[0-9a-z]+$", 0.5),
    Encoding("base36", string.digits + string.ascii_uppercase, "^[0-9A-Z]+$", 0.5),
    Encoding("base62", string.digits + string.ascii_letters, "^[0-9A-Za-z]+$", 0.8),
    Encoding("base64", string.digits + string.ascii_letters + "+/", "", 0.8),
)


def run_randomness_tests(token: Column) -> Column:
    """Run the randomness tests on a token of at least two base64 characters.

    Returns a struct with the ``encoding``; the chi-squared statistics ``symbols``, ``classes``,
    ``runs`` and ``serial``; and ``p_text``, the probability that ordinary text of the same length
    looks at least as random.
    """

    def run_tests(normalized: Column) -> Column:
        return let(
            _infer_encoding(normalized),
            lambda encoding: _compute_test_statistics(normalized, encoding),
        )

    return let(F.translate(token, "-_", "+/"), run_tests)


def weighted_benjamini_hochberg(test_results: Column, fdr: float) -> Column:
    """Return the test results that are significant at false discovery rate ``fdr``.

    Each element must have ``p_text`` and ``length`` fields. Uses the Benjamini-Hochberg procedure
    with weights proportional to length (Genovese, Roeder and Wasserman, "False Discovery Control
    with p-Value Weighting", 2006).
    """

    def weighted_p_value(candidate: Column) -> Column:
        return candidate["p_text"] / candidate["length"]

    def select_significant(candidates: Column) -> Column:
        p_values = F.sort_array(F.transform(candidates, weighted_p_value))
        significant = let(
            total(candidates, lambda candidate: candidate["length"]),
            lambda total_length: F.filter(
                p_values, lambda p, i: p * total_length <= fdr * (i + 1)
            ),
        )
        cutoff = F.array_max(significant)
        return let(
            cutoff,
            lambda max_p: F.filter(candidates, lambda x: weighted_p_value(x) <= max_p),
        )

    return let(test_results, select_significant)


def _infer_encoding(token: Column) -> Column:
    def to_struct(encoding: Encoding) -> Column:
        classes = [
            "".join(sorted({*chars} & {*encoding.alphabet}))
            for chars in _CHARACTER_CLASSES
        ]
        return F.struct(
            F.lit(encoding.name).alias("name"),
            F.lit(encoding.alphabet).alias("alphabet"),
            F.lit([chars for chars in classes if chars]).alias("classes"),
            F.lit(encoding.excess_per_character).alias("excess"),
        )

    return F.coalesce(
        *[F.when(token.rlike(enc.pattern), to_struct(enc)) for enc in ENCODINGS]
    )


def _compute_test_statistics(token: Column, encoding: Column) -> Column:
    length = F.octet_length(token).cast("double")
    alphabet = encoding["alphabet"]
    n_symbols = F.octet_length(alphabet)

    def pearson_chi_squared(categories: Column) -> Column:
        def term(category: Column) -> Column:
            other_chars = F.aggregate(
                F.split(category, ""), token, lambda acc, char: F.replace(acc, char)
            )
            expected = length * F.octet_length(category) / n_symbols
            return (length - F.octet_length(other_chars) - expected) ** 2 / expected

        return total(categories, term)

    def compute_statistics(centred: Column) -> Column:
        indices = F.sequence(F.lit(1), F.size(centred) - 1)
        lag_products = F.transform(indices, lambda i: centred[i - 1] * centred[i])
        # Most symbols have an expected count below 1, so standardize their statistic by its exact
        # mean and variance. Runs are counted above and below the alphabet's midpoint.
        deviation = pearson_chi_squared(F.split(alphabet, "")) - (n_symbols - 1)
        correlation = total(lag_products, lambda x: x) / (
            (n_symbols * n_symbols - 1) / 12
        )
        return F.struct(
            (deviation**2 / (2 * (n_symbols - 1) * (1 - 1 / length))).alias("symbols"),
            pearson_chi_squared(encoding["classes"]).alias("classes"),
            (total(lag_products, F.signum) ** 2 / (length - 1)).alias("runs"),
            (correlation**2 / (length - 1)).alias("serial"),
        )

    def add_p_value(stats: Column) -> Column:
        combined = stats["symbols"] + stats["classes"] + stats["runs"] + stats["serial"]
        expected_for_text = (
            F.size(encoding["classes"]) + 2 + encoding["excess"] * length
        )
        # The square root of a noncentral chi-squared statistic is roughly normal with variance < 1.
        p_text = let(F.sqrt(combined) - F.sqrt(expected_for_text), _approx_normal_cdf)
        return stats.withField("encoding", encoding["name"]).withField("p_text", p_text)

    centred = F.transform(
        F.split(token, ""), lambda char: F.instr(alphabet, char) - (n_symbols + 1) / 2
    )
    return let(let(centred, compute_statistics), add_p_value)


def _approx_normal_cdf(z: Column) -> Column:
    """Approximate the normal CDF to about 0.0001 with the logistic fit of Bowling et al. (2009)."""
    return 1 / (1 + F.exp(-1.5976 * z - 0.07056 * z**3))
