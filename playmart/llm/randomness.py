"""A battery of randomness tests on strings, as column expressions.

Each test's null hypothesis is that the symbols were drawn uniformly and independently from the
alphabet of the string's encoding, as in a generated key. Words, identifiers and counters get small
p-values.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    btrim,
    cbrt,
    coalesce,
    exp,
    instr,
    least,
    lit,
    log,
    regexp_count,
    replace,
    signum,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from playmart.functions.columns import evaluate_once

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase

# The alphabets of hex, base32, base36, base62, base64 and URL-safe base64, smallest first.
ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    "234567" + string.ascii_uppercase,
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    _BASE62,
    _BASE62 + "+/",
    _BASE62 + "-_",
)
_SYMBOL_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")


def infer_alphabet(value: Column) -> Column:
    """Return the smallest alphabet containing every symbol of ``value``, or null if none does."""
    candidates = [
        when(btrim(value, lit(alphabet)) == "", alphabet) for alphabet in ALPHABETS
    ]
    return coalesce(*candidates)


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _upper_tail_probability(z: Column) -> Column:
    """Approximate the normal upper tail with the logistic fit of Bowling et al. (2009)."""
    capped_z = least(z, lit(12.0))
    return evaluate_once(
        capped_z, lambda x: 1 / (1 + exp(0.07056 * F.pow(x, 3) + 1.5976 * x))
    )


def _two_sided_p_value(z: Column) -> Column:
    return 2 * _upper_tail_probability(F.abs(z))


def _chi_squared_p_value(cells: Column) -> Column:
    """Approximate the p-value for cells of ``seen`` and ``expected`` counts (Wilson-Hilferty)."""

    def compute_p_value(cells: Column) -> Column:
        dof = size(cells) - 1
        terms = transform(
            cells, lambda c: F.pow(c["seen"] - c["expected"], 2) / c["expected"]
        )
        variance = 2 / (9 * dof)
        return _upper_tail_probability(
            (cbrt(_total(terms) / dof) - 1 + variance) / sqrt(variance)
        )

    return evaluate_once(
        F.filter(cells, lambda cell: cell["expected"] > 0), compute_p_value
    )


def _make_chi_squared_cell(observed: Column, expected: Column) -> Column:
    return struct(observed.alias("seen"), expected.alias("expected"))


def symbol_uniformity(value: Column, alphabet: Column) -> Column:
    """Run a chi-squared test that all symbols of the alphabet are equally frequent."""
    length = F.length(value)

    def make_cell(symbol: Column) -> Column:
        return _make_chi_squared_cell(
            length - F.length(replace(value, symbol)), length / F.length(alphabet)
        )

    return _chi_squared_p_value(transform(split(alphabet, ""), make_cell))


def class_uniformity(value: Column, alphabet: Column) -> Column:
    """Run a chi-squared test on the counts of digits, uppercase, lowercase and other symbols.

    This suits short strings better than ``symbol_uniformity``.
    """
    expected_per_symbol = F.length(value) / F.length(alphabet)

    def make_cell(pattern: Column) -> Column:
        return _make_chi_squared_cell(
            regexp_count(value, pattern),
            regexp_count(alphabet, pattern) * expected_per_symbol,
        )

    return _chi_squared_p_value(
        array(*[make_cell(lit(pattern)) for pattern in _SYMBOL_CLASSES])
    )


def _serial_correlation_score(scores: Column) -> Column:
    """Sum the products of adjacent scores, scaled to be standard normal for standardised input."""

    def compute_z_score(scores: Column) -> Column:
        products = transform(
            F.slice(scores, 2, size(scores)), lambda score, i: score * scores[i]
        )
        return _total(products) / sqrt(size(scores) - 1)

    return evaluate_once(scores, compute_z_score)


def _centre_symbol_indices(value: Column, alphabet: Column) -> Column:
    midpoint = (F.length(alphabet) + 1) / 2
    return transform(
        split(value, ""), lambda symbol: instr(alphabet, symbol) - midpoint
    )


def runs(value: Column, alphabet: Column) -> Column:
    """Test the number of runs of symbols from the lower and upper halves of the alphabet."""
    signs = transform(
        _centre_symbol_indices(value, alphabet), lambda index: signum(index)
    )
    return _two_sided_p_value(_serial_correlation_score(signs))


def serial_correlation(value: Column, alphabet: Column) -> Column:
    """Test that the alphabet indices of consecutive symbols are uncorrelated."""
    stddev = sqrt((F.pow(F.length(alphabet), 2) - 1) / 12)
    scores = transform(
        _centre_symbol_indices(value, alphabet), lambda index: index / stddev
    )
    return _two_sided_p_value(_serial_correlation_score(scores))


def battery(value: Column, alphabet: Column) -> Column:
    """Combine all tests' p-values with Fisher's method. ``value`` needs at least two symbols."""
    tests = (symbol_uniformity, class_uniformity, runs, serial_correlation)
    neg_log_p_sum = -reduce(
        lambda a, b: a + b, [log(test(value, alphabet)) for test in tests]
    )

    def compute_tail_probability(x: Column) -> Column:
        return exp(-x) * sum(F.pow(x, k) / math.factorial(k) for k in range(len(tests)))

    return evaluate_once(neg_log_p_sum, compute_tail_probability)


def filter_plausibly_random(
    test_results: Column, false_discovery_rate: float
) -> Column:
    """Keep the entries that may be random. Each entry needs a ``p_value`` and a ``length``.

    The others are rejected by the weighted Benjamini-Hochberg procedure, so the share of rejected
    entries that are actually random is at most about ``false_discovery_rate``. The tests have the
    least power on short strings, so weights are inversely proportional to length.
    """

    def drop_rejected(entries: Column, weighted_p: Column) -> Column:
        significant = F.filter(
            sort_array(weighted_p), lambda p, i: p <= (i + 1) * false_discovery_rate
        )
        cutoff = coalesce(array_max(significant), lit(-1.0))
        return evaluate_once(
            cutoff,
            lambda cutoff: F.filter(entries, lambda _, i: weighted_p[i] > cutoff),
        )

    def apply_benjamini_hochberg(entries: Column) -> Column:
        # The weights sum to one, so there is no need to divide by the number of tests.
        weighted_p = evaluate_once(
            _total(transform(entries, lambda entry: 1 / entry["length"])),
            lambda total_weight: transform(
                entries, lambda e: e["p_value"] * e["length"] * total_weight
            ),
        )
        return evaluate_once(
            weighted_p, lambda weighted_p: drop_rejected(entries, weighted_p)
        )

    return evaluate_once(test_results, apply_benjamini_hochberg)
