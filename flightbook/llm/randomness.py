"""Statistical randomness tests for tokens, implemented as Spark expressions.

The tests follow Knuth, The Art of Computer Programming, volume 2, section 3.3.2. Each returns
a surprisal, the negative natural log of its p-value.
"""

import math
import operator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightbook.llm.columns import let, make_struct

# Alphabets used to encode secret keys, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}
_CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")


def infer_encoding(token: Column) -> Column:
    """Return the `encoding` and `alphabet` of the smallest alphabet covering the token, or null."""
    encodings = F.array(
        *(
            make_struct(encoding=F.lit(n), alphabet=F.lit(a))
            for n, a in ENCODINGS.items()
        )
    )
    return F.get(
        F.filter(encodings, lambda entry: F.btrim(token, entry.alphabet) == ""), 0
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(
        values, F.lit(0.0), lambda total, v: total + F.coalesce(v, F.lit(0.0))
    )


def _upper_tail(z_score: Column) -> Column:
    """Return the upper-tail surprisal of a z-score, using Page's logistic approximation."""
    logit = let(z_score, lambda z: 1.5976 * z + 0.070566 * z**3)
    return let(logit, lambda x: F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x))))


def _two_sided_tail(z_score: Column) -> Column:
    return _upper_tail(F.abs(z_score)) - math.log(2)


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Return the chi-squared upper-tail surprisal, using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    return _upper_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def _symbol_uniformity(token: Column, alphabet: Column) -> Column:
    """Run a chi-squared test on symbol frequencies, which are skewed in natural-language words."""
    length = F.octet_length(token)
    base = F.length(alphabet)
    squared_counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: (length - F.octet_length(F.replace(token, symbol))) ** 2,
    )
    return _chi_squared_tail(
        _array_sum(squared_counts) * base / length - length, base - 1
    )


def _class_uniformity(token: Column, alphabet: Column) -> Column:
    """Run a chi-squared test on character classes, so even short tokens have enough counts per bin."""

    def compute_term(class_pattern: Column) -> Column:
        expected = (
            F.regexp_count(alphabet, class_pattern)
            / F.length(alphabet)
            * F.octet_length(token)
        )
        return F.try_divide(
            (F.regexp_count(token, class_pattern) - expected) ** 2, expected
        )

    class_terms = F.array_compact(
        F.array(*(compute_term(F.lit(c)) for c in _CHARACTER_CLASSES))
    )
    return let(
        class_terms,
        lambda terms: _chi_squared_tail(_array_sum(terms), F.size(terms) - 1),
    )


def _neighbour_products(token: Column, alphabet: Column) -> Column:
    """Multiply the alphabet indices of adjacent symbols, standardized to mean 0 and variance 1."""
    base = F.octet_length(alphabet)
    standardized = F.transform(
        F.split(token, ""),
        lambda symbol: (F.position(symbol, alphabet) - (base + 1) / 2)
        / F.sqrt((base**2 - 1) / 12),
    )
    return let(
        standardized,
        lambda values: F.transform(values, lambda v, i: v * F.get(values, i + 1)),
    )


def _runs(products: Column) -> Column:
    """Test runs above and below the alphabet midpoint, which average two symbols in random data."""
    signs = F.transform(products, lambda product: F.signum(product))
    return _two_sided_tail(_array_sum(signs) / F.sqrt(F.size(products) - 1))


def _serial_correlation(products: Column) -> Column:
    return _two_sided_tail(_array_sum(products) / F.sqrt(F.size(products) - 1))


def _fisher_combined_p_value(surprisals: list[Column]) -> Column:
    """Combine the surprisals of independent tests into one p-value using Fisher's method."""

    def compute_tail_probability(total: Column) -> Column:
        terms = (total**k / math.factorial(k) for k in range(len(surprisals)))
        return F.exp(-total) * reduce(operator.add, terms)

    return let(reduce(operator.add, surprisals), compute_tail_probability)


def randomness_p_value(token: Column, alphabet: Column) -> Column:
    """Return the combined p-value of all tests for a token of two or more symbols from `alphabet`.

    The result is roughly uniform on [0, 1] for random tokens, and close to 0 for patterned ones.
    """
    uniformity = [
        _symbol_uniformity(token, alphabet),
        _class_uniformity(token, alphabet),
    ]
    return let(
        _neighbour_products(token, alphabet),
        lambda products: _fisher_combined_p_value(
            [*uniformity, _runs(products), _serial_correlation(products)]
        ),
    )
