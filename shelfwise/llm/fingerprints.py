"""Document fingerprints: one-permutation MinHash in Spark expressions.

Each five-word run of a text is hashed once.  The top byte of the hash picks
one of 256 bins, and every bin keeps its smallest hash.  An empty bin borrows
the value of a filled one that a hash of the bin's own number picks (optimal
densification), so that equal sets borrow alike and different ones
independently.  The fingerprint packs four bits of each bin as one hexadecimal
digit, the lowest ones after a shift by the bin's number, so that a hash that
fills many bins gives each of them other bits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS = 256
BITS = 4
PROBES = 16


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _bin(value: Column) -> Column:
    """0 to 255, ascending with the value."""
    return (F.shiftright(value, 56) + 128).cast("int")


def _smallest(hashes: Column) -> Column:
    """The smallest hash of each filled bin, from ascending hashes."""
    return F.filter(hashes, lambda h, i: (i == 0) | (_bin(F.get(hashes, i - 1)) != _bin(h)))


def _binned(filled: Column) -> Column:
    """One value for each bin, null where it is empty."""
    gap = lambda size: F.array_repeat(F.lit(None).cast("long"), size)
    before = lambda i: F.when(i == 0, -1).otherwise(_bin(F.get(filled, i - 1)))
    runs = F.flatten(F.transform(filled, lambda h, i: F.concat(gap(_bin(h) - before(i) - 1), F.array(h))))
    return F.concat(runs, gap(BINS - 1 - _bin(F.element_at(filled, -1))))


def _densified(bins: Column, filled: Column) -> Column:
    """Fill each empty bin from a filled one drawn by hashes of its number.

    A few draws over all bins nearly always meet a filled one; where they
    don't, the filled bin with the smallest hash for this number is taken.
    """
    draws = lambda b: [F.get(bins, F.pmod(F.xxhash64(F.lit(k), b), F.lit(BINS)).cast("int")) for k in range(PROBES)]
    last = lambda b: F.array_min(F.transform(filled, lambda h: F.struct(F.xxhash64(b, _bin(h)).alias("draw"), h.alias("value"))))["value"]
    return F.transform(bins, lambda h, b: F.coalesce(h, *draws(b), last(b)))


def fingerprint(text: Column, width: int = 5) -> Column:
    """256 hexadecimal digits for a text; the empty string if it has no word.

    Words are lower case, between white space.  Texts of fewer than ``width``
    words count as one run.  Null texts are empty.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    runs = lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - width, F.lit(0))), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(width)))
    )
    low = lambda h, b: F.call_function("shiftright", h, b % 52).bitwiseAND(F.lit((1 << BITS) - 1))
    digits = lambda bins: F.array_join(F.transform(bins, lambda h, b: F.hex(low(h, b))), "")
    packed = lambda filled: _let(_binned(filled), lambda bins: digits(_densified(bins, filled)))
    return _let(words, lambda w: F.when(F.size(w) == 0, "").otherwise(_let(F.sort_array(runs(w)), lambda h: _let(_smallest(h), packed))))


def likeness(one: Column, other: Column) -> Column:
    """The Jaccard similarity that two fingerprints suggest, 0 to 1.

    Digits of different hashes agree by chance once in sixteen times; the
    estimate takes that share out.  Two empty texts are alike, an empty and
    another text are not.
    """
    digits = lambda f: F.split(f, "(?!$)")
    equal = F.size(F.filter(F.zip_with(digits(one), digits(other), lambda a, b: a == b), lambda same: same)) / BINS
    chance = 1 / (1 << BITS)
    return (
        F.when(one == other, 1.0)
        .when((one == "") | (other == ""), 0.0)
        .otherwise(F.greatest(F.lit(0.0), (equal - chance) / (1 - chance)))
    )
