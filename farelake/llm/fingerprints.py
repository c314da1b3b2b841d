"""Document fingerprints that estimate how much two texts share, whatever their lengths.

A fingerprint holds every hash of a text's word shingles below a fixed fraction of the hash
range, so its size follows the text's. Fingerprints of parts merge by union into that of the
whole, and a short document's share in a very long one can be estimated. All hashes stay by
default, because a few words have too few shingles to estimate from a part of them. With a smaller
fraction, which must be the same for all texts, the smallest hash always stays, so that short texts
have a fingerprint too. A text without words, or a null one, has an empty fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words in a shingle, and the fraction of all shingles that is retained.
SHINGLE_WORDS = 5
FRACTION = 1.0


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def shingles(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of so many words; a shorter text is one run."""
    split = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")

    def runs(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - words)
        run = lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(words)))
        none = F.array().cast("array<bigint>")
        return (
            F.when(F.size(hashes) >= words, F.transform(starts, run))
            .when(F.size(hashes) > 0, F.array(F.xxhash64(hashes)))
            .otherwise(none)
        )

    return _bind(F.transform(split, lambda w: F.xxhash64(w)), runs)


def fingerprint(text: Column, words: int = SHINGLE_WORDS, fraction: float = FRACTION) -> Column:
    """Sorted array of the retained hashes."""
    last = F.lit(min(int(-(1 << 63) + fraction * (1 << 64)), (1 << 63) - 1))

    def retained(hashes: Column) -> Column:
        smallest = F.filter(F.array(F.array_min(hashes)), lambda h: h.isNotNull())
        return F.sort_array(F.array_union(F.filter(hashes, lambda h: h <= last), smallest))

    return _bind(shingles(text, words), retained)


def as_text(hashes: Column) -> Column:
    """A fingerprint as hexadecimal numbers with spaces between them."""
    return F.array_join(F.transform(hashes, lambda h: F.hex(h)), " ")


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common shingles among all of both texts; 1 if neither has any."""
    both = F.size(F.array_union(one, other))
    return F.when(both == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / both)


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the first text's shingles that the second one has; null if it has none."""
    return F.try_divide(F.size(F.array_intersect(part, whole)).cast("double"), F.size(part))
