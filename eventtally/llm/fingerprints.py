"""Document fingerprints by one-permutation MinHash, written with DataFrame functions only.

The word shingles of a text are hashed once. The top bits of a hash choose one of ``BINS`` bins, and each bin
keeps its smallest hash. An empty bin borrows from the non-empty bin that ranks first for it under a hash of
both bins: a fixed, independent choice among the non-empty ones, so two texts borrow alike as far as they are
alike. Of every bin the low eight bits are stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventtally.llm.tables import WORD, equal_lanes, unused

BIN_BITS = 7
BINS = 1 << BIN_BITS
LONGS = BINS // 8


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS).cast("int")


def with_fingerprint(df: DataFrame, text: str, name: str, shingle_words: int = 5) -> DataFrame:
    """Add ``name``, an array of longs that packs the fingerprint of the column ``text``.

    Equal texts have equal fingerprints. A text of fewer words than a shingle is one shingle; a text without
    words, or null, has an all-zero fingerprint.
    """
    words, hashes, minima, bins = (unused(df, f"_{c}") for c in ("words", "hashes", "minima", "bins"))
    shingle = lambda i: F.xxhash64(F.slice(F.col(words), i, F.lit(shingle_words)))
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - F.lit(shingle_words - 1), F.lit(1)))
    previous = F.concat(F.array(F.lit(None).cast("long")), F.col(hashes))
    first_of_bin = F.zip_with(hashes, previous, lambda x, p: F.when(p.isNull() | (_bin(x) != _bin(p)), x))
    borrowed = lambda b: F.array_min(
        F.transform(minima, lambda x: F.xxhash64(b, _bin(x)).bitwiseAND(F.lit(~255)).bitwiseOR(x.bitwiseAND(F.lit(255))))
    )
    place = lambda b: F.array_position(F.col(bins), b)
    lane = lambda b: F.coalesce(F.when(place(b) > 0, F.get(F.col(minima), place(b) - 1)), borrowed(b), F.lit(0)).bitwiseAND(F.lit(255))
    packed = F.transform(
        F.sequence(F.lit(0), F.lit(LONGS - 1)),
        lambda w: F.aggregate(
            F.sequence(w * 8, w * 8 + 7), F.lit(0).cast("long"), lambda acc, b: F.shiftleft(acc, 8).bitwiseOR(lane(b))
        ),
    )
    return (
        df.withColumn(words, F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORD), F.lit(0)))
        .withColumn(hashes, F.when(F.size(words) > 0, F.sort_array(F.transform(starts, shingle))).otherwise(F.array().cast("array<bigint>")))
        .withColumn(minima, F.array_compact(first_of_bin))
        .withColumn(bins, F.transform(minima, _bin))
        .withColumn(name, packed)
        .drop(words, hashes, minima, bins)
    )


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of common shingles, 0 to 1. Two unrelated bins agree on eight bits once in 256 times;
    the estimate takes that out."""
    chance = 1 / 256
    return F.greatest(F.lit(0.0), (equal_lanes(left, right, LONGS) / F.lit(float(BINS)) - chance) / (1 - chance))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as lowercase hex digits, two for each bin."""
    return F.lower(F.concat_ws("", F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0"))))
