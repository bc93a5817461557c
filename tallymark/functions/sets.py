"""Token sets stored as array columns, and pruning bounds derived from a Jaccard threshold."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    bit_count,
    call_function,
    coalesce,
    lit,
    pmod,
    sha2,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    to_json,
    unhex,
)

from tallymark.functions.numbers import MILLION, ceil_div
from tallymark.validation import require_threshold


def coalesce_to_empty_array(array_col: Column | str) -> Column:
    """Replace a null array with an empty array.

    Exploding this instead of a bare column also stops Spark from inferring a non-empty filter,
    which would inline the entire array expression twice.
    """
    return coalesce(array_col, array())


def to_sorted_set(tokens: Column) -> Column:
    """Return the distinct non-null tokens in ascending order; a null array becomes empty."""
    return coalesce_to_empty_array(sort_array(array_except(tokens, array(lit(None)))))


def set_digest(token_set: Column) -> Column:
    """Hash a :func:`to_sorted_set` result into a join key, using SHA-256 truncated to 128 bits."""
    digest = unhex(substring(sha2(to_json(token_set), 256), 1, 32))
    # Make the key non-nullable, or a join would compute it a second time for its null check.
    return coalesce(digest, lit(b""))


def build_set_bitmap(token_set: Column) -> Column:
    """Build a 128-bit XOR bitmap as a struct of two longs. Each token flips one bit."""

    def build_word(word_index: int) -> Column:
        def flip_bit(acc: Column, token: Column) -> Column:
            in_word = (pmod(F.hash(token), 2) == word_index).cast("long")
            bit_index = shiftrightunsigned(F.hash(token), 26)
            return acc.bitwiseXOR(call_function("shiftleft", in_word, bit_index))

        return aggregate(token_set, lit(0).cast("long"), flip_bit)

    return struct(build_word(0).alias("low"), build_word(1).alias("high"))


def bitmap_distance(left: Column, right: Column) -> Column:
    """Return the bitmaps' Hamming distance, a lower bound on the sets' symmetric difference size.

    Shared tokens flip the same bits in both bitmaps and cancel (Sandes, Teodoro and Melo, 2020).
    """
    low, high = (
        bit_count(left[word].bitwiseXOR(right[word])) for word in ("low", "high")
    )
    return low + high


def similarity_lower_bound(threshold: float) -> int:
    """Return a strict lower bound, in millionths, on the unrounded similarity of a match.

    The bound accounts for rounding to six decimal places before comparing with the threshold.
    """
    return math.ceil(Decimal(str(require_threshold(threshold))) * MILLION) - 1


def prefix_length(set_size: Column, threshold: float) -> Column:
    """Return the length of the prefix guaranteed to share a token with any matching set."""
    min_overlap = ceil_div(
        set_size.cast("long") * similarity_lower_bound(threshold), MILLION
    )
    return (set_size - min_overlap + 1).cast("int")


def could_match(
    size1: Column, size2: Column, max_overlap: Column, threshold: float
) -> Column:
    """Check whether sets of these sizes can match with at most ``max_overlap`` shared tokens."""
    overlap = max_overlap.cast("long")
    return overlap * MILLION >= (size1 + size2 - overlap) * similarity_lower_bound(
        threshold
    )
