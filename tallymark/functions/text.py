"""Text tokenization and quoting. No case folding or Unicode normalization is applied."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    concat,
    greatest,
    length,
    lit,
    regexp_extract_all,
    split,
    substr,
    to_json,
)

from tallymark.validation import require_positive_int


def fields(line: Column) -> Column:
    """Split on ASCII whitespace, dropping empty fields."""
    return regexp_extract_all(line, lit(r"\S+"), 0)


def words(text: Column) -> Column:
    """Split on spaces, dropping empty tokens. Tabs and no-break spaces are not delimiters."""
    return array_remove(split(text, " "), "")


def shingles(text: Column, k: int = 2) -> Column:
    """Return all shingles of ``k`` code points, including duplicates, in no particular order.

    The text is split into non-overlapping chunks once for each of the ``k`` offsets. This takes
    linear time and, unlike a lookahead regex, never starts in the middle of a surrogate pair.
    """
    require_positive_int("k", k)
    pattern = lit(f"(?s).{{{k}}}")
    suffixes = [substr(text, lit(start)) for start in range(1, k + 1)]
    return concat(*[regexp_extract_all(suffix, pattern, 0) for suffix in suffixes])


def shingle_count(text: Column, k: int = 2) -> Column:
    """Return the number of shingles, or 0 if the text is null or shorter than ``k``."""
    return greatest(length(text) - (k - 1), lit(0)).cast("long")


def json_string(text: Column) -> Column:
    """Encode the text as a quoted and escaped JSON string."""
    json_array = to_json(array(text))
    return substr(json_array, lit(2), length(json_array) - 2)
