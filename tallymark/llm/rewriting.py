"""Replace word ranges in documents while preserving all other characters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tallymark.llm.documents import select_id_and_text, row_key
from tallymark.operators.joins import join_lookup


def word_edit(start: Column, length: Column, text: Column) -> Column:
    """Build an edit that replaces ``length`` words from index ``start`` with ``text``.

    The separators between those words are replaced too.
    """
    start, end = start.cast("int"), (start + length).cast("int")
    return struct(start.alias("start"), end.alias("end"), text.alias("text"))


def apply_edits(docs: DataFrame, edits: DataFrame, pattern: str) -> DataFrame:
    """Apply ``edits`` (``doc_id, row_key, edits``) to ``docs``, preserving all rows and columns.

    Each array of :func:`word_edit` structs must be sorted and non-overlapping, with zero-based
    indices into the matches of ``pattern``. If present, ``n_chars`` is updated for edited rows.
    Runtime is linear in the text length.
    """
    keyed_docs = select_id_and_text(docs, row_key(), struct("*").alias("row"))
    new_text = when(
        size("edits") > 0, _apply_edits_to_text(col("text"), col("edits"), pattern)
    )
    columns = {name: col("row")[name] for name in docs.columns}
    columns["text"] = coalesce("new", "text")
    if "n_chars" in columns:
        length = F.length("new").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = coalesce(length, columns["n_chars"])
    edited = join_lookup(keyed_docs, edits, ["doc_id", "row_key"]).withColumn(
        "new", new_text
    )
    return edited.select(*[column.alias(name) for name, column in columns.items()])


def _apply_edits_to_text(text: Column, edits: Column, pattern: str) -> Column:
    """Split the text into alternating separators and words, then overlay sparse replacements."""

    def build_overlay(edit: Column, index: Column) -> Column:
        n_skipped = edit["start"] - coalesce(get(edits, index - 1)["end"], lit(0))
        unchanged = array_repeat(lit(None).cast("string"), 2 * n_skipped + 1)
        deleted = array_repeat(lit(""), 2 * (edit["end"] - edit["start"] - 1))
        return concat(unchanged, array(edit["text"]), deleted)

    separators = split(text, pattern)
    words = regexp_extract_all(text, lit(pattern), 0)
    tokens = flatten(zip_with(separators, words, lambda sep, word: array(sep, word)))
    overlays = flatten(transform(edits, build_overlay))
    return array_join(
        zip_with(overlays, tokens, lambda new, old: coalesce(new, old)), ""
    )
