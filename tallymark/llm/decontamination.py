"""Finding passages of a benchmark in a corpus, by a prefix-filtered set join.

Each *window* of a benchmark item is a set of word shingles, each at its offset. A stretch of a
document of the same size contains a share of that set, and all of it if it is a copy. A stretch
that may lack ``m`` of the shingles must hold one of any ``m + 1``, so only a window's *prefix* is
joined: the ``m + 1`` that are rarest in the corpus (Chaudhuri, Ganti and Kaushik, 2006).

1. One pass counts the benchmark's shingles in all documents, which fixes the prefixes.
2. A second pass notes where a document may hold a prefix shingle, with the words around it.
3. These *probes* are joined to the prefixes. The document must be long enough for the window, and
   leave room for it before and after the shingle.
4. What is left is verified on the words themselves.

No text is shuffled, and the benchmark may be of any size: only Bloom filters are sent to the tasks.
Words are runs of ASCII letters, digits and any characters beyond ASCII, with A to Z lower-cased.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    asc_nulls_first,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from tallymark.functions.numbers import ceil_div
from tallymark.functions.sets import coalesce_to_empty_array
from tallymark.llm.arrays import (
    lengths_to_bounds,
    to_list_array,
    concat_ranges,
    positions_to_rows,
    tally,
)
from tallymark.llm.bloom import BloomFilter
from tallymark.llm.documents import select_id_and_text, row_key, semi_join_documents
from tallymark.llm.rewriting import apply_edits, word_edit
from tallymark.llm.tasks import (
    Columns,
    Slices,
    map_partitions,
    map_slices,
    merge_counts,
    shipped,
)
from tallymark.llm.words import (
    ALPHANUMERIC_WORD,
    BY_ALPHANUMERICS,
    CASED_ALPHANUMERIC_WORD,
    WordSpans,
    ascii_lower,
    ngram_hashes,
    split_words,
)
from tallymark.operators.joins import join_lookup, tiled_join
from tallymark.runtime.scratch import materialize, materialize_with_metric
from tallymark.validation import require_positive_int, require_threshold

_ROW = ("doc_id", "row_key")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    *,
    containment: float = 1.0,
    shingle_words: int = 3,
) -> DataFrame:
    """``doc_id, row_key, n_words, n_hit, spans, items`` for every row.

    ``benchmark`` is ``item_id, text``. A window is any ``window_words`` consecutive words of an
    item, or all words of a shorter one. It *occurs* wherever a document holds the share
    ``containment`` of its shingles in their places; below 1, that allows for replaced words.
    ``spans`` lists the ``start`` and ``length`` of the maximal runs of words inside occurrences,
    ``n_hit`` counts those words, and ``items`` lists the ids of the items concerned, ascending.

    A null or empty text has no words, on either side. Rows with the same ``item_id`` are one item,
    and an item without an id hits words but is not listed. Repeated documents each get their row.
    A task holds some tens of bytes for each byte of the longest text.
    """
    probed, hits, named = _search_benchmark_windows(
        docs, benchmark, window_words, containment, shingle_words
    )
    met = materialize(hits.select(*_ROW, "window").distinct())
    items = tiled_join(met, named, ["window"]).groupBy(*_ROW)
    items = items.agg(sort_array(collect_set("item_id")).alias("items"))
    found = join_lookup(
        join_lookup(probed.drop("probes"), _merge_hit_spans(hits), _ROW), items, _ROW
    )
    lists = [coalesce_to_empty_array(name).alias(name) for name in ("spans", "items")]
    return found.select(*_ROW, "n_words", zeroifnull("n_hit").alias("n_hit"), *lists)


def find_leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    *,
    containment: float = 1.0,
    shingle_words: int = 3,
) -> DataFrame:
    """``item_id, n_windows, n_leaked, n_docs, source_id, n_in_source`` for every item with an id.

    This is :func:`find_contamination` seen from the benchmark, to tell which items can still test
    a model that was trained on ``docs``. ``n_leaked`` of an item's distinct windows occur, in
    ``n_docs`` documents. ``source_id`` is the document with the most of them, ``n_in_source``;
    ties go to the least id, and no id counts as last.

    An item that has no words or occurs nowhere has no source. Repeated rows count once.
    """
    _, hits, named = _search_benchmark_windows(
        docs, benchmark, window_words, containment, shingle_words
    )
    met = materialize(hits.select(*_ROW, "window").distinct())
    by_doc = tiled_join(met, named, ["window"]).groupBy("item_id", *_ROW).count()
    closest_first = struct(-col("count"), col("doc_id").isNull(), "doc_id")
    sources = by_doc.groupBy("item_id").agg(
        F.count("*").alias("n_docs"),
        min_by("doc_id", closest_first).alias("source_id"),
        F.max("count").alias("n_in_source"),
    )
    occurring = met.select("window", lit(True).alias("occurs")).distinct()
    windows = named.join(occurring, "window", "left").groupBy("item_id")
    windows = windows.agg(
        F.count("*").alias("n_windows"), F.count("occurs").alias("n_leaked")
    )
    items = benchmark.select("item_id").dropna().distinct()
    report = items.join(windows, "item_id", "left").join(sources, "item_id", "left")
    return report.fillna(0, ["n_windows", "n_leaked", "n_docs", "n_in_source"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` in which :func:`find_contamination` finds nothing."""
    return semi_join_documents(
        docs, find_contamination(docs, benchmark, **options).filter("n_hit = 0")
    )


def mask_contamination(
    docs: DataFrame, benchmark: DataFrame, mask: str = "", **options
) -> DataFrame:
    """All rows of ``docs``, with ``mask`` in place of each span of :func:`find_contamination`.

    This saves the rest of a long document that quotes one item. A span goes from its first word to
    its last; every other character stays, and ``n_chars`` is brought up to date. Spans are judged
    on the input. Null and empty texts stay as they are, and repeated rows are each masked.
    """
    found = find_contamination(docs, benchmark, **options).filter("n_hit > 0")
    edits = transform(
        "spans", lambda span: word_edit(span["start"], span["length"], lit(mask))
    )
    once = found.select(*_ROW, edits.alias("edits")).distinct()
    return apply_edits(docs, materialize(once), CASED_ALPHANUMERIC_WORD)


def _search_benchmark_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    containment: float,
    shingle_words: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stored rows of :func:`_probe` and :func:`_occurrences`, and each ``window, item_id``."""
    require_positive_int("window_words", window_words)
    require_positive_int("shingle_words", shingle_words)
    least = Fraction(require_threshold(containment)).limit_denominator(10**6)
    texts = select_id_and_text(docs, row_key())
    uses = materialize(_extract_item_windows(benchmark, window_words))
    windows, orders = materialize_with_metric(
        _deduplicate_windows(uses, shingle_words, least), collect_set("order")
    )
    prefixes = materialize(_build_prefix_index(windows, texts, list(orders)))
    probed = _extract_probes(
        texts, BloomFilter.of(prefixes, "shingle"), list(orders), window_words
    )
    hits = materialize(_find_occurrences(probed, prefixes, windows))
    return (
        probed,
        hits,
        materialize(uses.join(windows, "text").select("window", "item_id")),
    )


def _extract_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """``item_id, text`` for each distinct window of each item, its words joined by spaces."""
    lowered = ascii_lower(col("text").cast("string"))
    words = regexp_extract_all(lowered, lit(ALPHANUMERIC_WORD), 0)
    items = benchmark.select("item_id", words.alias("words")).filter(size("words") > 0)
    firsts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    text = array_join(F.slice("words", col("first"), window_words), " ").alias("text")
    return items.withColumn("first", explode(firsts)).select("item_id", text).distinct()


def _deduplicate_windows(
    uses: DataFrame, shingle_words: int, least: Fraction
) -> DataFrame:
    """Number the windows; add their ``shingles`` of ``order`` words and how many are ``needed``.

    A phrase that many items share is searched for once.
    """

    def shingled(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"], BY_ALPHANUMERICS)
        hashes, bounds = ngram_hashes(
            words.hashes(), words.bounds, shingle_words, keep_short=True
        )
        shingles = to_list_array(hashes.view(np.int64), bounds)
        return {
            "text": batch["text"],
            "size": np.diff(words.bounds),
            "shingles": shingles,
        }

    texts = uses.select("text").distinct()
    needed = ceil_div(
        size("shingles").cast("long") * least.numerator, least.denominator
    )
    return map_slices(
        texts, shingled, "text string, size int, shingles array<long>"
    ).select(
        "*",
        monotonically_increasing_id().alias("window"),
        F.least("size", lit(shingle_words)).alias("order"),
        needed.alias("needed"),
    )


def _filter_shingles(
    words: WordSpans, wanted: BloomFilter, orders: list[int]
) -> np.ndarray:
    """Rows of the hash, the first word and the order of each shingle that passes the filter."""
    hashes = words.hashes()
    found = [np.zeros((3, 0), np.int64)]
    for order in orders:
        shingles, bounds = ngram_hashes(hashes, words.bounds, order)
        numbers = wanted.accepted(shingles.view(np.int64))
        firsts = numbers + (words.bounds - bounds)[positions_to_rows(numbers, bounds)]
        found.append(
            [shingles[numbers].view(np.int64), firsts, np.full(len(firsts), order)]
        )
    return np.concatenate(found, axis=1)


def _build_prefix_index(
    windows: DataFrame, texts: DataFrame, orders: list[int]
) -> DataFrame:
    """``shingle, window, offset, size``: the rarest shingles, of which an occurrence needs one."""
    placed = posexplode("shingles").alias("offset", "shingle")
    elements = windows.select(
        "window", "size", "needed", size("shingles").alias("all"), placed
    )

    def count(batches: Slices) -> Iterator[Columns]:
        split = (split_words(batch["text"], BY_ALPHANUMERICS) for batch in batches)
        found = (_filter_shingles(words, sieve.value, orders)[0] for words in split)
        yield from merge_counts(map(tally, found))

    with shipped(texts, BloomFilter.of(elements, "shingle")) as sieve:
        counted = map_partitions(texts.select("text"), count, "key long, n long")
        counts = materialize(
            counted.groupBy("key").agg(F.sum("n")).toDF("shingle", "n")
        )
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("n"), "shingle", "offset"
    )
    ranked = elements.join(counts, "shingle", "left").withColumn(
        "rank", row_number().over(rarest_first)
    )
    # A shingle that no document holds takes its place in the prefix but can lead nowhere.
    leading = ranked.filter(
        (col("rank") <= col("all") - col("needed") + 1) & (col("n") > 0)
    )
    return leading.select("shingle", "window", "offset", "size")


def _extract_probes(
    texts: DataFrame, wanted: BloomFilter, orders: list[int], window_words: int
) -> DataFrame:
    """``doc_id, row_key, n_words, probes``, where a probe is a possible prefix shingle.

    It has its ``place`` in the document and, from word ``first`` on, the ``context`` of all words
    that a window around it could cover.
    """

    def probe(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"], BY_ALPHANUMERICS)
        found = _filter_shingles(words, sieve.value, orders)
        shingles, places, order = found[:, np.argsort(found[1], kind="stable")]
        rows = positions_to_rows(places, words.bounds)
        origins = words.bounds[rows]
        # A shingle of a lower order than the highest is a whole window.
        reach = np.where(order == max(orders, default=0), window_words - order, 0)
        firsts = np.maximum(places - reach, origins)
        sizes = np.minimum(places + order + reach, words.bounds[rows + 1]) - firsts
        contexts = to_list_array(
            words.take(concat_ranges(firsts, sizes)), lengths_to_bounds(sizes)
        )
        probes = pa.StructArray.from_arrays(
            [shingles, places - origins, firsts - origins, contexts],
            ["shingle", "place", "first", "context"],
        )
        return {name: batch[name] for name in _ROW} | {
            "n_words": np.diff(words.bounds),
            "probes": to_list_array(probes, np.searchsorted(places, words.bounds)),
        }

    schema = """doc_id long, row_key long, n_words long,
        probes array<struct<shingle long, place long, first long, context array<string>>>"""
    with shipped(texts, wanted) as sieve:
        return materialize(map_slices(texts, probe, schema))


def _find_occurrences(
    probed: DataFrame, prefixes: DataFrame, windows: DataFrame
) -> DataFrame:
    """``doc_id, row_key, window, start, end`` of every occurrence, perhaps more than once."""
    probes = probed.select(*_ROW, "n_words", inline("probes"))
    start = col("place") - col("offset")
    long_enough = col("size") <= col("n_words")
    has_room = (start >= 0) & (start + col("size") <= col("n_words"))
    candidates = tiled_join(probes, prefixes, ["shingle"]).filter(
        long_enough & has_room
    )
    stretch = F.slice("context", (start - col("first") + 1).cast("int"), col("size"))
    stretches = candidates.select(
        *_ROW, "window", start.alias("start"), stretch.alias("stretch")
    )

    agrees = zip_with(
        "stretch", F.split("text", " "), lambda found, wanted: found == wanted
    )
    compared = stretches.join(windows, "window").withColumn("agrees", agrees)
    held = F.filter(
        sequence(lit(1), col("size") - col("order") + 1),
        lambda offset: array_min(F.slice("agrees", offset, col("order"))),
    )
    verified = compared.filter(size(held) >= col("needed"))
    return verified.select(
        *_ROW, "window", "start", (col("start") + col("size")).alias("end")
    )


def _merge_hit_spans(hits: DataFrame) -> DataFrame:
    """``doc_id, row_key, n_hit, spans``. A window below has at most one row per word of a text."""
    longest = hits.groupBy(*_ROW, "start").agg(F.max("end").alias("end"))
    in_order = Window.partitionBy(*_ROW).orderBy("start")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = longest.withColumn("after_gap", col("start") > reached)
    numbered = numbered.withColumn("span", count_if("after_gap").over(in_order))
    spans = numbered.groupBy(*_ROW, "span").agg(
        F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length")
    )
    return spans.groupBy(*_ROW).agg(
        F.sum("length").alias("n_hit"),
        sort_array(collect_list(struct("start", "length"))).alias("spans"),
    )
