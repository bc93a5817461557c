"""Tests for incremental loads and merges of text files.

All input lines are synthetic, and the malformed ones are intentional.
"""

import random
from datetime import datetime
from itertools import product

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallymark.incremental import grades, pairs, terms, visits
from tallymark.incremental.quarantine import QUARANTINE
from tallymark.jobs import exports, loads, merges
from tallymark.operators import prefixes
from tallymark.sources.store import Store
from tallymark.sources.tables import SCHEMAS
from tests.helpers import count_join_rows, make_df, write_text_file, collect_sorted
from tests.test_similarity import jaccard

LOAD_CASES = [
    (
        loads.load_checkins,
        loads.CHECKINS,
        "u,l,01/02/2024, 03:04:05",
        (1, "u", "l", "01/02/2024, 03:04:05", datetime(2024, 2, 1, 3, 4, 5)),
    ),
    (
        loads.load_headlines,
        loads.HEADLINES,
        "00990101,a, b",
        (1, "00990101", "0099", "a, b"),
    ),
    (loads.load_grades, loads.GRADES, "s art absent", (1, "s", "art", None)),
    (loads.load_transcripts, loads.TRANSCRIPTS, "s:;", (1, "s", [])),
]


@pytest.mark.parametrize("load, table, line, row", LOAD_CASES)
def test_load_is_idempotent(spark, tmp_path, load, table, line, row):
    source = write_text_file(tmp_path / "in.txt", f"{line}\r\nnonsense\r\n")
    for _ in range(2):
        store = load(spark, source, str(tmp_path / "store"))
    assert collect_sorted(store.read(table)) == [row]
    assert collect_sorted(store.read(QUARANTINE)) == [(2, None, "nonsense")]


def test_sequence_numbers_increase_across_loads(spark, tmp_path):
    archive = make_df(spark, [(-3, "s art 70"), (2, "worse")], SCHEMAS["grade_lines"])
    archive.write.parquet(str(tmp_path / "4.parquet"))
    for name, text in {
        "1.txt": "s art 50\nbad\n",
        "2.txt": "",
        "3.txt": "s art 60\nbad\n",
    }.items():
        write_text_file(tmp_path / name, text)
    for input_path in sorted(tmp_path.iterdir()):
        store = loads.load_grades(spark, str(input_path), str(tmp_path / "store"))

    exports.export_table(spark, store.path, "grades", str(tmp_path / "out"))

    expected = [(1, "s", "art", 50), (3, "s", "art", 60), (5, "s", "art", 70)]
    assert collect_sorted(store.read(loads.GRADES)) == expected
    assert collect_sorted(spark.read.parquet(str(tmp_path / "out"))) == expected
    assert collect_sorted(store.read(QUARANTINE).drop("side")) == [
        (2, "bad"),
        (4, "bad"),
        (10, "worse"),
    ]


def test_store_rejects_changed_stopwords_but_allows_reordering(spark, tmp_path):
    def merge(name, stopwords):
        source = write_text_file(tmp_path / f"{name}.txt", "2001,a b")
        stopwords_path = write_text_file(tmp_path / f"stop{name}.txt", stopwords)
        return merges.merge_term_counts(
            spark, source, str(tmp_path / "store"), stopwords_path
        )

    merge(1, "a the")
    assert collect_sorted(
        merge(2, "the\na a").read(terms.TERM_COUNTS).select("term", "tf")
    ) == [("b", 2)]
    with pytest.raises(ValueError, match="stopwords"):
        merge(3, "b the")


def test_loads_only_new_files_from_directory(spark, tmp_path):
    for name, line in [("day [1].txt", "20200101,a"), ("day {2}%20.txt", "20210101,b")]:
        write_text_file(tmp_path / "in" / name, line)
        store = loads.load_headlines(
            spark, str(tmp_path / "in"), str(tmp_path / "store")
        )
    assert collect_sorted(store.read(loads.HEADLINES).select("headline")) == [
        ("a",),
        ("b",),
    ]
    partitions = sorted(
        path.name for path in (tmp_path / "store" / "headlines").glob("*/period=*")
    )
    assert partitions == ["period=2020", "period=2021"]


def test_later_load_replaces_token_set(spark, tmp_path):
    write_text_file(tmp_path / "1" / "a.txt", "7 a\r\n007 c b c\r\n")
    write_text_file(tmp_path / "2" / "a.txt", "7 z\nx y\n")
    args = (spark, str(tmp_path / "1"), str(tmp_path / "2"), str(tmp_path / "store"))
    loads.load_token_sets(*args)
    write_text_file(tmp_path / "2" / "b.txt", "7 y\n")

    for _ in range(2):
        store = loads.load_token_sets(*args)

    records = store.read(loads.TOKEN_SETS).drop("line_no")
    assert collect_sorted(records) == [(1, 7, ["b", "c"]), (2, 7, ["y"])]
    assert collect_sorted(store.read(QUARANTINE)) == [(2, 2, "x y")]


def test_retrying_failed_merge_does_not_double_count(spark, tmp_path, monkeypatch):
    history = make_df(
        spark, [("u", "a"), ("u", "b"), ("v", "a")], "user_id string, loc_id string"
    )
    write_text_file(tmp_path / "in" / "1.txt", "u,a,t\n")
    add_visits = visits.add_visits

    def merge():
        paths = str(tmp_path / "in"), str(tmp_path / "store")
        return merges.merge_checkin_counts(spark, *paths, history=history)

    def add_and_fail(commit, checkins):
        add_visits(commit, checkins)
        raise OSError("cut off")

    merge()
    write_text_file(tmp_path / "in" / "2.txt", "u,c,t\n")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="cut off"):
        patch.setattr(visits, "add_visits", add_and_fail)
        merge()
    merge()

    assert collect_sorted(merge().read(visits.VISIT_COUNTS)) == [
        ("u", "a", 1, 2, 0.5),
        ("u", "b", 1, 1, 0.25),
        ("u", "c", 0, 1, 0.25),
        ("v", "a", 1, 1, 1.0),
    ]


def test_new_terms_and_years_update_weights_of_unchanged_years(spark, tmp_path):
    stopwords = write_text_file(tmp_path / "stop.txt", "the")

    def merge_and_get_weights(name, text):
        source = write_text_file(tmp_path / name, text)
        store = merges.merge_term_counts(
            spark, source, str(tmp_path / "store"), stopwords
        )
        rows = store.read(terms.TERM_COUNTS).collect()
        return {row.period + row.term: row.weight for row in rows}

    assert merge_and_get_weights("1.txt", "2001,a\n2002,b") == {
        "2001a": 0.30103,
        "2002b": 0.30103,
    }
    assert merge_and_get_weights("2.txt", "2002,a") == {
        "2001a": 0,
        "2002a": 0,
        "2002b": 0.30103,
    }
    assert merge_and_get_weights("3.txt", "2003,the") == {
        "2001a": 0.176091,
        "2002a": 0.176091,
        "2002b": 0.477121,
    }


def test_similar_pairs_reflect_updated_and_reverted_records(spark, tmp_path):
    right_path = write_text_file(tmp_path / "second.txt", "1 a b c\n2 a b c\n3 x y")

    def refresh_and_get_pairs(name, text):
        left_path = write_text_file(tmp_path / name, text)
        store = merges.refresh_similar_pairs(
            spark, left_path, right_path, 0.6, str(tmp_path / "store")
        )
        return collect_sorted(store.read(pairs.SIMILAR_PAIRS))

    first_record_pairs = [(1, 1, 1.0), (1, 2, 1.0)]
    assert refresh_and_get_pairs("1.txt", "1 a b c\n2 x y") == [
        *first_record_pairs,
        (2, 3, 1.0),
    ]
    assert refresh_and_get_pairs("2.txt", "1\n2 x y new") == [(2, 3, 0.666667)]
    assert refresh_and_get_pairs("3.txt", "1 c b a\n2 new y x") == [
        *first_record_pairs,
        (2, 3, 0.666667),
    ]


@pytest.fixture
def refresh(spark, tmp_path):
    """Provide a function that ingests a ``{(side, rid): tokens}`` batch and returns the store."""

    def ingest_batch(name, records):
        paths = []
        for side in (1, 2):
            lines = [
                " ".join([str(rid), *tokens])
                for (s, rid), tokens in records.items()
                if s == side
            ]
            paths.append(
                write_text_file(tmp_path / f"{name}-{side}.txt", "\n".join(lines))
            )
        return merges.refresh_similar_pairs(spark, *paths, 0.6, str(tmp_path / "store"))

    return ingest_batch


def test_newly_frequent_token_is_excluded_from_candidate_join(refresh, monkeypatch):
    join_row_counts = []
    tiled_join = prefixes.tiled_join

    def counting_join(*args):
        joined = tiled_join(*args)
        join_row_counts.append(joined.count())
        return joined

    monkeypatch.setattr(prefixes, "tiled_join", counting_join)
    keys = list(product((1, 2), range(2000)))
    records = {
        (side, rid): [f"t{side}-{rid}-{n}" for n in range(8)] for side, rid in keys
    }
    refresh("first", records | {(1, 9999): ["once-rare"]})
    store = refresh(
        "second",
        {key: [*tokens, "new", "once-rare"] for key, tokens in records.items()},
    )

    assert sum(join_row_counts) < len(keys)
    assert store.read(pairs.SETS).count() == len(keys) + 1
    assert store.read(pairs.POSTINGS).count() == 5 * len(keys) + 1


def test_pairs_match_brute_force_after_each_batch_with_token_drift(
    refresh, monkeypatch
):
    monkeypatch.setattr(pairs, "OUTGROWN", 1)
    rng, records = random.Random(0), {}
    for day in range(3):
        vocabulary = [f"t{n}" for n in range(3 * day, 3 * day + 9)]
        keys = rng.sample(list(product((1, 2), range(60))), 50)
        batch = {key: rng.sample(vocabulary, rng.randrange(7)) for key in keys}
        store = refresh(day, batch)
        records |= batch
        scored_pairs = [
            (left[1], right[1], jaccard(records[left], records[right]))
            for left, right in product(sorted(records), repeat=2)
            if left[0] < right[0]
        ]
        assert collect_sorted(store.read(pairs.SIMILAR_PAIRS)) == [
            row for row in scored_pairs if row[2] >= 0.6
        ]
        active_sets = {
            (side, frozenset(tokens)) for (side, _), tokens in records.items() if tokens
        }
        assert store.read(pairs.POSTINGS).filter("pos = 1").count() == len(active_sets)


def test_large_batch_skips_bucket_pruning_and_tiles_only_heavily_duplicated_sets(
    refresh, monkeypatch
):
    def make_matching_records(sides, rids):
        return {key: [f"t{key[1]}"] for key in product(sides, rids)}

    join_row_counts = count_join_rows(monkeypatch, pairs)
    duplicate_rids = range(100, 100 + pairs.FEW_COPIES)
    refresh(
        "first",
        make_matching_records([1], range(1, 40))
        | make_matching_records([2], range(40)),
    )
    assert join_row_counts == []

    # Record 0's stored set crosses the duplicate threshold in the same batch as its first match.
    with monkeypatch.context() as patch:
        patch.setattr(F, "collect_set", lambda _: pytest.fail("buckets were sought"))
        store = refresh(
            "second",
            make_matching_records([1], [0])
            | {(2, rid): ["t0"] for rid in duplicate_rids},
        )

    expected = [(rid, rid, 1) for rid in range(40)] + [
        (0, rid, 1) for rid in duplicate_rids
    ]
    assert collect_sorted(store.read(pairs.SIMILAR_PAIRS)) == sorted(expected)
    assert join_row_counts == [1, len(duplicate_rids) + 1]


def test_failed_concurrent_write_aborts_commit(spark, tmp_path):
    def write_invalid_schema(commit, _):
        with pairs._concurrent_writes(commit) as write:
            write(pairs.RECORDS, spark.range(1))

    store = Store(spark, str(tmp_path / "store"))
    with pytest.raises(AnalysisException):
        store.apply_once({"first": 0}, write_invalid_schema)
    assert store.tables() == {}


def test_invalid_grade_update_is_quarantined_and_not_applied(spark, tmp_path):
    history = make_df(
        spark, [(900, "s", "art", 50.0), (901, "s", "law", 60.0)], SCHEMAS["grades"]
    )
    source = write_text_file(
        tmp_path / "in.txt", "s art 70\ns art 55\ns law absent\nt art 1\nt"
    )
    for _ in range(2):
        store = merges.upsert_grades(
            spark, source, str(tmp_path / "store"), history=history
        )
    assert collect_sorted(
        grades.get_grade_changes(store, since=merges.HISTORY_BATCH)
    ) == [
        ("s", "art", 50, 55, "updated"),
        ("s", "law", 60, 60, "unchanged"),
        ("t", "art", None, 1, "inserted"),
    ]
    assert collect_sorted(store.read(QUARANTINE).drop("side")) == [
        (3, "s law absent"),
        (5, "t"),
    ]


def test_history_is_rejected_after_incremental_batch(spark, tmp_path):
    paths = write_text_file(tmp_path / "in.txt", "s art 70"), str(tmp_path / "store")
    merges.upsert_grades(spark, *paths)
    with pytest.raises(ValueError, match="too late"):
        merges.upsert_grades(
            spark, *paths, history=make_df(spark, [], SCHEMAS["grades"])
        )
