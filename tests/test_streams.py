"""Tests for the streaming jobs across micro-batches, including late data and restarts.

All input lines are synthetic, and the malformed ones are intentional.
"""

import random
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallymark import cli
from tallymark.analyses.headlines import top_terms
from tallymark.incremental import grades, pairs, visits
from tallymark.incremental.quarantine import QUARANTINE
from tallymark.operators import shortlists
from tallymark.sources.readers import read_stopwords
from tallymark.sources.store import Store
from tallymark.sources.tables import SCHEMAS
from tallymark.streaming import counts, streams
from tallymark.streaming.backfill import backfill
from tests.helpers import make_arrow_table, make_df, write_text_file, collect_sorted


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to the inbox, runs a job on them and returns its store."""
    inbox, file_ids = tmp_path / "inbox", count()
    inbox.mkdir()

    def ingest_batch(job, table, rows, *args):
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[table]), inbox / f"{next(file_ids)}.parquet"
        )
        job(spark, str(inbox), str(tmp_path / "store"), *args).awaitTermination()
        return Store(spark, str(tmp_path / "store"))

    return ingest_batch


def test_late_checkin_merges_sessions_across_year_boundary(deliver):
    def ingest_and_get_sessions(*rows):
        return collect_sorted(
            deliver(streams.user_outings, "checkins", rows).read(visits.OUTINGS)
        )

    early_ts = datetime(2022, 12, 31, 22)
    start_ts = datetime(2022, 12, 31, 23)
    middle_ts = datetime(2023, 1, 1)
    end_ts = datetime(2023, 1, 1, 1)
    after_gap_ts = datetime(2023, 1, 1, 2, 0, 1)
    separate_session = ("u", after_gap_ts, after_gap_ts, 1, 1)

    assert ingest_and_get_sessions(
        (1, "u", "a", start_ts), (2, "u", "a", end_ts), (3, "u", "c", after_gap_ts)
    ) == [
        ("u", start_ts, start_ts, 1, 1),
        ("u", end_ts, end_ts, 1, 1),
        separate_session,
    ]
    assert ingest_and_get_sessions((4, "u", "b", middle_ts)) == [
        ("u", start_ts, end_ts, 3, 2),
        separate_session,
    ]
    null_user_row = (6, None, "b", early_ts)
    assert ingest_and_get_sessions((5, "u", "b", early_ts), null_user_row) == [
        ("u", early_ts, end_ts, 4, 2),
        separate_session,
    ]
    assert ingest_and_get_sessions((7, "u", "d", end_ts)) == [
        ("u", early_ts, end_ts, 5, 3),
        separate_session,
    ]


def test_late_rows_update_earlier_hourly_window(deliver):
    hour = datetime(2022, 1, 1, 9)
    later_hour = datetime(2023, 6, 1)
    deliver(
        streams.hourly_visits,
        "checkins",
        [(1, "u", "a", hour), (2, "u", "a", later_hour)],
    )
    late_rows = [
        (3 + n, user, "a", hour.replace(minute=59))
        for n, user in enumerate(["u", "v", None])
    ]
    store = deliver(streams.hourly_visits, "checkins", late_rows)
    hourly_df = store.read(visits.HOURLY_VISITS).drop("month")
    assert collect_sorted(hourly_df) == [("a", hour, 4, 2), ("a", later_hour, 1, 1)]


def test_dedup_drops_duplicate_checkin_arriving_a_year_late(deliver):
    old_ts = datetime(2022, 1, 1)
    new_ts = datetime(2023, 1, 1)
    deliver(
        streams.checkin_dedup,
        "checkins",
        [(1, "u", "a", old_ts), (2, "u", "a", new_ts)],
    )
    store = deliver(
        streams.checkin_dedup,
        "checkins",
        [(3, "u", "a", old_ts), (4, "u", "b", old_ts)],
    )
    assert collect_sorted(store.read(visits.DISTINCT_CHECKINS).select("seq")) == [
        (1,),
        (2,),
        (4,),
    ]


def test_lowered_grade_promotes_next_student_into_top_k(deliver):
    def ingest_and_get_top_grades(*rows):
        store = deliver(streams.course_leaders, "grades", rows, 2)
        return collect_sorted(
            store.read(grades.COURSE_TOP_GRADES).drop("seq", "latest_seq")
        )

    initial_rows = [(1, "a", "art", 90.0), (2, "b", "art", 80.0), (3, "c", "art", 70.0)]
    assert ingest_and_get_top_grades(*initial_rows) == [
        ("art", "a", 90, 1),
        ("art", "b", 80, 2),
    ]
    expected = [("art", "b", 80, 1), ("art", "c", 70, 2)]
    assert ingest_and_get_top_grades((9, "a", "art", 10.0)) == expected
    assert (
        ingest_and_get_top_grades((5, "a", "art", 100.0), (10, "b", "art", None))
        == expected
    )


@contextmanager
def unreadable(store, table, needed="false"):
    """Temporarily corrupt a table's files, except in buckets with a row matching ``needed``."""
    table_dir = Path(store.path) / table.name
    needed_df = store.spark.read.parquet(str(table_dir)).filter(needed)
    needed_buckets = {f"bucket={row.bucket}" for row in needed_df.collect()}
    files = [
        file
        for file in table_dir.rglob("*.parquet")
        if file.parent.name not in needed_buckets
    ]
    original_contents = [file.read_bytes() for file in files]
    assert len(files) > 3
    for file in files:
        file.write_bytes(b"not Parquet")
    yield
    for file, content in zip(files, original_contents):
        file.write_bytes(content)


def test_new_grades_and_increased_top_grade_do_not_scan_history(deliver):
    history = [(n, f"s{n}", f"c{n % 40}", n / 4) for n in range(200)]
    store = deliver(streams.course_leaders, "grades", history, 2)
    batch = [
        (200, "new", "c0", 99.0),
        (201, "s120", "c0", 50.0),
        (202, "s0", "c0", -1.0),
    ]
    course_filter = "course = 'c0'"
    with unreadable(store, grades.COURSE_RESULTS), unreadable(
        store, grades.COURSE_TOP_GRADES, course_filter
    ):
        deliver(streams.course_leaders, "grades", batch, 2)
    top_grades = store.read(grades.COURSE_TOP_GRADES).filter(course_filter)
    assert collect_sorted(top_grades.select("rank", "student")) == [
        (1, "new"),
        (2, "s120"),
    ]


def test_large_user_batch_reads_no_stored_counts_and_writes_only_changed_rows(
    spark, tmp_path
):
    paths = str(tmp_path / "inbox"), str(tmp_path / "store")
    history = [f"u{n},a,t" for n in range(10_000)] + [
        f"bot,l{n},t" for n in range(4999)
    ]
    write_text_file(tmp_path / "inbox" / "1.txt", "\n".join(history))
    streams.checkin_probability(spark, *paths).awaitTermination()
    batch = [f"u{n},b,t" for n in range(999)] + ["bot,l0,t", "cut,short", "cut,short"]
    write_text_file(tmp_path / "inbox" / "2.txt", "\n".join(batch))

    store = Store(spark, paths[1])
    with unreadable(store, counts.VISITS), unreadable(store, counts.USER_TOTALS):
        query = streams.checkin_probability(spark, *paths)
        query.awaitTermination()

    [state_metrics] = query.lastProgress.stateOperators
    assert (state_metrics.numRowsUpdated, state_metrics.numRowsTotal) == (2000, 25_999)
    assert spark.read.parquet(f"{store.path}/visits/commit=2").count() == 1000
    assert (
        collect_sorted(store.read(QUARANTINE).select("raw_line"))
        == [("cut,short",)] * 2
    )
    probabilities = counts.read_visit_probabilities(store).filter(
        "user_id = 'u7' OR loc_id IN ('l0', 'l1')"
    )
    assert collect_sorted(probabilities) == [
        ("bot", "l0", 2, 0.0004),
        ("bot", "l1", 1, 0.0002),
        ("u7", "a", 1, 0.5),
        ("u7", "b", 1, 0.5),
    ]


@pytest.mark.parametrize("store_commits", [False, True])
def test_state_and_store_are_consistent_after_failure_between_commits(
    spark, tmp_path, monkeypatch, store_commits
):
    paths = (str(tmp_path / "inbox"), str(tmp_path / "store"))
    original_apply_once = Store.apply_once

    def failing_apply_once(*args):
        if store_commits:
            original_apply_once(*args)
        raise OSError("cut off")

    write_text_file(tmp_path / "inbox" / "1.txt", "u,a,t\nu,a,t\n,,")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="cut off"
    ):
        patch.setattr(Store, "apply_once", failing_apply_once)
        streams.checkin_probability(spark, *paths).awaitTermination()
    write_text_file(tmp_path / "inbox" / "2.txt", "u,a,t\nu,b,t")
    streams.checkin_probability(spark, *paths).awaitTermination()

    cli.main(["compact", paths[1]])
    cli.main(["probabilities", paths[1], str(tmp_path / "out")])
    assert Store(spark, paths[1]).read(counts.VISITS).count() == 3
    exported = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted(exported) == [
        ("", "", 1, 1.0),
        ("u", "a", 3, 0.75),
        ("u", "b", 1, 0.25),
    ]


def test_large_term_batch_with_score_drop_and_new_year_reads_no_stored_counts(
    deliver, tmp_path
):
    job_args = write_text_file(tmp_path / "stop.txt", "the"), 1
    history = [(n, f"200{n % 4}", f"w{n}") for n in range(1000, 9000)]
    store = deliver(streams.top_terms, "headlines", history, *job_args)
    batch = [(n, "2004", f"w{n}") for n in range(5000, 6000)] + [
        (1, "2001", "w1000 w8001")
    ]
    with unreadable(store, counts.YEARLY_COUNTS):
        deliver(streams.top_terms, "headlines", batch, *job_args)
    assert collect_sorted(store.read(counts.TOP_TERMS).drop("rank")) == [
        ("2000", "w1004", 0.69897),
        ("2001", "w8001", 1.39794),
        ("2002", "w1002", 0.69897),
        ("2003", "w1003", 0.69897),
        ("2004", "w5000", 0.39794),
    ]
    assert store.read(counts.SHORTLIST).count() < 300


def test_top_terms_match_batch_job_when_shortlist_is_exhausted(
    spark, deliver, tmp_path, monkeypatch
):
    monkeypatch.setattr(shortlists, "RESERVE", 0)
    rng = random.Random(0)
    all_rows = []
    stopwords = write_text_file(tmp_path / "stop.txt", "the")
    for years in (
        ["2001"],
        ["undated"],
        ["2001", "2002"],
        ["2002", "0003"],
        ["0003", "2001"],
    ):
        texts = [f"the w{rng.randrange(12)} w{rng.randrange(60)}" for _ in range(25)]
        rows = [(n, rng.choice(years), text) for n, text in enumerate(texts)]
        store = deliver(streams.top_terms, "headlines", rows, stopwords, 3)
        all_rows = all_rows + rows
        inputs = make_df(spark, all_rows, SCHEMAS["headlines"]), read_stopwords(
            spark, stopwords
        )
        assert collect_sorted(store.read(counts.TOP_TERMS)) == collect_sorted(
            top_terms(*inputs, k=3)
        )


def test_idf_changes_update_top_terms_for_earlier_years(deliver, tmp_path):
    stopwords = write_text_file(tmp_path / "stop.txt", "the")

    def ingest_and_get_top_terms(*headlines):
        rows = [(n, *headline) for n, headline in enumerate(headlines)]
        store = deliver(streams.top_terms, "headlines", rows, stopwords, 1)
        return collect_sorted(store.read(counts.TOP_TERMS).drop("rank"))

    first_batch = [*[("2001", "flood")] * 3, ("2001", "fire"), ("2002", "vote")]
    assert ingest_and_get_top_terms(*first_batch) == [
        ("2001", "flood", 0.90309),
        ("2002", "vote", 0.30103),
    ]
    after_shared_term = ingest_and_get_top_terms(("2002", "flood"))
    assert after_shared_term == [("2001", "fire", 0.30103), ("2002", "vote", 0.30103)]
    after_new_year = ingest_and_get_top_terms(("2003", "the"))
    assert after_new_year == [("2001", "flood", 0.528274), ("2002", "vote", 0.477121)]


def test_redelivered_records_do_not_append_duplicate_pairs(spark, deliver):
    left_record = (1, 1, ["a", "b"])
    right_record = (1, 2, ["b", "a", "c"])
    for rows in ([left_record], [right_record], [left_record, right_record]):
        store = deliver(streams.jaccard_join, "token_sets", rows, 0.6)
    appended = spark.read.parquet(f"{store.path}/{pairs.SIMILAR_PAIRS.name}")
    assert collect_sorted(appended.select("rid1", "rid2", "sim", "commit")) == [
        (1, 1, 0.666667, 2)
    ]


def test_replayed_batch_is_applied_exactly_once(spark, tmp_path, monkeypatch):
    write_text_file(tmp_path / "inbox" / "1.txt", "s:art,10;art,20\r\nno colon\r\n")
    paths = str(tmp_path / "inbox"), str(tmp_path / "store")
    original_apply_once = Store.apply_once

    def commit_and_fail(*args):
        original_apply_once(*args)
        raise OSError("cut off")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="cut off"
    ):
        patch.setattr(Store, "apply_once", commit_and_fail)
        streams.course_averages(spark, *paths).awaitTermination()
    write_text_file(tmp_path / "inbox" / "2.txt", "t:art,60;law,NA")
    streams.course_averages(spark, *paths).awaitTermination()

    store = Store(spark, paths[1])
    averages = store.read(grades.COURSE_AVERAGES)
    assert collect_sorted(averages) == [("art", 3, 90, 30), ("law", 0, None, None)]
    assert collect_sorted(store.read(QUARANTINE).select("raw_line")) == [("no colon",)]


def test_backfill_resumes_after_failure(spark, tmp_path):
    lines = make_df(
        spark, [(n, f"s:art,{n}") for n in range(9)], SCHEMAS["transcript_lines"]
    )
    inbox = str(tmp_path / "inbox")
    store_path = str(tmp_path / "store")
    start_counter = count()

    def start_query():
        if next(start_counter) == 1:
            raise OSError("cut off")
        return streams.course_averages(spark, inbox, store_path)

    with pytest.raises(OSError, match="cut off"):
        backfill(lines, lines.line_no, inbox, start_query, instalments=3)
    backfill(lines, lines.line_no, inbox, start_query, instalments=3)

    store = Store(spark, store_path)
    assert store.commits_of(grades.COURSE_AVERAGES) == [1, 2, 3]
    assert collect_sorted(store.read(grades.COURSE_AVERAGES)) == [("art", 9, 36, 4)]


def test_polling_stream_updates_results_after_each_file(spark, tmp_path):
    inbox = tmp_path / "inbox"
    store = Store(spark, str(tmp_path / "store"))
    inbox.mkdir()
    query = streams.checkin_probability(
        spark, str(inbox), store.path, every="100 milliseconds"
    )

    def ingest_and_get_probabilities(name, text):
        write_text_file(tmp_path / name, text)
        (tmp_path / name).rename(inbox / name)
        while not store.commits_of(counts.VISITS)[int(name) - 1 :]:
            query.processAllAvailable()
        return collect_sorted(
            counts.read_visit_probabilities(store).select("loc_id", "prob")
        )

    try:
        assert ingest_and_get_probabilities("1", "u,a,t\nnonsense\n") == [("a", 1.0)]
        assert ingest_and_get_probabilities("2", "u,b,t\n") == [("a", 0.5), ("b", 0.5)]
    finally:
        query.stop()
