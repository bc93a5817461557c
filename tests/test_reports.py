"""End-to-end tests for the report jobs, from text input to text output.

All input lines are synthetic, and the malformed ones are intentional.
"""

import gzip
import json
import random

import pytest

from tallymark.analyses.headlines import term_count_maps
from tallymark.jobs import reports
from tallymark.jobs.all_reports import ReportInputs, run_all_reports
from tallymark.runtime import files, scratch
from tallymark.sources.lines import read_lines
from tests.helpers import make_df, read_report_lines, write_text_file, collect_sorted

pytestmark = pytest.mark.usefixtures("many_partitions")

HEADLINES = (
    "20200105,flood flood warning for the coast\r\n"
    "20200611,flood  waters,rise\r\n"
    "20190302,warning for the farms\r\n"
    "20210101,for the"
)


def test_line_numbers_are_sequential_across_files_and_splits(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "500")
    lines = [f"line {n}" * (n % 3) for n in range(400)]
    write_text_file(tmp_path / "a.txt", "\r\n".join(lines[:50]) + "\r\n")
    write_text_file(tmp_path / "b.txt", "\n".join(lines[50:350]))
    (tmp_path / "c.txt.gz").write_bytes(
        gzip.compress("\n".join([*lines[350:], ""]).encode())
    )
    assert collect_sorted(read_lines(spark, str(tmp_path), numbered=True)) == list(
        enumerate(lines, 1)
    )


def test_line_numbers_are_stable_across_split_sizes_without_materializing(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.delattr(scratch, "TemporaryFolder")
    lines = [f"line {n}" for n in range(400)]
    numbered_df = read_lines(
        spark, write_text_file(tmp_path / "a.txt", "\n".join(lines)), numbered=True
    )
    configure("spark.sql.files.maxPartitionBytes", "300")
    assert collect_sorted(numbered_df) == list(enumerate(lines, 1))
    assert collect_sorted(numbered_df.filter("raw_line = 'line 250'")) == [
        (251, "line 250")
    ]


def test_read_lines_rejects_mixed_text_and_archive_inputs(spark):
    with pytest.raises(ValueError, match="archive"):
        read_lines(spark, ["in/day1.txt", "in/day2.parquet"])


def test_checkin_report(spark, tmp_path):
    lines = ["9,cafe,t", "10,cafe,", "7,cafe,1,2", "7,*,t", "7,*,t", 'q"\\,é\tx,t']
    source = write_text_file(tmp_path / "in.txt", "\r\n".join(lines))
    reports.checkin_probability(spark, source, str(tmp_path / "out"))
    assert read_report_lines(tmp_path / "out") == [
        '"*"\t"7,0.6666666666666666"',
        '"cafe"\t"10,1.0"',
        '"cafe"\t"9,1.0"',
        '"cafe"\t"7,0.3333333333333333"',
        '"é\\tx"\t"q\\"\\\\,1.0"',
    ]


def test_top_terms_report(spark, tmp_path):
    source = write_text_file(tmp_path / "in.txt", HEADLINES)
    stopwords = write_text_file(tmp_path / "stop.txt", "for\r\n the\tan\r\n")
    reports.top_terms(spark, source, str(tmp_path / "out"), stopwords, 3)
    assert read_report_lines(tmp_path / "out") == [
        "2019\tfarms,0.477121;warning,0.176091",
        "2020\tflood,0.954243;coast,0.477121;waters,rise,0.477121",
    ]


def test_term_count_report_includes_years_without_terms(spark, tmp_path):
    source = write_text_file(tmp_path / "in.txt", HEADLINES)
    stopwords = write_text_file(tmp_path / "stop.txt", "for the")
    reports.term_count_maps(spark, source, str(tmp_path / "out"), stopwords)
    assert [
        json.loads(line) for line in sorted(read_report_lines(tmp_path / "out"))
    ] == [
        {"period": "2019", "counts": {"farms": 1, "warning": 1}},
        {
            "period": "2020",
            "counts": {"coast": 1, "flood": 2, "warning": 1, "waters,rise": 1},
        },
        {"period": "2021", "counts": {}},
    ]


def test_year_with_millions_of_terms_produces_one_map(spark):
    headlines = spark.range(2_000_001).selectExpr(
        "'2020' AS pub_date", "string(id) AS headline"
    )
    maps = term_count_maps(headlines, make_df(spark, [], "term string"))
    assert collect_sorted(maps.selectExpr("period", "size(counts)")) == [
        ("2020", 2_000_001)
    ]


def test_similarity_report_sorts_numerically_and_keeps_last_line_per_id(
    spark, tmp_path
):
    left_path = write_text_file(
        tmp_path / "1.txt", "10 a b c \r\n9 x y\r\n009 a a b\r\n5\r\n"
    )
    right_path = write_text_file(tmp_path / "2.txt", "10\tb  a\n2 a b c d e\n5 \n7 x y")
    reports.jaccard_join(spark, left_path, right_path, 0.6, str(tmp_path / "out"))
    assert read_report_lines(tmp_path / "out") == [
        "(9,10)\t1.0",
        "(10,2)\t0.6",
        "(10,10)\t0.666667",
    ]


def test_rank_report(spark, tmp_path):
    write_text_file(tmp_path / "in" / "1.txt", "a art 90\r\nb art 90\r\nz law 9\r\n")
    write_text_file(
        tmp_path / "in" / "2.txt", "y law absent\na art 90.0\nc art 80\nx law 100\n"
    )
    reports.course_ranks(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert read_report_lines(tmp_path / "out") == [
        "a: art,1",
        "b: art,2",
        "z: law,2",
        "y: law,3",
        "a: art,1",
        "c: art,4",
        "x: law,1",
    ]


def test_report_preserves_order_across_part_files(spark, tmp_path):
    grades = random.Random(0).sample(range(500), 500)
    source = write_text_file(
        tmp_path / "in.txt", "".join(f"s{grade} art {grade}\n" for grade in grades)
    )
    reports.course_ranks(spark, source, str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("part-*"))) > 1
    assert read_report_lines(tmp_path / "out") == [
        f"s{grade}: art,{500 - grade}" for grade in grades
    ]


def test_average_report(spark, tmp_path):
    source = write_text_file(
        tmp_path / "in.txt", 'a:law,80;art,1; art,5;Z,NA\r\nb:law,85;;q"t,2\r\nc:'
    )
    reports.course_averages(spark, source, str(tmp_path / "out"))
    assert read_report_lines(tmp_path / "out") == [
        " art,5.0",
        "Z,",
        "art,1.0",
        "law,82.5",
        '"q""t",2.0',
    ]


JOBS = {
    reports.checkin_probability: lambda source, out: (source, out),
    reports.top_terms: lambda source, out: (source, out, source, 5),
    reports.term_count_maps: lambda source, out: (source, out, source),
    reports.jaccard_join: lambda source, out: (source, source, 0.5, out),
    reports.course_ranks: lambda source, out: (source, out),
    reports.course_averages: lambda source, out: (source, out),
}


@pytest.mark.parametrize("job", JOBS)
def test_malformed_line_fails_job_without_partial_output(spark, tmp_path, job):
    source = write_text_file(tmp_path / "in.txt", "nonsense\n")
    with pytest.raises(Exception, match="malformed line, expected .*: nonsense"):
        job(spark, *JOBS[job](source, str(tmp_path / "out")))
    assert [path.name for path in tmp_path.iterdir()] == ["in.txt"]


@pytest.mark.parametrize("job", JOBS)
def test_existing_output_raises_and_is_not_overwritten(spark, tmp_path, job):
    existing_file = write_text_file(tmp_path / "out" / "kept.txt", "kept")
    with pytest.raises(FileExistsError):
        job(spark, *JOBS[job](existing_file, str(tmp_path / "out")))
    assert [path.read_text() for path in (tmp_path / "out").iterdir()] == ["kept"]


def test_restart_reruns_only_incomplete_reports(spark, tmp_path, monkeypatch):
    contents = [
        "u,l,t\nu\n",
        HEADLINES,
        "for the",
        "1 a\n\n",
        "2 a\nx\n",
        "s c 1\n",
        "s:c,1;d,2\n",
    ]
    for name, text in zip(ReportInputs.names(), contents):
        write_text_file(tmp_path / "in" / name, text)
    inputs = ReportInputs.in_folder(str(tmp_path / "in"))
    out = tmp_path / "out"
    original_move = files.move

    def fail_on_jaccard_move(spark, source, destination):
        if destination.endswith("jaccard_join"):
            raise OSError("cut off")
        original_move(spark, source, destination)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="cut off"):
        patch.setattr(files, "move", fail_on_jaccard_move)
        run_all_reports(spark, inputs, str(out))
    assert not (out / "jaccard_join").exists()
    completed_files = sorted((out / "top_terms").iterdir())
    write_text_file(
        out / ".draft-abandoned" / "jaccard_join" / "part-0", "left by a killed run\n"
    )

    summary_df = run_all_reports(spark, inputs, str(out))

    assert sorted((out / "top_terms").iterdir()) == completed_files
    assert collect_sorted(summary_df) == [
        ("checkin_probability", 2, 1, 1),
        ("course_averages", 1, 0, 2),
        ("course_ranks", 1, 0, 1),
        ("jaccard_join", 4, 2, 1),
        ("term_count_maps", 4, 0, 3),
        ("top_terms", 4, 0, 2),
    ]
