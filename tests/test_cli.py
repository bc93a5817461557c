"""Tests for the command-line interface.

All input lines are synthetic, and the malformed ones are intentional.
"""

import pytest

from tallymark.cli import main
from tests.helpers import read_report_lines, write_text_file, collect_sorted


@pytest.mark.parametrize(
    "command",
    [
        "",
        "report top-terms in out stop",
        "report top-terms in out stop 0",
        "report top-terms in out stop 2.5",
        "report jaccard-join one two out",
        "report jaccard-join one two 0 out",
        "report jaccard-join one two 1.5 out",
        "report jaccard-join one two nan out",
        "report course-ranks in",
        "report course-averages in out extra",
        "query no_such_query data out",
    ],
)
def test_rejects_invalid_arguments(command):
    with pytest.raises(SystemExit) as exc_info:
        main(command.split())
    assert exc_info.value.code == 2


def test_report_does_not_overwrite_existing_output(spark, tmp_path, capsys):
    source = write_text_file(tmp_path / "in.txt", "s:art,1\nnonsense")
    command = [
        "report",
        "course-averages",
        source,
        str(tmp_path / "out"),
        "--drop-malformed",
    ]
    main(command)
    with pytest.raises(SystemExit):
        main(command)
    assert "already exists" in capsys.readouterr().err
    assert read_report_lines(tmp_path / "out") == ["art,1.0"]


def test_exports_streaming_table(spark, tmp_path):
    write_text_file(tmp_path / "inbox" / "1.txt", "s:art,1;art,2")
    main(
        ["stream", "course-averages", str(tmp_path / "inbox"), str(tmp_path / "store")]
    )
    main(["export", str(tmp_path / "store"), "course_averages", str(tmp_path / "out")])
    assert collect_sorted(spark.read.parquet(str(tmp_path / "out"))) == [
        ("art", 2, 3.0, 1.5)
    ]


def test_standard_query_writes_parquet(spark, tmp_path, odd_dir):
    main(["query", "marginal_counts", odd_dir, str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).filter("is_total").count() > 1
