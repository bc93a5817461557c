"""Line formats of the input files, with their validation patterns and parsers."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substring,
    substring_index,
    transform,
)

from tallymark.functions.dates import parse_time
from tallymark.functions.numbers import DECIMAL_PATTERN, parse_decimal
from tallymark.functions.sets import to_sorted_set
from tallymark.functions.text import fields


@dataclass(frozen=True)
class Layout:
    """A line format: ``pattern`` validates a line and ``columns`` parses it into columns."""

    description: str
    pattern: str
    columns: Callable[[Column], dict[str, Column]]

    def well_formed(self) -> Column:
        """Return a predicate that is true where ``raw_line`` matches this format."""
        return col("raw_line").rlike(self.pattern)

    def parse(self, lines: DataFrame, *, drop_malformed: bool = False) -> DataFrame:
        """Add the parsed columns. Malformed lines fail the job unless ``drop_malformed`` is set."""
        line = col("raw_line")
        predicate = self.well_formed()
        if not drop_malformed:
            error_message = concat(
                lit(f"malformed line, expected '{self.description}': "), line
            )
            predicate = assert_true(predicate, error_message).isNull()
        return lines.filter(predicate).withColumns(self.columns(line))

    def malformed(self, lines: DataFrame) -> DataFrame:
        """Return the malformed lines that :meth:`parse` would drop."""
        return lines.filter(~self.well_formed())


def _parse_checkin(line: Column) -> dict[str, Column]:
    time_text = get(split(line, ",", 3), 2)
    return {
        "user_id": substring_index(line, ",", 1),
        "loc_id": substring_index(substring_index(line, ",", 2), ",", -1),
        "time_text": time_text,
        "check_in_time": parse_time(time_text),
    }


def _parse_headline(line: Column) -> dict[str, Column]:
    return {
        "pub_date": substring_index(line, ",", 1),
        "period": substring(line, 1, 4),
        "headline": get(split(line, ",", 2), 1),
    }


def _parse_token_set(line: Column) -> dict[str, Column]:
    id_pattern = r"\A\s*([0-9]+)"
    return {
        "rid": regexp_extract(line, id_pattern, 1).try_cast("bigint"),
        "tokens": to_sorted_set(fields(regexp_replace(line, id_pattern, ""))),
    }


def _parse_grade(line: Column) -> dict[str, Column]:
    parts = split(line, " ", 4)
    return {
        "student": get(parts, 0),
        "course": get(parts, 1),
        "grade": parse_decimal(get(parts, 2)),
    }


def _parse_transcript(line: Column) -> dict[str, Column]:
    def parse_entry(entry: Column) -> Column:
        course = get(entry, 0)
        grade = parse_decimal(get(entry, 1))
        return struct(course.alias("course"), grade.alias("grade"))

    parts = split(line, ":", 2)
    entries = transform(split(get(parts, 1), ";"), lambda text: split(text, ",", 3))
    entries_with_course = F.filter(entries, lambda entry: get(entry, 0) != "")
    return {
        "student": get(parts, 0),
        "grades": transform(entries_with_course, parse_entry),
    }


CHECKIN = Layout("user,location,time", r"\A[^,]*,[^,]*,", _parse_checkin)
HEADLINE = Layout("yyyyMMdd,word word ...", r"\A[0-9]{4}[^,]*,", _parse_headline)
TOKEN_SET = Layout("id token token ...", r"\A\s*[0-9]{1,18}(?:\s|\z)", _parse_token_set)
GRADE = Layout("student course grade", r"\A[^ ]+ [^ ]+ ", _parse_grade)
NUMERIC_GRADE = Layout(
    "student course number", rf"{GRADE.pattern}{DECIMAL_PATTERN}(?: |\z)", _parse_grade
)
TRANSCRIPT = Layout("student:course,grade;course,grade ...", ":", _parse_transcript)
