"""All six reports from one call that can be stopped and started again."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from tallymark.jobs import reports
from tallymark.runtime import files
from tallymark.runtime.scratch import scratch_scope
from tallymark.sources import layouts
from tallymark.sources.lines import read_lines
from tallymark.validation import require_positive_int, require_threshold


@dataclass(frozen=True)
class ReportInputs:
    """Where the raw files are."""

    checkins: str
    headlines: str
    stopwords: str
    first_token_sets: str
    second_token_sets: str
    grades: str
    transcripts: str

    @classmethod
    def names(cls) -> list[str]:
        """The names of the inputs."""
        return [field.name for field in fields(cls)]

    @classmethod
    def in_folder(cls, folder: str) -> "ReportInputs":
        """The inputs of a folder that has a file or folder under each of :meth:`names`."""
        return cls(*[f"{folder}/{name}" for name in cls.names()])


@dataclass(frozen=True)
class _Report:
    name: str
    layout: layouts.Layout
    input_paths: tuple[str, ...]
    write: Callable[..., DataFrame]


def run_all_reports(
    spark: SparkSession,
    inputs: ReportInputs,
    output_dir: str,
    *,
    k: int = 20,
    threshold: float = 0.6,
    stop_after: int | None = None,
) -> DataFrame:
    """Write each report that is not finished yet to its own folder, dropping malformed lines.

    A report is drafted out of sight and appears whole, so a run that was cut off leaves nothing
    that passes for a report. ``stop_after`` ends the run after that many reports, to fit the work
    into several time slots. The result accounts for the lines of every finished report:
    ``job, lines_read, lines_dropped, lines_written``.
    """
    if stop_after is not None:
        require_positive_int("stop_after", stop_after)
    planned = _plan_reports(
        spark, inputs, require_positive_int("k", k), require_threshold(threshold)
    )

    def folder(report: _Report) -> str:
        return f"{output_dir}/{report.name}"

    def finished(report: _Report) -> bool:
        return files.exists(spark, f"{folder(report)}/_SUCCESS")

    def write(report: _Report) -> None:
        with scratch_scope():
            report.write(output_path=folder(report))

    pending = [report for report in planned if not finished(report)][:stop_after]
    # Side by side, one report's stages fill the cores that another's last tasks leave idle.
    with ThreadPoolExecutor(len(planned)) as pool:
        runs = [
            pool.submit(inheritable_thread_target(spark)(write), report)
            for report in pending
        ]
    for run in runs:
        run.result()
    accounts = [
        _build_audit_summary(spark, report, folder(report))
        for report in planned
        if finished(report)
    ]
    return reduce(DataFrame.union, accounts)


def _plan_reports(
    spark: SparkSession, inputs: ReportInputs, k: int, threshold: float
) -> list[_Report]:
    def report(
        job: Callable, layout: layouts.Layout, *paths: str, **options: object
    ) -> _Report:
        write = partial(job, spark, *paths, drop_malformed=True, **options)
        return _Report(job.__name__, layout, paths, write)

    headlines = (layouts.HEADLINE, inputs.headlines)
    token_sets = (layouts.TOKEN_SET, inputs.first_token_sets, inputs.second_token_sets)
    return [
        report(reports.checkin_probability, layouts.CHECKIN, inputs.checkins),
        report(reports.top_terms, *headlines, stopword_path=inputs.stopwords, k=k),
        report(reports.term_count_maps, *headlines, stopword_path=inputs.stopwords),
        report(reports.jaccard_join, *token_sets, threshold=threshold),
        report(reports.course_ranks, layouts.GRADE, inputs.grades),
        report(reports.course_averages, layouts.TRANSCRIPT, inputs.transcripts),
    ]


def _build_audit_summary(
    spark: SparkSession, report: _Report, folder: str
) -> DataFrame:
    # One archive may hold both token-set collections; its lines count once.
    sources = [
        read_lines(spark, path).select("raw_line") for path in set(report.input_paths)
    ]
    written = spark.read.text(folder).agg(count("*")).scalar()
    counts = reduce(DataFrame.union, sources).agg(
        count("*").alias("lines_read"),
        count_if(~report.layout.well_formed()).alias("lines_dropped"),
    )
    return counts.select(
        lit(report.name).alias("job"), "*", written.alias("lines_written")
    )
