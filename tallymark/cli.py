"""Command-line interface: ``python -m tallymark GROUP JOB ARGUMENTS``.

Each job's arguments are derived from its function signature and validated before Spark starts.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tallymark.jobs import exports, loads, merges, reports
from tallymark.jobs.all_reports import ReportInputs, run_all_reports
from tallymark.plans.catalog import standard_queries
from tallymark.runtime.files import require_absent
from tallymark.sources.store import Store
from tallymark.streaming import counts, streams
from tallymark.validation import require_positive_int, require_threshold


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    job = arguments.pop("job")
    builder = SparkSession.builder.appName(f"tallymark {job.__name__}")
    spark = builder.config("spark.ui.enabled", False).getOrCreate()
    if arguments.get("history"):
        arguments["history"] = spark.read.parquet(arguments["history"])
    try:
        result = job(spark, **arguments)
    except (AnalysisException, FileExistsError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if job in _COMMAND_GROUPS["stream"].values():
        result.awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all commands. Parsing stores the selected job function in ``job``."""
    parser = argparse.ArgumentParser(prog="tallymark")
    groups = parser.add_subparsers(required=True, metavar="GROUP")
    for group, jobs in _COMMAND_GROUPS.items():
        commands = groups.add_parser(group, help=", ".join(jobs))
        commands = commands.add_subparsers(required=True, metavar="JOB")
        for name, job in jobs.items():
            _add_job_parser(commands, name, job)
    _add_job_parser(groups, "query", standard_query)
    _add_job_parser(groups, "export", exports.export_table)
    _add_job_parser(groups, "probabilities", export_probabilities)
    _add_job_parser(groups, "compact", counts.compact_totals)
    return parser


def all_reports(
    spark: SparkSession,
    input_dir: str,
    output_path: str,
    *,
    k: int = 20,
    threshold: float = 0.6,
    stop_after: int | None = None,
) -> None:
    """Write all pending reports and print a summary of how the input lines were processed."""
    inputs = ReportInputs.in_folder(input_dir)
    options = {"k": k, "threshold": threshold, "stop_after": stop_after}
    run_all_reports(spark, inputs, output_path, **options).show(truncate=False)


def standard_query(
    spark: SparkSession, query: str, data_dir: str, output_path: str
) -> None:
    """Run a standard query over a data folder and write its rows as Parquet."""
    require_absent(spark, output_path)
    exports.write_parquet(standard_queries()[query](spark, data_dir), output_path)


def export_probabilities(
    spark: SparkSession, store_path: str, output_path: str
) -> None:
    """Write the current result of the check-in probability stream as Parquet."""
    store = Store(spark, store_path)
    if counts.VISITS.name not in store.tables():
        raise ValueError(
            f"{store_path} is not a store of the check-in probability stream"
        )
    exports.write_parquet(counts.read_visit_probabilities(store), output_path)


def _add_job_parser(subparsers: argparse.Action, name: str, job: Callable) -> None:
    summary = inspect.getdoc(job).splitlines()[0]
    parser = subparsers.add_parser(name, help=summary, description=summary)
    parser.set_defaults(job=job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        options = _ARGUMENTS[parameter.name]
        if parameter.kind is parameter.KEYWORD_ONLY:
            flag = "--" + parameter.name.replace("_", "-")
            parser.add_argument(flag, default=parameter.default, **options)
        else:
            parser.add_argument(parameter.name, **options)


def _make_argument_type(convert: Callable[[str], float]) -> Callable[[str], float]:
    def parse_argument(text: str) -> float:
        try:
            return convert(text)
        except ValueError as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return parse_argument


_COUNT_TYPE = _make_argument_type(
    lambda text: require_positive_int("the value", int(text))
)
_THRESHOLD_TYPE = _make_argument_type(lambda text: require_threshold(float(text)))

_ARGUMENTS = {
    "input_path": {"help": "text file, folder or glob, or a .parquet archive of lines"},
    "first_path": {"help": "the files of the first collection"},
    "second_path": {"help": "the files of the second collection"},
    "stopword_path": {"help": "text files of whitespace-separated stop words"},
    "input_dir": {"help": f"folder that holds {', '.join(ReportInputs.names())}"},
    "data_dir": {"help": "folder of Parquet tables"},
    "inbox": {"help": "folder into which finished files are moved"},
    "output_path": {"help": "folder to create"},
    "store_path": {"help": "folder of the stored tables"},
    "table": {"help": "name of a stored table"},
    "query": {
        "choices": list(standard_queries()),
        "metavar": "query",
        "help": "%(choices)s",
    },
    "k": {"type": _COUNT_TYPE, "help": "how many to keep per group"},
    "threshold": {
        "type": _THRESHOLD_TYPE,
        "help": "least Jaccard similarity of a match",
    },
    "stop_after": {"type": _COUNT_TYPE, "help": "stop after this many reports"},
    "drop_malformed": {
        "action": "store_true",
        "help": "drop malformed lines instead of failing",
    },
    "history": {"help": "Parquet table of earlier input with which a new store starts"},
    "every": {
        "help": "polling interval such as '5 minutes'; by default, stop when caught up"
    },
}

_COMMAND_GROUPS = {
    "report": {
        "checkin-probability": reports.checkin_probability,
        "top-terms": reports.top_terms,
        "term-count-maps": reports.term_count_maps,
        "jaccard-join": reports.jaccard_join,
        "course-ranks": reports.course_ranks,
        "course-averages": reports.course_averages,
        "all": all_reports,
    },
    "load": {
        "checkins": loads.load_checkins,
        "headlines": loads.load_headlines,
        "token-sets": loads.load_token_sets,
        "grades": loads.load_grades,
        "transcripts": loads.load_transcripts,
    },
    "merge": {
        "checkin-counts": merges.merge_checkin_counts,
        "term-counts": merges.merge_term_counts,
        "similar-pairs": merges.refresh_similar_pairs,
        "grades": merges.upsert_grades,
    },
    "stream": {
        "checkin-probability": streams.checkin_probability,
        "checkin-dedup": streams.checkin_dedup,
        "hourly-visits": streams.hourly_visits,
        "user-outings": streams.user_outings,
        "top-terms": streams.top_terms,
        "jaccard-join": streams.jaccard_join,
        "course-averages": streams.course_averages,
        "course-leaders": streams.course_leaders,
    },
}
