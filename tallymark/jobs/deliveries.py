"""Exactly-once ingestion of files into a store.

Files are identified by path, so a file must not be modified after it is delivered. Line numbers
continue from one batch to the next, so they define a total order over a store's input.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from tallymark.incremental.quarantine import quarantine
from tallymark.runtime.files import list_files
from tallymark.sources import layouts
from tallymark.sources.lines import read_lines, read_side_lines
from tallymark.sources.store import Commit, Store

UpdateFn = Callable[[Commit, DataFrame], object]


def ingest_files(
    store: Store, path: str, line_format: layouts.Layout, update_fn: UpdateFn
) -> Store:
    """Apply ``update_fn`` to the parsed lines of new files, quarantine malformed ones and commit."""

    def process_batch(commit: Commit, new_paths: list[str]) -> None:
        lines = read_lines(
            store.spark, new_paths, numbered=True, after=commit.last_line
        )
        update_fn(commit, _parse_batch(commit, lines, line_format))

    store.apply_once(list_files(store.spark, path), process_batch)
    return store


def ingest_token_sets(
    store: Store, first_path: str, second_path: str, update_fn: UpdateFn
) -> Store:
    """Ingest two collections like :func:`ingest_files`, tagging each record with its ``side``."""
    files_by_side = {
        1: list_files(store.spark, first_path),
        2: list_files(store.spark, second_path),
    }

    def process_batch(commit: Commit, new_paths: list[str]) -> None:
        side_dfs = []
        for side, side_files in files_by_side.items():
            if paths := [path for path in new_paths if path in side_files]:
                side_dfs.append(
                    read_side_lines(store.spark, paths, side, after=commit.last_line)
                )
        lines = reduce(DataFrame.union, side_dfs)
        update_fn(commit, _parse_batch(commit, lines, layouts.TOKEN_SET))

    store.apply_once(files_by_side[1] | files_by_side[2], process_batch)
    return store


def _parse_batch(
    commit: Commit, lines: DataFrame, line_format: layouts.Layout
) -> DataFrame:
    """Return the parsed lines. The quarantine pass also records the highest line number."""
    observation = Observation()
    last_line = greatest(F.max("line_no"), lit(commit.last_line)).alias("last_line")
    quarantine(commit, lines.observe(observation, last_line), line_format)
    commit.last_line = observation.get["last_line"]
    return line_format.parse(lines, drop_malformed=True)
