"""A store's quarantine table for malformed input lines."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallymark.sources.layouts import Layout
from tallymark.sources.store import Commit, Table

# ``line_no`` is null for streamed lines; ``side`` is null for all inputs except token sets.
QUARANTINE = Table("quarantine", "line_no bigint, side int, raw_line string")


def quarantine(commit: Commit, lines: DataFrame, line_format: Layout) -> None:
    """Write malformed lines to the quarantine table."""
    commit.write(
        QUARANTINE,
        line_format.malformed(lines).to(StructType.fromDDL(QUARANTINE.schema)),
    )


def parse_or_quarantine(
    commit: Commit, lines: DataFrame, line_format: Layout
) -> DataFrame:
    """Quarantine malformed lines and return the parsed valid ones."""
    quarantine(commit, lines, line_format)
    return line_format.parse(lines, drop_malformed=True)
