"""Backfill a streaming job from a table of historical data."""

import json
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from tallymark.runtime import files
from tallymark.validation import require_positive_int


def backfill(
    df: DataFrame,
    order_col: Column,
    inbox: str,
    start_query: Callable[[], StreamingQuery],
    instalments: int,
) -> None:
    """Feed ``df`` to a stream in batches, split into ascending ranges of numeric ``order_col``.

    Each batch is written to ``inbox``, as text if ``df`` holds raw lines and otherwise as Parquet.
    The query then runs until it has processed all available data, which bounds the batch size
    and keeps the ranges in order. Rerunning an interrupted backfill resumes where it stopped.
    """
    require_positive_int("instalments", instalments)
    spark = df.sparkSession
    boundaries = _get_or_create_boundaries(
        df, order_col, f"{inbox}/_backfill", instalments
    )
    predicates = [
        lit(True),
        *[order_col >= boundary for boundary in boundaries],
        lit(False),
    ]
    for batch_index, (gte_lower, gte_upper) in enumerate(pairwise(predicates)):
        batch_dir = f"{inbox}/backfill-{batch_index}"
        if not files.exists(spark, batch_dir):
            _write_batch(df.filter(gte_lower & ~gte_upper), batch_dir)
        start_query().awaitTermination()


def _get_or_create_boundaries(
    df: DataFrame, order_col: Column, metadata_dir: str, instalments: int
) -> list[float]:
    """Return the batch boundaries, persisted because approximate quantiles can vary across runs."""
    spark = df.sparkSession
    if not files.exists(spark, metadata_dir):
        fractions = [i / instalments for i in range(instalments)]
        quantiles = (
            df.agg(percentile_approx(order_col, fractions, 100)).first()[0] or []
        )
        with files.publishing(spark, metadata_dir) as staging_path:
            files.write_text_file(
                spark,
                f"{staging_path}/cuts.json",
                json.dumps(sorted(set(quantiles))[1:]),
            )
    return json.loads(files.read_text_file(spark, f"{metadata_dir}/cuts.json"))


def _write_batch(df: DataFrame, batch_dir: str) -> None:
    with files.publishing(df.sparkSession, batch_dir) as staging_path:
        if "raw_line" in df.columns:
            df.select("raw_line").write.text(staging_path)
        else:
            df.write.parquet(staging_path)
