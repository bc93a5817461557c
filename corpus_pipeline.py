"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages but the last preserve the ``documents`` schema.
Each text is processed in a single task regardless of length, using tens of bytes of memory per
input byte.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallymark.jobs.exports import write_parquet
from tallymark.llm.documents import read_documents
from tallymark.llm.importance import filter_resampled
from tallymark.llm.mixing import mix_documents
from tallymark.llm.near_duplicates import drop_near_duplicates
from tallymark.llm.packing import assemble_sequences, pack_documents
from tallymark.llm.queries import (
    SEQUENCE_END_ID,
    SEQUENCE_TOKENS,
    STANDARD_RECIPE,
    target_labels,
)
from tallymark.llm.repeats import remove_repeats
from tallymark.runtime.files import require_absent
from tallymark.runtime.scratch import IterationCheckpoints, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents similar to those labelled high-quality and non-toxic.

    Texts that are null or have no words are dropped. Duplicate rows are kept or dropped together,
    rows without an id are evaluated by their text, and extra columns are preserved. Empty input
    produces empty output.
    """
    return filter_resampled(docs, target_labels(spark, sf_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the single row with the smallest id in each cluster.

    Documents match at 80% similarity of their five-word shingles. Texts that are null or have no
    words never match. Null ids sort last, and a row hash breaks ties. The retained row keeps its
    extra columns. Empty input produces empty output.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 100 or more bytes that duplicate earlier text.

    Documents left with no text are dropped, but texts that were already null or empty are
    unchanged. Null ids sort last, and a text hash breaks ties between equal ids. Extra columns are
    preserved. Empty input produces empty output.
    """
    return remove_repeats(docs, width=100)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the domain, language and source weights.

    The last document of each leaf in the mixture is truncated to the leaf's token budget. A null
    text counts as one token, and a null language or source forms its own branch. Duplicate rows are
    sampled individually and keep their own extra columns. Empty input produces empty output.
    """
    return mix_documents(docs, STANDARD_RECIPE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, into chunks with their sequence positions.

    A null or empty text yields only the end token id, and a very long text is split into multiple
    chunks. Extra columns are dropped. Empty input produces empty output.
    """
    return pack_documents(docs, SEQUENCE_TOKENS, SEQUENCE_END_ID)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = read_documents(spark, sf_dir)
    checkpoints = IterationCheckpoints()
    for _, stage in STAGES:
        with scratch_scope():
            docs = checkpoints.store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a data folder and write one Parquet row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_path", help="folder to create")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("tallymark corpus pipeline")
    spark = builder.config("spark.ui.enabled", False).getOrCreate()
    require_absent(spark, args.output_path)
    write_parquet(assemble_sequences(run(spark, args.data_dir)), args.output_path)


if __name__ == "__main__":
    main()
