"""Read and write a corpus as compact binary files of token ids, sorted by ascending ``doc_id``.

Ids are replaced by their corpus frequency rank, so the most frequent take a single byte when
encoded with :mod:`tallymark.llm.stream_vbyte`. All numbers are little-endian. Directory layout:

``ranks.bin``
    The 32-bit token id of each rank.
``tokens-*.bin``
    Blocks of whole documents. The files are in document order when sorted by name.
``index``
    A Parquet table of ``file, offset, size, n_tokens, start`` per block, where ``start`` is the
    number of tokens in all earlier blocks. It is written last. Files missing from the index are
    orphans of failed tasks and must be ignored.

A block consists of the magic bytes ``TMT1``; 32-bit document and token counts; a CRC-32 of the rest
of the block; a 64-bit id, a null flag byte (1 if the id is null) and a 32-bit length per document;
then the control bytes and the data bytes. The directory may be on any file system that both Spark
and PyArrow can access.
"""

import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from tallymark.llm import stream_vbyte
from tallymark.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    find_run_bounds,
)
from tallymark.llm.documents import select_id_and_text
from tallymark.llm.tasks import (
    Columns,
    Slices,
    map_partitions,
    map_slices,
    checkpoint_and_free_shuffles,
    sum_vectors,
)
from tallymark.llm.tokens import load_encoder, resolve_vocabulary_path
from tallymark.operators.joins import repartition_by_keys
from tallymark.operators.ranking import running_total
from tallymark.runtime.files import publishing, qualify_path
from tallymark.runtime.scratch import materialize, scratch_scope

MAGIC = b"TMT1"

_HEADER = struct.Struct("<4sIII")
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("length", "<u4")])


def write_token_files(
    docs: DataFrame, path: str, end_id: int, *, tokenizer_path: str | None = None
) -> None:
    """Write each document's token ids followed by ``end_id``, publishing only on completion.

    Each text is tokenized once. A null or empty text produces only ``end_id``. Rows with a null
    ``doc_id`` sort first, and ties on ``doc_id`` are broken by a hash of the text.
    """
    spark = docs.sparkSession
    vocab_path = resolve_vocabulary_path(tokenizer_path)
    n_ids = load_encoder(vocab_path).n_ids
    id_type = load_encoder(vocab_path).id_type

    def tokenize(batch: pa.RecordBatch) -> Columns:
        ids = to_binary_array(*load_encoder(vocab_path).encode(batch["text"], end_id))
        return {"doc_id": batch["doc_id"], "ids": ids}

    def count_tokens(batches: Slices) -> np.ndarray:
        id_arrays = (flatten_bytes(batch["ids"])[0].view(id_type) for batch in batches)
        return sum(
            (np.bincount(ids, minlength=n_ids) for ids in id_arrays), np.zeros(n_ids)
        )

    with publishing(spark, path) as staging_path, scratch_scope():
        sort_keys = ["doc_id", xxhash64("text")]
        sorted_docs = (
            select_id_and_text(docs)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        tokenized = map_slices(sorted_docs, tokenize, "doc_id long, ids binary")
        tokenized = checkpoint_and_free_shuffles(
            tokenized.withColumn("serial", monotonically_increasing_id())
        )
        rank_to_id = np.argsort(
            -sum_vectors(tokenized.select("ids"), count_tokens, n_ids), kind="stable"
        )

        output_uri = qualify_path(spark, staging_path)
        fs, root = _resolve_file_system(output_uri)
        fs.create_dir(root)
        with fs.open_output_stream(f"{root}/ranks.bin") as stream:
            stream.write(rank_to_id.astype("<u4").tobytes())
        blocks = materialize(
            _write_blocks(tokenized, output_uri, np.argsort(rank_to_id), id_type)
        )
        index = running_total(blocks, [], ["serial"], "n_tokens", "end")
        start = (col("end") - col("n_tokens")).alias("start")
        index.select("file", "offset", "size", "n_tokens", start).write.parquet(
            f"{staging_path}/index"
        )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` per document, with ``ids`` as little-endian uint32.

    ``start`` is the number of tokens in all earlier documents. A corrupt block fails the job.
    """
    input_uri = qualify_path(spark, path)

    def read_blocks(batches: Slices) -> Iterator[Columns]:
        fs, root = _resolve_file_system(input_uri)
        with fs.open_input_stream(f"{root}/ranks.bin") as stream:
            rank_to_id = np.frombuffer(stream.read(), "<u4")
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(posixpath.join(root, entry["file"])) as file:
                doc_ids, ranks, bounds = unpack_block(
                    file.read_at(entry["size"], entry["offset"])
                )
            yield {
                "doc_id": doc_ids,
                "start": entry["start"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": to_binary_array(rank_to_id.take(ranks), bounds),
            }

    index = repartition_by_keys(spark.read.parquet(f"{path}/index"), "start")
    return map_partitions(
        index, read_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )


def pack_block(doc_ids: pa.Array, ranks: np.ndarray, bounds: np.ndarray) -> bytes:
    """Serialize documents and their token ranks into one block."""
    documents = np.zeros(len(doc_ids), _DOCUMENT)
    documents["doc_id"] = doc_ids.fill_null(0)
    documents["is_null"] = doc_ids.is_null()
    documents["length"] = np.diff(bounds)
    body = b"".join([documents.tobytes(), *stream_vbyte.encode(ranks)])
    return _HEADER.pack(MAGIC, len(documents), len(ranks), zlib.crc32(body)) + body


def unpack_block(block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Validate a block from :func:`pack_block` and deserialize its ``doc_ids, ranks, bounds``."""
    magic, n_documents, n_ids, checksum = _HEADER.unpack_from(block.ljust(_HEADER.size))
    body = block[_HEADER.size :]
    if magic != MAGIC or checksum != zlib.crc32(body):
        raise ValueError("a block of token ids is damaged")
    documents = np.frombuffer(body, _DOCUMENT, n_documents)
    data_start = documents.nbytes + stream_vbyte.count_control_bytes(n_ids)
    ranks = stream_vbyte.decode(
        body[documents.nbytes : data_start], body[data_start:], n_ids
    )
    doc_ids = pa.array(documents["doc_id"].copy(), mask=documents["is_null"].copy())
    return doc_ids, ranks, lengths_to_bounds(documents["length"])


def _write_blocks(
    tokenized: DataFrame, output_uri: str, id_to_rank: np.ndarray, id_type: np.dtype
) -> DataFrame:
    """Write one file per contiguous run of documents in a task and return one row per block.

    Each task attempt uses unique file names, and only the rows of the successful attempt are
    added to the index.
    """
    id_to_rank = id_to_rank.astype(np.uint32)

    def split_contiguous_runs(batches: Slices) -> Slices:
        for batch in batches:
            run_bounds = find_run_bounds(
                batch["serial"].to_numpy() - np.arange(batch.num_rows)
            )
            yield from (
                batch[start:end] for start, end in zip(run_bounds, run_bounds[1:])
            )

    def write_partition(batches: Slices) -> Iterator[Columns]:
        fs, root = _resolve_file_system(output_uri)
        next_serial = None
        with ExitStack() as stack:
            for rows in split_contiguous_runs(batches):
                serial = rows["serial"][0].as_py()
                if serial != next_serial:
                    stack.close()
                    file_name = f"tokens-{serial:016x}-{uuid.uuid4().hex[:12]}.bin"
                    stream = stack.enter_context(
                        fs.open_output_stream(f"{root}/{file_name}")
                    )
                next_serial, offset = serial + rows.num_rows, stream.tell()
                data, bounds = flatten_bytes(rows["ids"])
                ranks = id_to_rank.take(data.view(id_type))
                size = stream.write(
                    pack_block(rows["doc_id"], ranks, bounds // id_type.itemsize)
                )
                entry = {
                    "serial": serial,
                    "file": file_name,
                    "offset": offset,
                    "size": size,
                }
                yield {key: [value] for key, value in entry.items()} | {
                    "n_tokens": [len(ranks)]
                }

    schema = "serial long, file string, offset long, size long, n_tokens long"
    return map_partitions(tokenized, write_partition, schema)


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop-style URI."""
    scheme = urlsplit(uri).scheme
    if scheme == "file":
        return LocalFileSystem(), str(Path(uri.removeprefix("file:")))
    return FileSystem.from_uri(
        uri.replace("s3a:", "s3:", 1) if scheme == "s3a" else uri
    )
