"""Read and write a corpus as binary files of token ids, bit-packed at the minimum width for the vocabulary.

The output folder contains `shards/` (see `token_format` for the layout) and `manifest/`, a Parquet table
listing the shards in order. Each task attempt writes to unique file names and only shards in the
manifest are read, so orphaned files from a lost executor are ignored.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sokolens.llm import arrays
from sokolens.llm.documents import select_id_and_text
from sokolens.llm.token_format import Shard, write_shard
from sokolens.llm.tokenizer import DocumentTokenizer
from sokolens.session import ship_package
from sokolens.sources import files

_SHARD_INT_COLUMNS = (
    "task",
    "number",
    "first_doc_id",
    "last_doc_id",
    "n_documents",
    "n_tokens",
)
WRITTEN_SHARD_SCHEMA = pa.schema(
    {"file": pa.string()} | dict.fromkeys(_SHARD_INT_COLUMNS, pa.int64())
)


def _resolve_shard_dir(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri) + "/shards")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per `shard` (zero-based) with its `file`, document id range and `start` token offset."""
    return spark.read.parquet(f"{folder}/manifest")


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    blocks_per_shard: int = 128,
) -> DataFrame:
    """Tokenize the documents, append `end_id` to each, and write them in ascending `doc_id` order.

    Returns the manifest, and fails if the folder already has one. Each task holds one block (a few
    megabytes of text) in memory at a time.

    Null or empty text is encoded as just `end_id`. Null `doc_id` values sort first, duplicate rows
    are preserved, and ties on `doc_id` are broken by text hash. Empty input produces an empty
    manifest.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer = DocumentTokenizer.load(spark, tokenizer_path, end_id)
    bits = max(1, tokenizer.largest_id.bit_length())
    uri = files.full_uri(spark, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, shard_dir = _resolve_shard_dir(uri)
        partition_id = TaskContext.get().partitionId()
        blocks = tokenizer.encode(batches)
        for shard_index, first_block in enumerate(blocks):
            name = f"{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex}.bin"
            file_system.create_dir(shard_dir)
            with file_system.open_output_stream(f"{shard_dir}/{name}") as file:
                doc_ids, counts = write_shard(
                    file,
                    chain([first_block], islice(blocks, blocks_per_shard - 1)),
                    bits,
                )
            row = (
                name,
                partition_id,
                shard_index,
                doc_ids[0].as_py(),
                doc_ids[-1].as_py(),
                len(counts),
                counts.sum(),
            )
            yield pa.record_batch(
                [[value] for value in row], schema=WRITTEN_SHARD_SCHEMA
            )

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    window = Window.orderBy("task", "number")
    positions = {
        "shard": F.row_number().over(window) - 1,
        "start": F.sum("n_tokens").over(window) - F.col("n_tokens"),
    }
    manifest = sorted_docs.mapInArrow(
        write_partition, from_arrow_schema(WRITTEN_SHARD_SCHEMA)
    ).withColumns(positions)
    manifest.drop("task", "number").write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all stored documents, using one task per shard.

    The columns are `doc_id`, `start` (the token offset in the corpus), `n_tokens`, and `ids` as
    little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    uri = files.full_uri(spark, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, shard_dir = _resolve_shard_dir(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{shard_dir}/{entry['file']}") as file:
                shard = Shard(file)
                for block in shard.blocks():
                    ids, counts = (
                        shard.read(shard.starts[block.start], shard.starts[block.stop]),
                        shard.counts[block],
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": shard.doc_ids[block],
                            "start": entry["start"] + shard.starts[block],
                            "n_tokens": counts,
                            "ids": arrays.to_binary_array(ids, counts),
                        }
                    )

    manifest = read_manifest(spark, folder).select("shard", "file", "start")
    repartitioned = manifest.repartitionById(max(1, manifest.count()), "shard")
    return repartitioned.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_document(spark: SparkSession, folder: str, doc_id: int) -> np.ndarray:
    """Read only the token ids of the first document with `doc_id`. Raise `KeyError` if it is not found."""
    candidate_shards = read_manifest(spark, folder).where(
        F.col("last_doc_id") >= doc_id
    )
    file_system, shard_dir = _resolve_shard_dir(files.full_uri(spark, folder))
    for entry in candidate_shards.orderBy("shard").take(1):
        with file_system.open_input_file(f"{shard_dir}/{entry.file}") as file:
            shard = Shard(file)
            doc_index = pc.index(shard.doc_ids, doc_id).as_py()
            if doc_index >= 0:
                return shard.read(shard.starts[doc_index], shard.starts[doc_index + 1])
    raise KeyError(doc_id)
