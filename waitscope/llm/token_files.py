"""Compressed storage for a tokenized corpus, with random access to individual documents.

Texts are range-partitioned and sorted by id in one shuffle. Each task tokenizes its partition and
streams it into files in the ``seekable`` format. Readers use the manifest to find the files that
contain the requested documents, and decompress only the frames they need.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitscope.folders import qualify_path
from waitscope.llm.arrays import Ragged
from waitscope.llm.batches import (
    arrow_schema,
    chunk_by_size,
    limit_arrow_batch_size,
    share,
    sanitise_text,
)
from waitscope.llm.files import (
    repartition_files,
    open_new_file,
    read_manifest,
    write_manifest,
)
from waitscope.llm.library_tokenizer import batch_encoder, load_tokenizer
from waitscope.llm.seekable import TokenFileReader, TokenFileWriter
from waitscope.operators.sequences import with_running_totals
from waitscope.sources.file_access import open_file

_MANIFEST_SCHEMA = (
    "file string, part int, number int, n_tokens long, doc_ids array<long>"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, ids array<int>"

# Per-document overhead in a file's index and manifest row, expressed in tokens.
_TOKENS_PER_ENTRY = 64


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    frame_tokens: int = 1 << 16,
    file_tokens: int = 1 << 27,
) -> DataFrame:
    """Write each document's tokens followed by ``end_id``, sorted by id, and return the manifest.

    ``tokenizer_path`` is a JSON file for the ``tokenizers`` library, used without special tokens,
    truncation or padding. A null or empty text is written as just ``end_id``. Null ids sort first,
    rows with duplicate ids are all written in a deterministic order, and other columns are dropped.
    Documents are never split, so a frame or file may exceed its target size. Empty input produces
    an empty manifest. Writing to a previously written folder fails.
    """
    spark = documents.sparkSession
    tokenizer = load_tokenizer(tokenizer_path)
    if not 0 <= end_id < 1 << 31:
        raise ValueError("end_id must be a non-negative 32-bit integer")
    width = 2 if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else 4
    encoder = share(spark, batch_encoder(tokenizer))
    output_dir = qualify_path(spark, folder)
    schema = arrow_schema(_MANIFEST_SCHEMA)

    def encode_batch(batch: pa.RecordBatch) -> tuple[pa.Array, Ragged]:
        ids, offsets = encoder.value(batch["text"])
        terminated_ids = Ragged(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )
        return batch["doc_id"], terminated_ids

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_index, chunk in enumerate(
            chunk_by_size(map(encode_batch, batches), _estimate_batch_size, file_tokens)
        ):
            file_name, sink = open_new_file(output_dir, ".tokens.zst")
            entry = {
                "file": file_name,
                "number": file_index,
                "n_tokens": 0,
                "doc_ids": [],
            }
            with sink:
                writer = TokenFileWriter(sink, width, frame_tokens)
                for doc_ids, tokens in chunk:
                    writer.add(
                        np.ma.array(doc_ids.fill_null(0), mask=doc_ids.is_null()),
                        tokens,
                    )
                    entry["n_tokens"] += len(tokens.values)
                    entry["doc_ids"] += doc_ids.to_pylist()
                writer.finish()
            yield pa.RecordBatch.from_pylist([entry], schema)

    limit_arrow_batch_size(spark)
    sorted_docs = (
        documents.select(F.col("doc_id").cast("long"), sanitise_text().alias("text"))
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    manifest = sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA).withColumn(
        "part", F.spark_partition_id()
    )
    return write_manifest(manifest, output_dir)


def read_token_files(
    spark: SparkSession, folder: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``ids`` for all documents, or only those in ``requested_ids``.

    ``start`` is the document's token offset across all files in the folder. Requested ids are
    deduplicated, and null or unknown ids produce no rows. A checksum mismatch in any frame that is
    read fails the job.
    """
    input_dir = qualify_path(spark, folder)
    schema = arrow_schema(_DOCUMENT_SCHEMA)
    manifest = read_manifest(spark, input_dir)
    file_sizes = manifest.select(
        F.lit(0).alias("corpus"), "part", "number", "file", "n_tokens"
    )
    file_offsets = with_running_totals(
        file_sizes, ["corpus"], ["part", "number"], F.col("n_tokens")
    )
    if requested_ids is None:
        requests = file_offsets.withColumn("places", F.lit(None).cast("array<int>"))
    else:
        requests = (
            manifest.select("file", F.posexplode("doc_ids").alias("place", "doc_id"))
            .join(requested_ids.select("doc_id").distinct(), "doc_id", "left_semi")
            .groupBy("file")
            .agg(F.sort_array(F.collect_list("place")).alias("places"))
            .join(file_offsets, "file")
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for request in (row for batch in batches for row in batch.to_pylist()):
            with open_file(f"{input_dir}/{request['file']}") as stream:
                reader = TokenFileReader(stream)
                doc_indices = np.array(request["places"] or range(len(reader.doc_ids)))
                for frame_docs, tokens in reader.read(doc_indices):
                    start = request["below"] + reader.starts[frame_docs]
                    columns = [reader.doc_ids[frame_docs], start, tokens.to_lists()]
                    yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return repartition_files(requests.select("file", "below", "places")).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


def _estimate_batch_size(batch: tuple[pa.Array, Ragged]) -> int:
    doc_ids, tokens = batch
    return len(tokens.values) + _TOKENS_PER_ENTRY * len(doc_ids)
