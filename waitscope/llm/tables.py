"""Helpers for reading corpus tables, selecting held-out folds and locating public tokenizers."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitscope.sources.tables import read_table

_SMALL_BYTES_PER_CORE = 4 << 20


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table of documents or pages, repartitioning it if needed to use all cores."""
    return spread(read_table(spark, data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a table across all cores if it is too small to yield enough input splits."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(parallelism)
        if size_bytes < parallelism * _SMALL_BYTES_PER_CORE
        else df
    )


def held_out(n_folds: int, fold: int = 2) -> Column:
    """Return a predicate for documents in the held-out fold. It is false for a null ``doc_id``."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def tokenizer_file(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
