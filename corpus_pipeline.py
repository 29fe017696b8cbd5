"""Convert raw documents to training tokens: filter by language, deduplicate, decontaminate, encode.

Each stage reads the previous stage's output and checkpoints its result as Parquet under
``spark.checkpoint.dir``, so losing an executor recomputes at most part of one stage. All stages
except the last preserve the input schema. Every stage supports empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitscope.llm.bpe import ByteBpe, encode_texts
from waitscope.llm.decontamination import decontaminate
from waitscope.llm.jaccard_join import drop_near_duplicates
from waitscope.llm.language_id import fit_language_model, keep_identified
from waitscope.llm.line_dedup import remove_repeated_blocks
from waitscope.llm.tables import held_out, spread, tokenizer_file
from waitscope.operators.checkpoints import new_work_folder
from waitscope.sources.tables import read_table


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the languages in the labelled training data.

    Texts that are null or contain no letters are dropped. A null ``lang`` alone is allowed.
    """
    return keep_identified(spread(docs), fit_language_model(docs.filter(~held_out(4))))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and update ``n_chars``.

    Documents left blank by the removal are dropped. Rows with no removed lines are unchanged.
    """
    metadata = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped_df = remove_repeated_blocks(docs.select(metadata, "doc_id", "text"))
    is_unchanged = F.col("n_removed_lines") == 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
        row = row.withField("n_chars", length)
    filtered_df = deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered_df.select(row.alias("row")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per group of exact or near duplicates, and drop duplicate rows."""
    return drop_near_duplicates(spread(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return decontaminate(spread(docs), read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add byte-level BPE ``ids`` and ``n_tokens``. Null and empty texts produce no tokens."""
    encoded_df = encode_texts(
        spread(docs), ByteBpe(tokenizer_file("byte_bpe_50k.json"))
    )
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    checkpoint_dir = new_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs
