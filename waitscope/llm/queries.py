"""Predefined queries that each apply one operator, with standard settings, to a whole table."""

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitscope.llm.arrays import Ragged
from waitscope.llm.batches import with_arrow_columns
from waitscope.llm.bpe import ByteBpe, decode_ids, encode_texts
from waitscope.llm.decontamination import find_leaks
from waitscope.llm.jaccard_join import jaccard_join
from waitscope.llm.language_id import fit_language_model, identify_language
from waitscope.llm.line_dedup import remove_repeated_blocks
from waitscope.llm.lm_scoring import fit_ngram_model, score_texts
from waitscope.llm.repetition import flag_repetition
from waitscope.llm.tables import held_out, read_corpus, tokenizer_file
from waitscope.llm.token_files import read_token_files, write_token_files
from waitscope.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from waitscope.llm.warc import read_warc, resolve_revisits, write_warc
from waitscope.operators.checkpoints import new_work_folder
from waitscope.sources.tables import read_table

# The crawl policy, as (host, path, verdict) tuples.
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with an n-gram model trained with one of seven folds held out."""
    documents = read_corpus(spark, data_dir)
    model = fit_ngram_model(documents.filter(~held_out(7)))
    return score_texts(documents, model).select(
        "doc_id",
        held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.totals.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for benchmark contamination and report the closest matching item."""
    with_leaks = find_leaks(
        read_corpus(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    closest = F.get("leaks", 0)
    return with_leaks.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        closest["item_id"].alias("closest_item"),
        closest["distance"].alias("edit_distance"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, then hash its token ids and decoded text."""
    tokenizer = ByteBpe(tokenizer_file("byte_bpe_50k.json"))
    encoded = encode_texts(read_corpus(spark, data_dir), tokenizer)
    return decode_ids(encoded.select("doc_id", "ids"), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back their offsets, lengths and checksums."""
    folder = new_work_folder(spark, "tokens")
    tokenizer_path = tokenizer_file("word_bpe_49k.json")
    write_token_files(
        read_table(spark, data_dir, "documents"), folder, tokenizer_path, end_id=2
    )
    with_checksums = with_arrow_columns(
        read_token_files(spark, folder),
        _token_checksums,
        "ids_crc32 long",
        F.col("ids"),
    )
    return with_checksums.select(
        "doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), "ids_crc32"
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics for every document and flag whether it passes the filter."""
    return flag_repetition(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "repeat_chars",
        "longest_repeat",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page using the longest crawl policy rule that matches its URL."""
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), ["host", "path", "verdict"])
    )
    with_verdicts = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return with_verdicts.select("page_id", "host", "path", "rule", "verdict")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read back their record types and payload metadata."""
    archives = write_warc(
        read_table(spark, data_dir, "pages"), new_work_folder(spark, "archives")
    )
    records = resolve_revisits(read_warc(archives)).filter(
        "NOT record_type <=> 'warcinfo'"
    )
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    return records.select(*columns, "n_segments", "fault")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the blocks of lines that appear in an earlier document."""
    return remove_repeated_blocks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's exact and near duplicates and identify its duplicate group."""
    return jaccard_join(read_corpus(spark, data_dir)).drop("n_rows")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained with one of four folds held out."""
    model = fit_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out(4))
    )
    predictions = identify_language(read_corpus(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out(4).alias("held_out"), "lang_pred", "score"
    )


def _token_checksums(ids: pa.Array) -> dict:
    values, offsets = Ragged.of_lists(ids)
    values = values.astype("<u4")
    return {
        "ids_crc32": [
            zlib.crc32(values[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
    }
