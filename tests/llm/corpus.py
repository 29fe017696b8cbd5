"""Helpers for building small synthetic corpora, plus a reference word splitter."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "a",
    "  Leading and trailing  \n\n",
    "no\u00a0break\u2003em\u0085next\x1c line \u3000 end\u2028 x",
    "ÉCOLE école E\u0301cole İstanbul ΟΔΟΣ straße J\u030c",
    "日本語のテキスト 🙂👍🏽 \x00 nul",
    "it's they're I'LL 3.14159, 1,000 a.b,c... #*$%&|<>",
    "a  <|endoftext|> b<|endoftext|>\n <|startoftext|> <|ENDOFTEXT|>",
    "x" * 5000,
    "one\r\ntwo\r\none\r\n\r\n\r\ntwo",
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )


def random_text(rng: random.Random, num_words: int, alphabet: str = "abcdefgh") -> str:
    """Generate random space-separated words from ``alphabet``."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, /, **extra_columns: list
) -> DataFrame:
    """Build a three-partition DataFrame of texts, numbered from 0 unless ``ids`` is given."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def sort_by_id(df: DataFrame, key: str = "doc_id") -> list:
    """Collect rows and sort them by ``key`` ascending, nulls first."""
    return sorted(df.collect(), key=lambda row: (row[key] is not None, row[key]))
