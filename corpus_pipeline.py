"""Turn raw documents into token ids for training, in stages.

Every stage takes the documents that the one before kept and returns a
DataFrame; between stages the documents are written as Parquet and read again,
so a lost executor never brings earlier stages back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.llm import decontamination, language_id, near_duplicates, pieces, secrets
from quire.llm.common import read
from quire.session import stored


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; drop text in none of them."""
    return language_id.keep_known(docs, language_id.learn(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each set of near duplicates."""
    return near_duplicates.deduplicate(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question, also with other numbers or names in it."""
    return decontamination.drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and other secrets in the texts; every document stays."""
    return secrets.redact(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return pieces.encode(docs)


STAGES = [
    ("language_id", known_languages),
    ("near_duplicates", distinct_documents),
    ("benchmark_decontamination", without_benchmark),
    ("secret_scans", without_secrets),
    ("sentencepiece", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder: (doc_id, tokens, n_tokens, restored) of those kept."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
