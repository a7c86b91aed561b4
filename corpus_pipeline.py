"""From raw documents to packed training sequences.

Documents of no clear language go, one of each group of near-duplicates stays,
benchmark passages and secrets are cut out of the texts, and what is left is
tokenized and packed.  Each stage takes ``(spark, docs, data_dir)``; all but the
last return the columns of the documents.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import decontaminate, language, near_duplicates, packing, secrets
from cohortlens.llm.jobs import TOKENIZER
from cohortlens.session import data_path, ensure_checkpoint_dir

#: Of documents whose word shingles are this many percent alike, one is enough to train on.
NEAR_DUPLICATE_SIMILARITY = 80


def _recounted(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` up to date with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def identify(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language is unknown or ambiguous."""
    return language.keep_identified(docs, language.fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs, NEAR_DUPLICATE_SIMILARITY)


def decontaminate_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return _recounted(decontaminate.remove_benchmark_passages(docs, spark.read.parquet(data_path(data_dir, "benchmark"))))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return _recounted(secrets.redact_secrets(docs, secrets.fit_log_ratios(secrets.labelled_strings(docs))))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("language", identify),
    ("near_duplicates", deduplicate),
    ("benchmark_passages", decontaminate_texts),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``; each stage's result is written and read again."""
    docs = spark.read.parquet(data_path(data_dir, "documents"))
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
