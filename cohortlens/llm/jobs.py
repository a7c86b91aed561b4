"""Jobs over whole tables: each applies one operator and reports its result.

Every job is a function of ``(spark, data_dir)``, where ``data_dir`` holds
``documents.parquet`` and, as needed, ``labels``, ``benchmark`` and ``embeddings``.
Classifiers learn from a part of the documents; ``held_out`` marks the rest, on
which their accuracy can be measured.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import decontaminate, language, lm_scoring, near_duplicates, packing, phrases, quality, secrets, sharding, tokenization, toxicity, vector_search
from cohortlens.session import data_path

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(data_path(data_dir, name))


def _fold(folds: int) -> Column:
    """A fold from 0 for each document, by the checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside fold 0 of 5."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(_fold(5) != 0).select("doc_id", F.col("toxic").alias("label"))
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels))
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by format, and all spans as text.

    A span is ``kind:start:end`` in characters, the end excluded.
    """
    docs = _table(spark, data_dir, "documents")
    ratios = secrets.fit_log_ratios(secrets.labelled_strings(docs))
    kinds = F.array(*(F.lit(kind) for kind in secrets.KINDS))
    formats = len(secrets.FORMATS)

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return secrets.find_secrets(docs, ratios).select(
        "doc_id",
        *(count(i).alias(f"n_{secrets.KINDS[i]}") for i in range(formats)),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] < formats)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and which one stays."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those outside fold 2 of 4."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit_language_model(docs.where(_fold(4) != 2))
    return language.identify_languages(docs, model).select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Every document's place in equally weighted shards chosen by its key."""
    placed = sharding.shard_documents(_table(spark, data_dir, "documents"), [1.0] * shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learned from those outside fold 2 of 7."""
    scores = lm_scoring.score_documents(_table(spark, data_dir, "documents"), _fold(7) != 2)
    return scores.select(
        "doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return vector_search.nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from labels outside fold 2 of 4."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(_fold(4) != 2).select("doc_id", F.col("quality").alias("label"))
    scores = quality.score_quality(docs, quality.fit_line_model(docs, labels))
    return scores.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every document's tokens in training sequences, with a checksum of each piece.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), file)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words in every document, and a digest of the items they come from."""
    found = decontaminate.benchmark_overlap(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    hits = F.size("hit_words").cast("long")
    return found.select(
        "doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"),
    )


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of tokens, with digests of its token ids and of the text decoded from them.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    coded = tokenization.decode_ids(tokenization.encode_texts(_table(spark, data_dir, "documents"), file), file)
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.mine_phrases(_table(spark, data_dir, "documents"))
