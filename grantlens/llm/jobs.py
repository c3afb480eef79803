"""One function per corpus job, ``(spark, base) -> DataFrame``, reading the tables under ``base``.

Vocabulary files are looked up in the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm import line_cleaning as lines
from grantlens.llm import (compression_language, deobfuscation, group_join, main_text, packing, permutation_index, piece_spans,
                           rule_ensemble, signature_search, token_records, url_filter)
from grantlens.llm.samples import held_out
from grantlens.session import checkpoint_dir


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Pack all documents into training sequences of at most 4096 tokens."""
    placement, _ = packing.pack_documents(_table(spark, base, "documents"), _vocabulary("word_bpe_49k.json"))
    return placement.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as binary token files and report each document's ids as read back."""
    files = token_records.write_token_files(_table(spark, base, "documents"), checkpoint_dir(spark),
                                            _vocabulary("byte_bpe_50k.json"))
    return token_records.read_token_files(files).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def encode_spans(spark: SparkSession, base: str) -> DataFrame:
    """Encode and decode all documents with the piece model; report digests of ids, texts and the pieces' byte bounds."""
    pieces = piece_spans.encode_pieces(_table(spark, base, "documents"), _vocabulary("piece_bpe_32k.model"))
    digest = lambda numbers: F.sha2(F.array_join(F.col(numbers).cast("array<string>"), " "), 256)
    return pieces.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest("ids").alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"), digest("bounds").alias("bounds_sha256"))


def line_cleaning(spark: SparkSession, base: str) -> DataFrame:
    """Judge all documents by their lines; the cleaned texts stay with the operator."""
    return lines.clean_lines(_table(spark, base, "documents")).drop("cleaned")


# Hosts and path beginnings with a fixed verdict.
PAGE_RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
              ("block", "net", "/es/"), ("block", "net", "/fr/"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block the URL of every page."""
    return url_filter.judge_urls(_table(spark, base, "pages"), PAGE_RULES)


def _judged(scores: DataFrame, limit: float) -> DataFrame:
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= limit).cast("int").alias("predicted"))


GOOD_QUALITY, TOXIC = 0.7, 0.3


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score the quality of all documents, with the rules learned from their labels."""
    docs = _table(spark, base, "documents")
    return _judged(rule_ensemble.score_quality(docs, rule_ensemble.fit_rules(docs, _table(spark, base, "labels"))),
                   GOOD_QUALITY)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score the toxicity of all documents after undoing obfuscated spelling."""
    docs = _table(spark, base, "documents")
    counts = deobfuscation.count_characters(docs)
    weights = deobfuscation.learn_words(docs, _table(spark, base, "labels"), counts)
    return _judged(deobfuscation.score_toxicity(docs, weights, counts), TOXIC)


def languages(spark: SparkSession, base: str) -> DataFrame:
    """Predict the language of all documents by compression."""
    docs = _table(spark, base, "documents")
    found = compression_language.predict_languages(docs, compression_language.learn_dictionaries(docs))
    return found.withColumn("held_out", held_out(F.col("doc_id"))).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors to every fiftieth vector, among all vectors."""
    vectors = _table(spark, base, "embeddings")
    return permutation_index.search(vectors, vectors.where("vec_id % 50 = 0"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Name the component of near copies that each document belongs to."""
    return group_join.similar_components(_table(spark, base, "documents"))


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return signature_search.search(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_pages(_table(spark, base, "pages"))
