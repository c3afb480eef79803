"""From raw documents to packed training sequences, in four stages.

Low-quality documents go first, then toxic ones; of each group of near copies one
document stays; the rest is packed.  Every stage works on all documents that the
one before it kept, which lie between the stages as Parquet tables in the shared
folder that ``spark.checkpoint.dir`` names.  Documents without an id stay, repeated rows
share their verdict, empty and null texts are judged like any other, and an empty table
gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from grantlens.llm import deobfuscation, group_join, packing, rule_ensemble
from grantlens.llm.jobs import GOOD_QUALITY, TOXIC
from grantlens.session import materialize


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/labels.parquet")


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose id is among ``kept``, and those without an id, of which no verdict can be told apart."""
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(docs.columns).unionByName(docs.where("doc_id is null"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the rule ensemble finds good."""
    rules = rule_ensemble.fit_rules(docs, _labels(spark, sf_dir))
    # Written first: a filter on the score would be pushed down and repeat the text statistics for every rule.
    good = materialize(rule_ensemble.score_quality(docs, rules), "quality_scores").where(f"score >= {GOOD_QUALITY}")
    return _only(docs, good)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose restored text does not score as toxic."""
    counts = deobfuscation.count_characters(docs)
    words = deobfuscation.learn_words(docs, _labels(spark, sf_dir), counts)
    toxic = deobfuscation.score_toxicity(docs, words, counts).where(f"score >= {TOXIC}")
    return docs.join(toxic.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    first = group_join.similar_components(docs).where("component_id = doc_id")
    return _only(docs, first)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    placement, _ = packing.pack_documents(docs, vocabulary)
    return placement.drop("part", "kind", "nth")


STAGES = [("quality", keep_good), ("toxicity", drop_toxic), ("near_copies", drop_near_copies), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
