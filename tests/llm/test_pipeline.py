"""The corpus stages in order, on texts made up for the tests."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import invented_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _folder(spark, path, docs):
    labels = [(i, int(i % 2), int(i % 4 == 0)) for i in range(40)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_stages_take_effect_and_keep_documents_without_an_id(spark, tmp_path):
    good = lambda i: invented_text(i, 80)
    bad = lambda i: f"@@ ## {i} && ## @@ !!"
    docs = [(i, good(i) + " filthy scum" * (i % 4 == 0) if i % 2 or i % 4 == 0 else bad(i), None, "s", 1) for i in range(40)]
    docs += [(101, docs[1][1], None, "s", 1), docs[3], (None, good(500), None, None, None), (200, None, None, None, None), (201, "", None, None, None)]
    base = _folder(spark, tmp_path, docs)
    left = spark.read.parquet(f"{base}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, base)
        seen[name] = {r.doc_id for r in left.collect()}
        assert left.columns == ["doc_id", "text", "lang", "source", "n_chars"] and None in seen[name]
    assert {i for i in range(40) if i % 4 == 2} & seen["quality"] == set()
    assert 1 in seen["near_copies"] and 101 not in seen["near_copies"]
    packed = corpus_pipeline.run(spark, base).collect()
    assert {r.doc_id for r in packed} == seen["near_copies"]


def test_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, _folder(spark, tmp_path, [])).count() == 0
