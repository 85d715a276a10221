"""The pipeline on a few documents: what goes, what stays, and what its texts become."""

from __future__ import annotations

import corpus_pipeline
from faretrail.llm.pieces import decoded
from tests.llm.conftest import made_words


def test_stages(spark, documents, tmp_path):
    texts = [" ".join(made_words(k, 150)) for k in range(20)]
    passage = " ".join(made_words(99, 20))
    secret = "token = 'q8Zt3Lm9Xw2Rv6Kd'"  # made up
    texts += [texts[3], f"{texts[4]} end", f"{' '.join(made_words(50, 60))} {passage}", f"{' '.join(made_words(51, 60))} {secret} x",
              "too short", None, "again and again " * 60]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = {r.doc_id: r.decoded for r in decoded(corpus_pipeline.run(spark, str(tmp_path))).collect()}
    assert rows == {**{k: texts[k] for k in range(20)}, 23: texts[23].replace("q8Zt3Lm9Xw2Rv6Kd", "[SECRET]")}


def test_stages_return_the_columns_of_documents(spark, documents, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents([])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).schema.simpleString() == docs.schema.simpleString(), name


def test_further_columns_come_through_whatever_their_names(spark, documents, tmp_path):
    spark.createDataFrame([(1, "a b")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    names = ["kept", "n_words", "items", "hits", "_row", "secrets", "_others", "component_id"]
    docs = documents([" ".join(made_words(k, 150)) for k in range(5)], **{name: f"own {name}" for name in names})
    wanted = sorted(docs.collect())
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert sorted(docs.collect()) == wanted, name


def test_documents_of_similarity_above_80_percent_are_near_duplicates(spark, documents):
    words = made_words(7, 200)
    near = [*words[:180], *made_words(8, 20)]  # 176 of 216 shingles: 0.815
    far = [*words[:170], *made_words(9, 30)]  # 166 of 226 with the first: 0.735
    for other, kept in ((near, [0]), (far, [0, 1])):
        docs = documents([" ".join(words), " ".join(other)])
        assert sorted(r.doc_id for r in corpus_pipeline.one_of_each(spark, docs, "").collect()) == kept


def test_near_duplicates_with_null_and_repeated_ids(spark, documents):
    a, b, c, d = (" ".join(made_words(k, 40)) for k in range(4))
    docs = documents([(None, a), (5, b), (5, b), (None, c), (7, c), (3, c), (5, d)])
    got = corpus_pipeline.one_of_each(spark, docs, "").select("doc_id", "text").collect()
    assert sorted((r.text, r.doc_id) for r in got) == sorted([(a, None), (b, 5), (c, 3), (d, 5)])
