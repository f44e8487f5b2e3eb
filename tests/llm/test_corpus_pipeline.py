"""The corpus pipeline: who survives each stage, and that odd rows pass through all of them."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)

@pytest.fixture(scope="module")
def corpus(spark, sf_dir, tmp_path_factory):
    """The given documents and some planted ones whose fate is known."""
    root = str(tmp_path_factory.mktemp("corpus"))
    given = spark.read.parquet(f"{sf_dir}/documents.parquet")
    # The words of a clean document in reverse make one that is like no other.
    clean = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1 and toxic = 0").join(given, "doc_id")
    words = clean.where("lang = 'en' and n_chars between 1500 and 4000").orderBy("doc_id").first()["text"].split()[::-1]
    planted = [
        (-5, " ".join(words)), (-4, "\n ".join(words)), (-3, " ".join([*words[:80], "changed", *words[81:]])), (-2, "12 34 -- 56"), (-1, None), (-6, ""),
    ]
    planted = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in planted], given.schema)
    given.unionByName(planted).write.parquet(f"{root}/documents.parquet")
    spark.read.parquet(f"{sf_dir}/labels.parquet").write.parquet(f"{root}/labels.parquet")
    return root


def test_survivors_of_the_whole_pipeline(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus)
    assert {r["doc_id"] for r in packed.where("doc_id < 0").select("doc_id").distinct().collect()} == {-5}
    pieces = packed.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert pieces.where("used <> end or used > 1024").count() == 0


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda s: s[0].replace(" ", "-"))
def test_a_stage_takes_odd_rows(spark, odd_dir, stage):
    """Nulls in any column, repeated rows, a very long text and columns named like a stage's own."""
    name, run = stage
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    odd = spark.createDataFrame([(10**9, "word " * 200_000, None, None, None), (10**9 + 1, None, None, None, None)] * 2, docs.schema)
    named = {c: F.lit(1) for c in ("shard", "offset", "digest", "lang_pred", "copies", "component_id", "piece", "kept", "_dropped", "domain", "ambiguous")}
    docs = docs.unionByName(odd).withColumns(named)
    kept = run(spark, docs, odd_dir)
    if name == "sequence packing":
        assert kept.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    else:
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
        assert kept.exceptAll(docs).count() == 0
    assert run(spark, docs.limit(0), odd_dir).count() == 0
