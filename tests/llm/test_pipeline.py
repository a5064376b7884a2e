"""The pipeline from documents to ids on a small made-up corpus."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark):
    chance = random.Random(8)
    texts = [" ".join(f"w{chance.randrange(5000)}" for _ in range(90)) for _ in range(40)]
    rows = [(i, t, "en", f"s{i % 4}", len(t)) for i, t in enumerate(texts)]
    rows += [(50, texts[3], "en", "s1", 9), (51, "spam " * 300, "en", "s2", 9), (52, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, "").cache()
        seen[name] = {r.doc_id for r in result.collect()}
        docs = result
    assert seen["quality_rules"] == {*range(40), 50}
    assert seen["line_dedup"] == seen["near_duplicates"] == set(range(40))
    assert seen["sentence_pieces"] == seen["source_mix"] <= set(range(40))
    assert docs.filter("not exact").count() == 0
