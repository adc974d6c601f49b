"""The corpus pipeline over made-up documents."""

import corpus_pipeline


def test_every_stage_takes_effect(spark, docs, texts, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, texts[11][50:250])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r.text for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found.keys() == {4, 7, 9, 12}
    assert found[4] == texts[4] and "0123456789abcdef" not in found[12]
