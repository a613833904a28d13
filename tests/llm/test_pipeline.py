import corpus_pipeline


def test_stages_run_on_each_others_output(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    assert {"doc_id", "sequence_id", "offset", "ids"} <= set(packed.columns)
    assert packed.selectExpr("max(offset + length)").first()[0] <= 2048


def test_odd_rows(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0
