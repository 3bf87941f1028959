import corpus_pipeline
from larder.session import stored


def test_stages_keep_the_columns_and_odd_rows(spark, odd_documents, data_root):
    docs, folder = odd_documents, f"{data_root}/sf0.001"
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
        assert docs.columns == odd_documents.columns
    # One of the repeated texts stays, and one of those without words.
    texts = [r.text for r in docs.collect()]
    assert sum((t or "").startswith("Same words") for t in texts) == 1
    assert sum(not (t or "").strip() for t in texts) == 1
    assert len(texts) == 6


def test_an_empty_table_passes_every_stage(spark, no_documents, data_root):
    docs = no_documents
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, f"{data_root}/sf0.001"), name)
        assert docs.count() == 0


def test_run_packs_most_documents(spark, data_root):
    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert packed.select("doc_id").distinct().count() > 100


def test_columns_named_like_results_keep_their_values(spark, data_root):
    rows = [(i, f"a text of its own, number {i}", "kept", i, "too") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lines string, matches int, others string")
    for stage in (corpus_pipeline.drop_shared_lines, corpus_pipeline.drop_contaminated):
        found = stage(spark, docs, f"{data_root}/sf0.001")
        assert found.columns == docs.columns and sorted(map(tuple, found.collect())) == rows
