import zlib

from pyspark.sql import functions as F

from larder.llm.toxicity import THRESHOLD, held_out, toxicity, train, train_on


def test_held_out_documents_are_judged_by_what_others_taught(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    model = train_on(docs, labels)
    judged = (docs.join(labels, "doc_id").filter(held_out(F.col("doc_id")))
              .select("toxic", (toxicity(F.col("text"), model)["score"] >= THRESHOLD).alias("rejected")).collect())
    toxic = [r.rejected for r in judged if r.toxic]
    clean = [r.rejected for r in judged if not r.toxic]
    assert sum(toxic) / len(toxic) > 0.85
    assert sum(clean) / len(clean) < 0.02


def test_training_finds_the_offending_sentence():
    # Made-up sentences: "grumble" stands for an offensive word.
    clean = [f"Plain words {i}. Nothing of note {i}.\nMore plain words {i}." for i in range(60)]
    toxic = [f"Plain words {i}. Nothing grumble note {i}.\nMore plain words {i}." for i in range(30)]
    model = train(clean + toxic, [0] * 60 + [1] * 30)
    text = "Quite a calm start. Such a grumble! And a calm end."
    score, sentences = model.score(text, model.heads())
    assert score > 0.5 and [text[s["start"]:s["end"]] for s in sentences] == [" Such a grumble"]
    assert model.score("Quite calm. " * 10_000, model.heads())[0] < 0.1


def test_held_out_quarter(spark):
    rows = spark.range(200).select("id", held_out(F.col("id")).alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.id).encode()) % 4 == 2) for r in rows)


def test_odd_rows_and_missing_labels(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    for docs in (odd_documents, no_documents):
        model = train_on(docs, labels)
        scores = docs.select(toxicity(F.col("text"), model)["score"].alias("score")).collect()
        assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
