import random

from pyspark.sql import functions as F

from crashscope.llm.quality import quality_model, quality_score


def test_held_out_documents_are_told_apart(spark, documents):
    draw = random.Random(7)
    word = lambda: "".join(draw.choice("aeioulmnrst") for _ in range(draw.randint(2, 9)))
    prose = lambda: " ".join(word() for _ in range(80)).capitalize() + "."
    junk = lambda: draw.choice([(word() + " ") * 90, " | ".join(word() for _ in range(80)), "!! ".join(word().upper() for _ in range(80))])
    rows = [(i, prose() if i % 3 else junk(), "s") for i in range(300)]
    docs = documents(rows)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (5, 7)], "doc_id long, quality int")
    model = quality_model(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality_score(F.col("text"), model).alias("s")).collect()}
    assert sum((scores[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300)) >= 97


def test_without_text_or_labels(spark, documents):
    docs = documents([(1, None, "s"), (2, "", "s"), (3, "some text", "s")])
    labels = spark.createDataFrame([(3, 1)], "doc_id long, quality int")
    score = lambda model: [r[0] for r in docs.orderBy("doc_id").select(quality_score(F.col("text"), model)).collect()]
    assert score(quality_model(docs, labels)) == [1.0, 1.0, 1.0]
    assert score(quality_model(docs, labels.limit(0))) == [0.5, 0.5, 0.5]
