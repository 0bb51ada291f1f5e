"""The whole pipeline on made-up documents whose survivors are known."""

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_pipeline_keeps_one_document_of_each_good_text(spark, scratch):
    draw = random.Random(6)
    words = ["the", "river", "slowly", "turned", "towards", "old", "stone", "houses", "where", "people", "were", "waiting", "for", "rain", "and", "talked", "about", "their", "harvest"]
    words += [a + b for a in ("wal", "gar", "sun", "mor", "lan") for b in ("den", "ning", "ter", "ker", "dow", "light")]
    good = [" ".join(draw.choice(words) for _ in range(120)) + "." for _ in range(200)]
    bad = [" ".join(draw.choice(["#$%", "BUY!!!", "|||", "cl1ck", "$$$", "&&<>", "w1n"]) for _ in range(120)) for _ in range(200)]
    copies = [text.replace(" ", "  ", 1) for text in good[:10]]  # longer, so these stay
    texts = [*good, *bad, *copies, None, ""]
    spark.createDataFrame([(i, t, None, "s", None) for i, t in enumerate(texts)], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i in range(400) if i % 4]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    left = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in left.select("doc_id").collect()} == {*range(10, 200), *range(400, 410)}
