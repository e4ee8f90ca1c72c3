# The insult and all texts are made up for these tests.
import random
from collections import Counter

import corpus_pipeline


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, documents, scratch):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice(["an", "or", "ing", "ou", "re", "st"]) for _ in range(rng.randint(1, 4)))
    prose = lambda n: " ".join(word() for _ in range(n))
    question = prose(30)
    clean = [(i, prose(rng.randint(40, 80)), rng.choice("abc")) for i in range(300)]
    toxic = [(1000 + i, prose(20) + " grobznik " + prose(20), "a") for i in range(90)]
    copies = [(2000 + i, clean[i][1] + " edit", "b") for i in range(20)]
    leaked = [(3000 + i, f"{prose(20)} {question}", "c") for i in range(5)]
    rows = [*clean, *toxic, *copies, *leaked, (4000, None, None), (4001, "", "a")]
    documents(rows).withColumnRenamed("lang", "shard").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 1000)) for i, *_ in clean + toxic], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    columns = docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        assert docs.columns == columns if number < 4 else docs.columns == [*columns, "shard_"]
        kept.append(Counter(r.doc_id for r in docs.collect()))
    ids = lambda rows: {r[0] for r in rows}
    assert set(kept[0]) == ids(rows) - ids(toxic)
    assert set(kept[1]) == set(kept[0]) - ids(copies) - {4001}
    assert set(kept[2]) == set(kept[1]) - ids(leaked)
    assert set(kept[3]) <= set(kept[2]) and max(kept[3].values()) > 1
    assert kept[4] == kept[3]
    assert corpus_pipeline.run(spark, scratch).count() == sum(kept[4].values())
