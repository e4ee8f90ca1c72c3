import pytest
from pyspark.sql import functions as F

from bandwatch.llm import mixing, near_duplicates, sharding

NAMES = ["_id", "_key", "_size", "_plan", "_cell", "_depth", "_digest", "_doc", "_own", "key", "root", "band", "part", "a.b"]


@pytest.mark.parametrize("operator", [mixing.mix_sources, sharding.assign_shards, near_duplicates.drop_near_duplicates])
def test_columns_of_the_documents_survive(documents, operator):
    docs = documents([(i, f"text number {i} of the small table", "ab"[i % 2]) for i in range(6)])
    wide = docs.select("*", *(F.concat(F.lit(f"{n}-"), "doc_id").alias(n) for n in NAMES))
    out = operator(wide)
    assert out.columns[: len(wide.columns)] == wide.columns
    rows = out.collect()
    assert len(rows) == 6 and all(r[n] == f"{n}-{r.doc_id}" for r in rows for n in NAMES)


def test_an_existing_result_column_is_replaced(documents):
    docs = documents([(1, "one two"), (2, "three")]).withColumn("shard", F.lit("old"))
    out = sharding.assign_shards(docs)
    assert out.columns == docs.columns and {r.shard for r in out.collect()} == {"all"}
