"""From raw documents to training shards, in five stages.

Each stage reads what its predecessor kept, as a written table. ``run`` applies
them to the ``documents`` table of a folder, which also holds the ``labels``
and ``benchmark`` tables that two stages need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from bandwatch.llm.tables import read_table
from bandwatch.plans.storage import materialize


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, or a variant that no column of ``docs`` has."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity stays below the rejection score."""
    score = _unused(docs, "toxicity")
    model = toxicity.train_on_labels(docs, read_table(spark, folder, "labels"), ~toxicity.held_out())
    return toxicity.score_toxicity(docs, model, into=score).where(F.col(score) < toxicity.REJECT_FROM).drop(score)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not, in a notable part, benchmark text."""
    hits = _unused(docs, "benchmark_hits")
    found = decontamination.find_benchmark_text(docs, read_table(spark, folder, "benchmark"), into=hits)
    return found.where(~decontamination.contaminated(hits)).drop(hits)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    mix, turn = _unused(docs, "mix"), _unused(docs, "turn")
    mixed = mixing.mix_sources(docs, into=mix).where(F.col(mix).copies > 0)
    return mixed.withColumn(turn, F.explode(F.sequence(F.lit(1), F.col(mix).copies))).select(*docs.columns)


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the name of the shard that each belongs to."""
    return sharding.assign_shards(docs, into=_unused(docs, "shard"))


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
