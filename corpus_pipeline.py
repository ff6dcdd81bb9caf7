"""From raw documents to packed training sequences, in five stages.

Each stage is a function ``(spark, docs, tables_dir) -> DataFrame``.  ``run`` writes what a stage
keeps to the shared folder and starts the next one from there, so a lost executor never costs
more than the stage at work.  All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.llm import decontamination, mixing, packing, queries, simhash
from promolens.session import materialize
from promolens.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame, stage: str) -> DataFrame:
    """``docs`` without the rows whose id is in ``dropped``.

    The ids are written first: Spark then knows their size and only shuffles the texts when
    there are too many ids to send around.
    """
    ids = materialize(dropped.select(F.col("doc_id").alias("_dropped")).distinct(), stage, "dropped", cache=False)
    return docs.join(ids, F.col("doc_id") == F.col("_dropped"), "left_anti")


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    _, model = queries.fit_quality(spark, tables, docs)
    return docs.where(model.score(F.col("text")) >= queries.GOOD)


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Rows without an id stay; rows that share an id stay or go together.
    """
    groups = simhash.near_duplicates(docs)
    return _without(docs, groups.where("doc_id <> component_id"), "one-of-each")


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = decontamination.contained_items(docs, read_table(spark, tables, "benchmark"))
    return _without(docs, found, "free-of-benchmarks")


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often and in the order that the training mix takes them."""
    taken = mixing.mix(docs, prefix="_")
    return mixing.in_training_order(taken, "_moments").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Packed training sequences, in the order of ``docs``.

    Spark reads the largest files of a table first.  Sorting by file and place restores the order
    in which the mix wrote them.
    """
    place = {"_file": F.input_file_name(), "_block": F.input_file_block_start(),
             "_row": F.monotonically_increasing_id()}
    return packing.pack_documents(docs.withColumns(place).orderBy(*place), queries.rank_file())


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", free_of_benchmarks),
    ("source mix", mixed),
    ("token packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), "corpus-pipeline", name.replace(" ", "-"), cache=False)
    return docs
