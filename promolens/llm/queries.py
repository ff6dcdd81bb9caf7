"""The corpus operators applied to whole tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.llm import (credentials, decontamination, licences, mixing, packing, pseudonyms,
                           quality, resemblance, simhash, topk, warc)
from promolens.session import materialize
from promolens.sources.tables import read_table

# Documents scored lower count as low quality.
GOOD = 0.7


def rank_file() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def held_out(id: str = "doc_id"):
    """Whether a document's labels are kept back to measure the classifier."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % 4 == 2


def fit_quality(spark: SparkSession, tables: str, docs: DataFrame):
    """``docs`` as ``(doc_id, stats)`` and the classifier fitted to the labels not held out."""
    stats = materialize(docs.select("doc_id", quality.with_statistics(F.col("text")).alias("stats")),
                        "quality", "statistics", cache=False)
    labels = read_table(spark, tables, "labels").select("doc_id", F.col("quality").alias("label"))
    return stats, quality.fit(stats.join(labels.where(~held_out()), "doc_id"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learnt from the labels that are not held out."""
    stats, model = fit_quality(spark, tables, read_table(spark, tables, "documents"))
    return (stats.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"),
                         model.score_statistics(F.col("stats")).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables, "documents"))


def contained_items(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontamination.contained_items(read_table(spark, tables, "documents"),
                                           read_table(spark, tables, "benchmark"))


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the training mix takes from every document, when, and at which places of its order."""
    return mixing.with_places(mixing.mix(read_table(spark, tables, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "moments"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as packed training sequences."""
    return packing.pack_documents(read_table(spark, tables, "documents"), rank_file())


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to WARC archives and read them back, repeated payloads as revisits."""
    archives = warc.write_archives(read_table(spark, tables, "pages"), warc.archive_folder(spark))

    def page(column: str):
        return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")
    return warc.read_archives(archives, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "target_uri", "problem")


def found_credentials(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: counts by kind and all places."""
    found = credentials.credentials(read_table(spark, tables, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = read_table(spark, tables, "embeddings").where(F.col("embedding").isNotNull() & finite)
    rows = rows.select("vec_id", whole.alias("vector"))
    return topk.top_inner_products(rows.where("vec_id % 100 = 0"), rows, k=10)


def pseudonymised_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with pseudonyms for personal values.

    The key comes from PSEUDONYM_KEY; without it a new one is drawn, so that pseudonyms agree
    within one result but not between results.
    """
    key = os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)
    return pseudonyms.pseudonymise(read_table(spark, tables, "documents"), key)


def named_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that documents name or quote."""
    return licences.licences(read_table(spark, tables, "documents"))


def judged_documents(spark: SparkSession, tables: str, most: int = 100_000) -> DataFrame:
    """Quality rules for every document; those labelled as good are the ones to resemble.

    About ``most`` of the good ones are enough to learn from, chosen by a hash of their id.  That
    few ids go to every task, so no text is shuffled.  The corpus is counted whole.
    """
    docs = read_table(spark, tables, "documents")
    good = read_table(spark, tables, "labels").where("quality = 1").select(F.col("doc_id").alias("_good")).distinct()
    share = min(1.0, most / max(good.count(), 1))
    chosen = good.where(F.pmod(F.xxhash64("_good"), F.lit(1 << 30)) < int(share * (1 << 30)))
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_good"), "left")
    ratio = resemblance.fit(marked.withColumn("trusted", F.col("_good").isNotNull()), "trusted")
    return resemblance.judge(docs, ratio)
