"""Ready-made jobs over the tables of a text corpus: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm import byte_pairs
from furlong.llm.decontamination import benchmark_leaks
from furlong.llm.lexical_search import search_documents
from furlong.llm.line_dedup import drop_repeated_lines
from furlong.llm.ngram_join import near_duplicates
from furlong.llm.quality_rules import COUNTS, judge_quality
from furlong.llm.sentencepieces import encode_documents
from furlong.llm.sharding import shard_documents
from furlong.llm.token_counts import token_counts
from furlong.llm.toxicity import score_toxicity, train_severity
from furlong.llm.url_rules import judge_urls
from furlong.sources.tables import read_table

#: Host, path and verdict of the URL rules.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of near duplicates and number of links of every document."""
    return near_duplicates(read_table(spark, root, "documents"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    judged = judge_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", F.col("stratum").alias("lang"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document."""
    return token_counts(read_table(spark, root, "documents"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, root, "pages"), rules)


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents."""
    return benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of every document, by a model fitted to the labels."""
    docs = read_table(spark, root, "documents")
    return score_toxicity(docs, train_severity(docs, read_table(spark, root, "labels")))


def sentencepiece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's piece ids, and digest of the text they decode to."""
    decoded = encode_documents(read_table(spark, root, "documents"), decode=True)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's byte-level BPE ids, and digest of the bytes they stand for."""
    coded = byte_pairs.encode_documents(read_table(spark, root, "documents"), decode=True)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("bytes", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    shards = shard_documents(read_table(spark, root, "documents"), 40)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def documents_for_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
