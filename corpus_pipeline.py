"""Clean a document corpus and encode it for training.

``STAGES`` lists the stages in order.  Each takes the session, the documents that
the stage before kept, and the folder of the tables, and returns a DataFrame;
``run`` writes every result as Parquet in the shared working folder and reads it
again for the next stage, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.decontamination import without_leaks
from furlong.llm.line_dedup import drop_repeated_lines
from furlong.llm.ngram_join import near_duplicates
from furlong.llm.sentencepieces import encode_documents
from furlong.llm.sizes import small_side
from furlong.llm.toxicity import LIMIT, severity_column, train_severity
from furlong.session import workspace
from furlong.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the severity model, fitted to the labels, finds toxic."""
    model = train_severity(docs, read_table(spark, root, "labels"))
    return docs.where(severity_column(spark, model)("text")[0] <= LIMIT)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take repeated lines out of the texts; a document of which nothing remains goes."""
    cleaned = drop_repeated_lines(docs)
    gone = (F.col("lines_dropped") > 0) & (F.trim(F.translate("text", "\n\r\t", "   ")) == "")
    return cleaned.where(~F.coalesce(gone, F.lit(False))).withColumn(
        "n_chars", F.when(F.col("lines_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
        .cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates, once if its row is repeated."""
    kept = near_duplicates(docs).where("class_id = doc_id").groupBy("doc_id").agg(F.count("*").alias("rows")).checkpoint()
    with_id = lambda ids: docs.join(small_side(ids.select("doc_id")), "doc_id", "left_semi").select(docs.columns)
    once, repeated = with_id(kept.where("rows = 1")), kept.where("rows > 1")
    # only repeated rows are brought together by their texts
    return once if repeated.isEmpty() else once.unionByName(with_id(repeated).dropDuplicates(["doc_id", "text"]))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return without_leaks(docs, read_table(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Piece ids of every document, with the text they decode to."""
    return encode_documents(docs, decode=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``; returns the encoded corpus."""
    folder = f"{workspace(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
