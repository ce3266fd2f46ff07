"""Scoring requests as a stream: parse, quarantine, score, exactly once.

Spark's state store keeps the ids of all requests seen, so retries drop out of the
stream and a micro-batch costs the same however many requests came before.  Every
batch parses the payloads, writes invalid ones and those that name an unknown model
with their reason to a quarantine table, scores the valid ones with the model each
names, and stores its answers as one batch version.  Replayed batches find their
version complete and are skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furlong.plans.scoring import parse_requests
from furlong.sources.store import list_versions, write_version
from furlong.streaming.upsert import KIND, batch_tag

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

ANSWER_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("model_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("status", T.StringType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("class_probs", T.ArrayType(T.DoubleType()))])


def answered(spark: SparkSession, name: str) -> DataFrame | None:
    versions = list_versions(spark, name, kind=KIND)
    if not versions:
        return None
    return spark.read.parquet(*[f"{m['path']}/data" for m in versions])


def score_batch(name: str, quarantine: str,
                scorer: Callable[[DataFrame, int], DataFrame], model_ids: list[int]):
    """A ``foreachBatch`` function that answers each batch of distinct requests once."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tag = batch_tag(batch_id)
        if any(m["tag"] == tag for m in list_versions(spark, name, kind=KIND)):
            return
        parsed = parse_requests(batch).persist()
        known = F.coalesce(F.col("model_id").isin(*model_ids), F.lit(False))
        bad = parsed.withColumn("reason", F.when((F.col("status") == "ok") & ~known, "unknown model")
                                .otherwise(F.col("reason"))).where("reason IS NOT NULL")
        write_version(bad.select("request_id", "model_id", "received_at", "payload", "reason"),
                      quarantine, tag, kind=KIND, extra={"batch_id": batch_id})
        parts = [bad.select("request_id", "model_id", "received_at", "status",
                            F.lit(None).cast("double").alias("prediction"),
                            F.lit(None).cast("array<double>").alias("class_probs"))]
        ok = parsed.where("status = 'ok'")
        for mid in model_ids:
            parts.append(scorer(ok.where(F.col("model_id") == mid), mid))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        write_version(out, name, tag, kind=KIND, extra={"batch_id": batch_id})
        parsed.unpersist()

    return run


def answer_requests(requests: DataFrame, name: str, quarantine: str, scorer: Callable[[DataFrame, int], DataFrame],
                    model_ids: list[int], checkpoint: str) -> DataFrame:
    """Answer every request of a stream that is there once, and return all answers so far.

    Ids are kept for good, as a retry may come at any time; on disk, so their number is not
    bound by memory.
    """
    spark = requests.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)  # read when the query starts
    try:
        query = (requests.dropDuplicates(["request_id"]).writeStream
                 .foreachBatch(score_batch(name, quarantine, scorer, model_ids))
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(STATE_STORE, before)
    return all_answers(spark, name)


def all_answers(spark: SparkSession, name: str) -> DataFrame:
    done = answered(spark, name)
    if done is None:
        return spark.createDataFrame([], ANSWER_SCHEMA)
    return done

