"""Running complaint totals over the message stream, counting replays once.

Spark keeps two states under the stream's checkpoint: the digest of every
payload seen so far, and the totals of each quarter and category. A message
thus counts once however late its copies arrive, the order of arrival doesn't
matter, and a restarted stream goes on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierflow.session import run_folder
from tierflow.sources.layers import read_current, write_version
from tierflow.streaming.jobs import run_to_end
from tierflow.streaming.messages import parse_messages

KEYS = ["ano", "trimestre", "categoria"]
TOTAL = "quantidade_total_de_reclamacoes"


def complaint_totals(messages: DataFrame) -> DataFrame:
    """Totals per quarter and category of a stream (or table) of messages.

    Every delivery adds to the number of deliveries, the first one of each
    payload also to the messages and their complaints. Only digests and the few
    fields that count are shuffled.
    """
    digest = F.sha2(F.col("payload"), 256)
    delivered = parse_messages(messages.withColumn("digest", digest), keep=("digest", "published_at")).select(
        "digest", F.col("published_at").cast("timestamp").alias("published_at"), *KEYS, TOTAL)
    first = delivered.select("digest", *KEYS, TOTAL).dropDuplicates(["digest"]).select(
        *KEYS, F.lit(1).alias("message"), F.col(TOTAL), F.lit(0).alias("delivery"), F.lit(None).cast("timestamp").alias("published_at"))
    every = delivered.select(*KEYS, F.lit(0).alias("message"), F.lit(None).cast("int").alias(TOTAL), F.lit(1).alias("delivery"), "published_at")
    return first.unionByName(every).groupBy(*KEYS).agg(
        F.sum("message").alias("message_count"), (F.sum("delivery") - F.sum("message")).alias("copy_count"),
        F.sum(TOTAL).alias("total_complaints"), F.max("published_at").alias("last_published"))


def keep_totals(messages: DataFrame, table_path: str, checkpoint: str, once: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """Write the totals as a new version of a table after every micro-batch.

    A batch that is run again writes the same totals again, so readers of the newest version never see a message twice.
    """
    writer = complaint_totals(messages).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda totals, _: write_version(totals, table_path) and None)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)).start()


def live_complaint_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The totals after the topic was read from its first message to its last."""
    from tierflow.streaming.topic import topic_stream

    root = run_folder(spark, "complaint_totals")
    run_to_end(keep_totals(topic_stream(spark, data_dir), f"{root}/totals", f"{root}/_checkpoint"))
    schema = "ano int, trimestre string, categoria string, message_count long, copy_count long, total_complaints long, last_published timestamp"
    return read_current(spark, f"{root}/totals", schema)
