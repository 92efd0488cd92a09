"""Incremental geocoding: addresses read as a stream; each request is looked up only once, ever.

The response store is keyed by request text.  For each micro-batch, requests
not yet stored are looked up (canary first) and appended to the store; the
batch's addresses are then enriched from the store and written under
``batch_id=<id>``, replaced if the micro-batch is replayed.  A replayed
micro-batch finds its requests already stored and sends nothing again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from warehouse_kit.operators import geocode as lookup_ops
from warehouse_kit.session import run_dir


def start_geocode_stream(
    spark: SparkSession,
    addresses: DataFrame,
    service,
    to_requests,
    enrich,
    store: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start enriching streamed ``addresses`` into ``output``.

    ``to_requests(df)`` adds the ``request`` column; ``enrich(df, results)``
    joins addresses to their lookup results.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        # The id in the checkpoint's metadata is the same after a restart and new for a new checkpoint.
        run = spark.read.text(f"{checkpoint}/metadata").select(F.get_json_object("value", "$.id")).first()[0]
        with_requests = to_requests(batch)
        wanted = with_requests.select("request").where(F.col("request").isNotNull()).distinct()
        stored = lookup_ops.read_store(spark, store)
        new = lookup_ops.not_yet_stored(wanted, stored)
        if new.limit(1).count():
            answers = run_dir(spark, f"stream-answers-{batch_id}")
            lookup_ops.commit_to_store(lookup_ops.lookup(new, service, canary=True, store=answers), store, f"stream-{run}-{batch_id}")
        results = lookup_ops.read_store(spark, store, wanted)
        enriched = enrich(with_requests, results).withColumn("batch_id", F.lit(batch_id))
        (
            enriched.write.mode("overwrite")
            # A new checkpoint starts with all addresses again and replaces what an earlier one left.
            .option("partitionOverwriteMode", "dynamic" if batch_id else "static")
            .partitionBy("batch_id")
            .parquet(output)
        )

    writer = addresses.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
