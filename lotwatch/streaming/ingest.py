"""Continuous ingestion of arriving crawl files.

"Sold" is measured in crawls, not time, and a late crawl renumbers every later
one, so no watermark or per-key streaming state expresses the lifecycle.  Each
micro-batch gates its crawls, appends the accepted rows to the log, stores them typed and
mapped, folds them into the stored listing state (:mod:`lotwatch.plans.incremental`) and
writes every table.  A trigger thus parses its own rows only; the staged table is written
from the stored observations, as a late crawl changes the ranks of others.

The append for micro-batch N always lands in folder ``append_id=batch-N`` and replaces
it, and a crawl is folded once, so a batch replayed after a failure never doubles rows.
A crawl must arrive whole (in one file).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lotwatch import schemas
from lotwatch.config import Settings
from lotwatch.operators import quality, staging
from lotwatch.plans import incremental
from lotwatch.plans.refresh import log_path, rebuild_tables, write_listing_tables
from lotwatch.sources import storage
from lotwatch.sources.tables import Lookups


def ingest_new_batches(spark: SparkSession, inbox: str, root: str, lookups: Lookups,
                       settings: Settings = Settings(), checkpoint: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every crawl file that arrived in ``inbox`` since the last run, then
    stop; returns the refreshed wide listing table.  Rerun it (same ``root`` and
    checkpoint) whenever files arrive; progress survives stops and restarts."""
    checkpoint = checkpoint or os.path.join(root, "_ingest_checkpoint")
    log, state, observed = log_path(root), os.path.join(root, "listing_state"), os.path.join(root, "observations")
    wide, staged = os.path.join(root, "lifecycle"), os.path.join(root, "staged")
    reader = spark.readStream.schema(schemas.RAW_SNAPSHOT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(storage.stream_source_path(spark, inbox))

    def process(batch: DataFrame, batch_id: int) -> None:
        accepted = quality.accepted_rows(batch, settings.min_rows, settings)
        append_id = storage.append_to_log(accepted, log, append_id=f"batch-{batch_id:010d}")
        new = storage.read_append(spark, log, append_id)
        folder = os.path.join(observed, f"{storage.APPEND_COLUMN}={append_id}")
        incremental.observe(new, lookups, settings).write.mode("overwrite").parquet(folder)
        incremental.fold_observations(spark, state, spark.read.parquet(folder), settings, skip_folded=True)
        known = spark.read.parquet(observed).drop(storage.APPEND_COLUMN)
        ranked = staging.attach_batch_rank(known, staging.crawl_ranks(known, settings))
        storage.write_table(ranked.select(*schemas.STAGED_COLUMNS), staged)
        write_listing_tables(spark, incremental.current_summary(spark, state, settings), lookups, root, settings)

    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if storage.newest_version(spark, wide) is None:
        rebuild_tables(spark, log, lookups, root, settings)
    return storage.read_table(spark, wide)
