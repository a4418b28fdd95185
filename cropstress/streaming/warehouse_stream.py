"""Structured Streaming job that applies arriving metric export files to the
warehouse and keeps it clean.

Lines arrive as ``(file_name, line_no, line)`` rows; a file's lines may arrive in
several batches. Each micro-batch parses its lines, appends the rows under ids that
increase in (file_name, line_no) order above every stored id, quarantines rejected
lines, removes superseded rows, and swaps the table in one commit. The snapshot
records the stream's last applied batch, so a batch replayed after a stop is applied
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropstress import schemas
from cropstress.operators import warehouse
from cropstress.sources import export_files
from cropstress.sources.warehouse import SnapshotTable
from cropstress.streaming.files import file_stream


def line_stream(spark: SparkSession, path: str, glob: str | None = None, files_per_batch: int = 1,
                batch_bytes: int | None = None) -> DataFrame:
    """Export lines from Parquet files of ``(file_name, line_no, line)`` arriving
    under ``path``. The arguments are those of ``file_stream``."""
    return file_stream(spark, schemas.METRIC_CSV, path, glob, files_per_batch, batch_bytes)


def apply_export_batch(table: SnapshotTable, quarantine_path: str, stream_id: str = "exports"):
    """The ``foreachBatch`` function of the warehouse stream. ``stream_id`` names the
    stream whose batches are numbered: a stream with a new checkpoint needs a new one."""
    prefix = f"batch:{stream_id}:"

    def apply(batch: DataFrame, epoch_id: int) -> None:
        number = F.substring("tag", len(prefix) + 1, 20).cast("long")
        applied = table.loads().where(F.col("tag").startswith(prefix)).agg(F.max(number)).first()[0]
        if applied is not None and epoch_id <= applied:
            return
        rows, rejected = export_files.parse_lines(batch)
        # a batch replayed after a stop replaces its rejected lines
        export_files.quarantine(rejected.withColumn("batch", F.lit(epoch_id)), quarantine_path, "batch")
        table.commit(rows, warehouse.keep_latest, (f"{prefix}{epoch_id}",), prefix, ["file_name", "line_no"])

    return apply


def run_export_stream(stream: DataFrame, checkpoint: str, apply) -> None:
    """Process everything available in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
