"""Event records as a stream: the current record per event and its alignment kept current.

Records arrive late (up to years after the event) and corrected records
replace earlier ones, so there is no watermark after which an event is final.
Instead of keeping every event in streaming state, each micro-batch merges
its records into the current-events log, partitioned by a hash bucket of
``event_id`` so that a micro-batch reads only the buckets it touches. The
events whose current record changed are aligned against the (complete) return
panel and appended to the aligned-events log. Both logs are read as "latest
version per key" (``streaming/sinks.py``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketshock import schemas
from marketshock.operators.broadcast import broadcast_if_small
from marketshock.plans.events import RAW_EVENT_COLUMNS, resolve_tickers
from marketshock.functions.dates import parse_dayfirst_date
from marketshock.plans.study import align
from marketshock.streaming.sinks import append_rows, compact, current_rows, stream_source_path, upsert

#: Number of hash buckets of the event tables; size it so one bucket's events
#: fit comfortably in one task (for example one bucket per 1-2 million events).
DEFAULT_BUCKETS = 64

ALIGNED_STREAM_COLUMNS = ["event_id", "event_date", "trading_date", "ticker", "adj_close",
                          "return", "market_return"]


def event_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Raw event record files under ``path`` as a stream."""
    return (spark.readStream.schema(schemas.GAME_EVENTS)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(stream_source_path(spark, path)))


def bucket_of(event_id, buckets: int):
    return F.pmod(F.xxhash64(event_id), F.lit(buckets)).cast("int")


class EventStreamTables:
    def __init__(self, out_dir: str):
        self.out_dir = out_dir.rstrip("/")
        self.current = f"{self.out_dir}/current_events"
        self.aligned = f"{self.out_dir}/aligned_events"
        self.checkpoint = f"{self.out_dir}/_stream_checkpoint"


def merge_event_batch(spark: SparkSession, batch: DataFrame, listings: DataFrame,
                      returns: DataFrame | None, tables: EventStreamTables, version: int,
                      buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge one micro-batch of records and re-align the events whose record changed.

    Without ``returns`` only the current records are kept.
    """
    staged = batch.select(*RAW_EVENT_COLUMNS).withColumn("bucket", bucket_of("event_id", buckets))
    changed = upsert(spark, staged, tables.current, ["event_id"], ["recorded_at"], "bucket",
                     version)
    if returns is None:
        return
    typed = changed.withColumn("event_date", parse_dayfirst_date("event_date"))
    events = resolve_tickers(typed, listings)
    # Only the returns of these events' tickers are sorted and searched.
    tickers = broadcast_if_small(events.select("ticker").distinct())
    returns = returns.join(tickers, "ticker", "left_semi")
    aligned = (align(events, returns, ["adj_close", "return", "market_return"])
               .select(*ALIGNED_STREAM_COLUMNS, "bucket"))
    append_rows(aligned, tables.aligned, "bucket", version)


def run_event_stream(spark: SparkSession, events_path: str, listings: DataFrame,
                     returns: DataFrame | None, out_dir: str, files_per_batch: int = 1,
                     buckets: int = DEFAULT_BUCKETS, available_now: bool = True):
    """Start the event stream; with ``available_now`` it processes what exists and stops."""
    tables = EventStreamTables(out_dir)

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        merge_event_batch(spark, batch, listings, returns, tables, epoch_id, buckets)

    writer = (event_stream(spark, events_path, files_per_batch).writeStream
              .foreachBatch(on_batch).option("checkpointLocation", tables.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def compact_event_tables(spark: SparkSession, out_dir: str, every: int = 1) -> int:
    """Compact the tables below ``out_dir`` that have ``every`` new micro-batches; returns how many did."""
    tables = EventStreamTables(out_dir)
    return sum(compact(spark, path, ["event_id"], "bucket", every) for path in (tables.current, tables.aligned))


def read_stream_aligned(spark: SparkSession, out_dir: str) -> DataFrame:
    """Aligned events an event stream maintains under ``out_dir``."""
    aligned = current_rows(spark, EventStreamTables(out_dir).aligned, ["event_id"],
                           ALIGNED_STREAM_COLUMNS)
    if aligned is None:
        return spark.createDataFrame(
            [], "event_id string, event_date date, trading_date date, ticker string, "
                "adj_close double, return double, market_return double")
    return aligned


def read_current_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current raw record of every event an event stream has seen."""
    current = current_rows(spark, EventStreamTables(out_dir).current, ["event_id"],
                           RAW_EVENT_COLUMNS)
    if current is None:
        return spark.createDataFrame([], schemas.GAME_EVENTS).select(*RAW_EVENT_COLUMNS)
    return current
