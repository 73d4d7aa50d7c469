"""Structured Streaming jobs: landing files and pushed feature events.

Every job takes a streaming DataFrame, an output location and a checkpoint
folder, and returns the started ``StreamingQuery``.  Restarting with the
same checkpoint resumes where the last committed batch ended.  Sinks are
exactly-once: either Spark's file sink (which commits through its own log)
or ``foreachBatch`` writing each batch to its own folder with overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txlab.operators.profile import length_between
from txlab.plans.hourly import column_sum
from txlab.plans.online_table import HISTORY_COLUMNS, HISTORY_SCHEMA, merge_online, read_online
from txlab.plans.transactions import FIELDS, REASONS, classify_checked, with_checks
from txlab.sources.files import read_lines
from txlab.sources.versions import read_latest, write_version
from txlab.streaming.batches import read_batches, write_batch

TYPED_SCHEMA = (
    "transaction_id BIGINT, tx_datetime TIMESTAMP, customer_id BIGINT, terminal_id BIGINT, tx_amount DOUBLE,"
    " tx_time_seconds BIGINT, tx_time_days INT, tx_fraud INT, tx_fraud_scenario INT"
)
COUNT_SCHEMA = "reason STRING, rows BIGINT"
SEEN_SCHEMA = "a BIGINT, b BIGINT, day DATE"
SEEN_FILES = 4  # that a batch adds for each transaction day


def _start(df_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def running_sum(
    fields: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the total of the integer ``field`` of landing CSV files.

    The running total is Spark's own aggregation state, checkpointed with
    each batch; after every batch the one-row total is written as a new
    version of the table at ``output`` (a replayed batch rewrites the same
    version).
    """
    total = column_sum(fields)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.coalesce(1), output, batch_id + 1)

    return _start(total.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, available_now)


def clean_lines_stream(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each distinct valid line once, across all files ever seen.

    The set of lines already written is streaming state keyed by the line,
    spread over the cluster and checkpointed; the Parquet file sink commits
    each batch exactly once.
    """
    kept = lines.where(length_between("value")).select(
        "value", F.length("value").cast("int").alias("len"), "file"
    )
    unique = kept.dropDuplicates(["value"])
    return _start(unique.writeStream.format("parquet").outputMode("append").option("path", output), checkpoint, available_now)


def _append_pushes(batch: DataFrame, history: str, batch_id: int) -> None:
    """Put a batch in a folder of its own below the history, replacing what a failed attempt left there.

    The folder's name isn't of the ``key=value`` kind, so files that lie in ``history`` stay
    visible to any reader.
    """
    batch.select(*HISTORY_COLUMNS).write.mode("overwrite").parquet(f"{history}/pushed/batch-{batch_id:09d}")


def read_history(spark, history: str) -> DataFrame:
    """The whole offline history: the files in ``history`` and every pushed batch."""
    reader = spark.read.schema(HISTORY_SCHEMA).option("recursiveFileLookup", True)
    return reader.parquet(history).select(*HISTORY_COLUMNS)


def push_offline(events: DataFrame, history: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append pushed events to the offline history exactly once (late events kept).

    ``history`` may hold files already; read everything with :func:`read_history`.
    """
    push = lambda batch, batch_id: _append_pushes(batch, history, batch_id)
    return _start(events.writeStream.foreachBatch(push), checkpoint, available_now)


def push_online(
    events: DataFrame, online_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Merge every batch of pushed events into the online table, rewriting only the buckets that hold its drivers.

    The newest row per driver wins whatever the arrival order, so a replayed batch changes nothing.
    """

    def push(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        merge_online(batch, online_root)
        batch.unpersist()

    return _start(events.writeStream.foreachBatch(push), checkpoint, available_now)


def push_to_both(
    events: DataFrame, online_root: str, history: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Bring every pushed event to the online table and the offline history.

    A batch counts as done only after both writes, and each write can be repeated, so a
    stop between them leaves nothing out of step after a restart.
    """

    def push(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _append_pushes(batch, history, batch_id)
        merge_online(batch, online_root)
        batch.unpersist()

    return _start(events.writeStream.foreachBatch(push), checkpoint, available_now)


def latest_online(spark, online_root: str) -> DataFrame:
    """The online table after the last finished merge."""
    return read_online(spark, online_root)


def _without_seen(checked: DataFrame, seen: DataFrame, days: list) -> DataFrame:
    """Classified rows of one batch, those of them marked as duplicates that an earlier batch brought.

    Only the first of equal rows can be new, so each row of ``seen`` meets at most one.
    Equal rows share their transaction day, so only ``days``, those of the batch, are read.
    """
    known = seen.where(F.col("day").isin(days)).withColumn("known", F.lit(True))
    reason = F.when(F.col("known"), "duplicate").otherwise(F.col("reason"))
    return checked.join(known, ["day", "a", "b"], "left").withColumn("reason", reason)


def clean_transactions_stream(files: DataFrame, output_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Clean landing transaction files batch by batch, with global de-duplication.

    ``files`` is a stream of paths (:func:`txlab.streaming.sources.file_stream`).  Each
    batch reads its files in splits, however large they are, and classifies their rows as
    the batch job does.  Rows that came in earlier batches are known by 128 bits of hash,
    kept under ``output_root/seen`` by transaction day.

    Each batch writes accepted rows, rejected rows with their cause and its
    per-cause counts under ``output_root/{accepted,quarantine,counts}/batch=<id>``,
    then the running totals as a new version of ``output_root/totals``.
    """
    paths = {name: f"{output_root}/{name}" for name in ("accepted", "quarantine", "counts", "totals", "seen")}
    values = [part for f in FIELDS for part in (F.col(f), F.col(f).isNull())]  # a hash alone passes over NULLs
    first = F.coalesce(F.col("reason"), F.lit("rule")) == "rule"
    day = F.date_from_unix_date(F.floor(F.unix_micros("tx_datetime") / 86_400_000_000).cast("int"))
    identity = {
        "day": F.when(first, day),
        "a": F.when(first, F.xxhash64(*values)),
        "b": F.when(first, F.xxhash64(F.lit(1), *values)),
    }

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = [r["path"] for r in batch.collect()]
        typed = with_checks(read_lines(spark, landed, line_numbers=True)).drop("__key").persist()
        seen = read_batches(spark, paths["seen"], SEEN_SCHEMA, before=batch_id)
        days = [r["day"] for r in typed.select(day.alias("day")).distinct().collect()]  # before the costly classification
        keyed = typed.withColumn("__key", F.struct(*FIELDS))
        checked = _without_seen(classify_checked(keyed).withColumns(identity), seen, days).persist()
        write_batch(checked.where(F.col("reason").isNull()).select(*FIELDS), paths["accepted"], batch_id)
        rejected = checked.where(F.col("reason").isNotNull())
        write_batch(rejected.select("file", "line_no", "value", "reason"), paths["quarantine"], batch_id)
        write_batch(rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")), paths["counts"], batch_id)
        # A few files for each day, not one from every task.
        new = checked.where(first).select("a", "b", "day").repartition("day", F.pmod("a", F.lit(SEEN_FILES)))
        write_batch(new, paths["seen"], batch_id, by=["day"])
        totals = read_batches(spark, paths["counts"], COUNT_SCHEMA, before=batch_id + 1)
        write_version(totals.groupBy("reason").agg(F.sum("rows").alias("rows")).coalesce(1), paths["totals"], batch_id + 1)
        checked.unpersist()
        typed.unpersist()

    return _start(files.writeStream.foreachBatch(process), checkpoint, available_now)


def defect_totals(spark, output_root: str) -> DataFrame:
    """Running per-cause counts after the last finished batch."""
    latest = read_latest(spark, f"{output_root}/totals")
    if latest is None:
        return spark.createDataFrame([], COUNT_SCHEMA)
    return latest.where(F.col("reason").isin(*REASONS)).select("reason", F.col("rows").cast("bigint"))
