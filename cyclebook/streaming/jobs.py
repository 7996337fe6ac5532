"""Continuous versions of the load, as Structured Streaming queries.

Feeds are read as file streams (new Parquet files are picked up as they land)
from the mark of the control log onwards.  Every sink is exactly-once:

* staging writes through the file sink, whose commit log makes a restarted
  query resume from the last committed micro-batch;
* routing and counts write each micro-batch with ``foreachBatch`` into a
  partition named after the batch id, so a replayed batch replaces its own rows;
* statement summaries are maintained incrementally: each micro-batch stores
  its staged rows, recomputes the statements of only the (account, cut-off)
  pairs it touched from everything stored so far, and upserts them, so rows
  of one invoice may arrive in any order and in any file.

A micro-batch that is read several times is stored for that long, not cached: a
cached partition is read by one task, however large its file is once unpacked.

Checkpoints and outputs live under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql import functions as F

from cyclebook.config import DEFAULT_RUN_TS, as_utc
from cyclebook.functions.dates import load_time, local_wall_clock
from cyclebook.functions.text import strip_padding
from cyclebook.operators import routing, statements
from cyclebook.operators.incremental import Mark, from_micros, read_mark, since_mark
from cyclebook.operators.staging import STAGED_COLUMNS, stage_rows
from cyclebook.plans.daily_load import SUMMARY, SUMMARY_KEY
from cyclebook.session import new_store_dir, prepare
from cyclebook.sinks.store import BATCH, Store
from cyclebook.sources.contracts import CONTRACTS
from cyclebook.sources.feeds import FEED_SCHEMAS, feed_location, load_inputs, read_table

# Spark skips files much older than the newest one it has seen; late files must count.
MAX_FILE_AGE = "36500d"


def feed_stream(spark: SparkSession, base_dir: str, feed: str, env: str = "prd",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed as a file stream with its declared schema."""
    path = feed_location(base_dir, feed, env)
    # A file source needs a folder or a pattern; a one-character class turns a
    # single file's path into a pattern that matches it.
    pattern = path[:-1] + f"[{path[-1]}]"
    reader = spark.readStream.schema(FEED_SCHEMAS[feed]).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def _mark(spark: SparkSession, base_dir: str, store: Store, stream: str) -> Mark:
    """The mark at the first start of a stream, kept for its restarts.

    The control log moves on between two runs; a newer mark would filter out
    files that the stream has not read yet.
    """
    saved = f"start_{stream}"
    if not store.exists(saved):
        mark = read_mark(load_inputs(spark, base_dir).control_log)
        micros = int((as_utc(mark.ts) - from_micros(0)) / dt.timedelta(microseconds=1))
        store.replace(spark.createDataFrame([(mark.date, micros)], "MARK_DATE string, MARK_MICROS long"), saved)
    row = store.read(saved).first()
    return Mark(row["MARK_DATE"], from_micros(row["MARK_MICROS"]))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _checkpoint(store: Store, name: str) -> str:
    return os.path.join(store.root, "_checkpoints", name)


# -- staging ------------------------------------------------------------------
def stage_stream(spark: SparkSession, base_dir: str, kind: str, mark: Mark) -> DataFrame:
    return stage_rows(since_mark(feed_stream(spark, base_dir, kind), mark), kind)


def account_staging_writer(spark: SparkSession, base_dir: str, store: Store) -> DataStreamWriter:
    """Staged invoice headers appended to the accounts work table through the file sink."""
    staged = stage_stream(spark, base_dir, "accounts", _mark(spark, base_dir, store, "accounts"))
    return (staged.writeStream.format("parquet").option("path", store.path("work_accounts"))
            .option("checkpointLocation", _checkpoint(store, "work_accounts")))


def streaming_account_staging(spark: SparkSession, base_dir: str, store_dir: str | None = None):
    """Stage invoice headers as files land; the work table grows batch by batch."""
    prepare(spark)
    store = Store(spark, store_dir or new_store_dir(spark, "stream-staging"))
    _run(account_staging_writer(spark, base_dir, store).trigger(availableNow=True).start())
    return spark.read.schema(CONTRACTS["stage_accounts"]).parquet(store.path("work_accounts"))


# -- transaction routing -----------------------------------------------------------
def transaction_routing_writer(spark: SparkSession, base_dir: str,
                               store: Store) -> DataStreamWriter:
    """Routed transactions and their rejected rows, stored per micro-batch."""
    routed = routing.route_transactions(
        stage_stream(spark, base_dir, "transactions", _mark(spark, base_dir, store, "transactions")))

    def write(batch: DataFrame, epoch: int) -> None:
        batch_id = f"e{epoch}"
        store.write_batch(batch, "router_transactions", batch_id)
        stored = store.read_batches("router_transactions", {batch_id}).drop(BATCH)
        store.write_batch(routing.rejected_transactions(stored), "rejected_transactions", batch_id)

    return (routed.writeStream.foreachBatch(write)
            .option("checkpointLocation", _checkpoint(store, "router_transactions")))


def streaming_transaction_routing(spark: SparkSession, base_dir: str, store_dir: str | None = None):
    """Route transactions as they land; rejected rows reach the reject table per batch."""
    prepare(spark)
    store = Store(spark, store_dir or new_store_dir(spark, "stream-routing"))
    _run(transaction_routing_writer(spark, base_dir, store).trigger(availableNow=True).start())
    if not store.exists("router_transactions"):
        return spark.createDataFrame([], CONTRACTS["route_transactions"])
    return store.read("router_transactions").drop(BATCH)


# -- running route counts -------------------------------------------------------------
def count_routes(spark: SparkSession, store: Store, master: DataFrame, batch: DataFrame, epoch: int) -> None:
    """Add one micro-batch to the running counts.

    The invoice rows counted so far are stored per cut-off date.  A batch is
    compared only with those of its own cut-offs, so memory does not grow with
    the stream, and a row that repeats an earlier one is found however late it lands.
    """
    batch_id = f"e{epoch}"
    invoices = _staged_from_union(batch, "accounts")
    cutoffs = [r[0] for r in invoices.select("DATA_CORTE").distinct().collect()]  # calendar dates
    earlier = store.batches("counted_invoices") - {batch_id}
    new = invoices.distinct()
    if earlier and cutoffs:
        seen = store.read_batches("counted_invoices", earlier).filter(F.col("DATA_CORTE").isin(cutoffs))
        new = new.subtract(seen.select(*new.columns))
    store.write_batch(new, "counted_invoices", batch_id, partition_by=("DATA_CORTE",))
    new = store.read_batches("counted_invoices", {batch_id}).drop(BATCH)

    routed = {"invoices": routing.route_distinct_invoices(new, master, load_time(DEFAULT_RUN_TS)),
              "transactions": routing.route_transactions(_staged_from_union(batch, "transactions"))}
    key = ["ROUTER", "DATA_CORTE", "NOME_ARQUIVO", "ROUTE_GROUP"]
    tagged = [rows.select(F.lit(router).alias("ROUTER"), *key[1:]) for router, rows in routed.items()]
    counts = tagged[0].unionByName(tagged[1]).groupBy(*key).agg(F.count(F.lit(1)).alias("ROWS"))
    store.write_batch(counts, "route_counts_added", batch_id)
    store.replace(store.read("route_counts_added").groupBy(*key).agg(F.sum("ROWS").alias("ROWS")), "route_counts")


def route_counts_writer(spark: SparkSession, base_dir: str, store: Store,
                        max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """Running route counts, brought up to date after every micro-batch."""
    mark = _mark(spark, base_dir, store, "route_counts")
    master = read_table(spark, base_dir, "account_master")
    stream = _feeds_stream(spark, base_dir, mark, ("accounts", "transactions"), max_files_per_trigger)

    def write(batch: DataFrame, epoch: int) -> None:
        with store.scratch(batch, "micro_batch") as rows:
            count_routes(spark, store, master, rows, epoch)

    return (stream.writeStream.foreachBatch(write)
            .option("checkpointLocation", _checkpoint(store, "route_counts")))


def streaming_route_counts(spark: SparkSession, base_dir: str, store_dir: str | None = None,
                           max_files_per_trigger: int | None = None):
    """Running rows per router, cut-off, file and route for invoices and transactions."""
    prepare(spark)
    store = Store(spark, store_dir or new_store_dir(spark, "stream-counts"))
    _run(route_counts_writer(spark, base_dir, store, max_files_per_trigger).trigger(availableNow=True).start())
    if not store.exists("route_counts"):
        return spark.createDataFrame([], "ROUTER string, DATA_CORTE string, NOME_ARQUIVO string, ROUTE_GROUP string, ROWS bigint")
    return store.read("route_counts")


# -- incremental statement summary ------------------------------------------------------
FEEDS = ("accounts", "transactions", "customers", "barcodes")


def _feeds_stream(spark: SparkSession, base_dir: str, mark: Mark, feeds: tuple[str, ...],
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Several feeds as one stream, each row tagged with its feed."""
    parts = [since_mark(feed_stream(spark, base_dir, f, max_files_per_trigger=max_files_per_trigger),
                        mark).withColumn("_feed", F.lit(f))
             for f in feeds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def _staged_from_union(batch: DataFrame, kind: str) -> DataFrame:
    cols = ["ingestion_source", "ingestion_ref_date", "ingestion_timestamp"]
    cols += [src for src, _ in STAGED_COLUMNS[kind]]
    return stage_rows(batch.filter(F.col("_feed") == kind).select(*cols), kind)


def refresh_statements(spark: SparkSession, store: Store, master: DataFrame, batch: DataFrame,
                       epoch: int) -> None:
    """Store one micro-batch and upsert the statements of the invoices it touched."""
    batch_id = f"e{epoch}"
    touched = []
    for kind in FEEDS:
        staged = _staged_from_union(batch, kind)
        store.write_batch(staged, f"stream_{kind}", batch_id, partition_by=("DATA_CORTE",))
        touched.append(staged.select(strip_padding("NM_CONTA").alias("_acct"),
                                     F.col("DATA_CORTE").alias("_cut")))
    keys = touched[0]
    for t in touched[1:]:
        keys = keys.unionByName(t)
    keys = keys.distinct()

    # Stored rows are partitioned by cut-off date: the semi joins below read only touched cut-offs.
    def stored(kind: str) -> DataFrame:
        df = store.read(f"stream_{kind}").drop(BATCH)
        k = df.select("*", strip_padding("NM_CONTA").alias("_acct"),
                      F.col("DATA_CORTE").alias("_cut"))
        return k.join(keys, ["_acct", "_cut"], "left_semi").drop("_acct", "_cut")

    emitted = local_wall_clock(F.current_timestamp())
    accounts = stored("accounts").withColumn("CONTA_CONTA", strip_padding("NM_CONTA"))
    routed = routing.route_distinct_invoices(accounts.distinct(), master, emitted)
    valid = routing.valid_invoices(routed)
    # Reduced to their keys before the join, so that a heavy account does not land in one task.
    printable = routing.printable_transactions(routing.route_transactions(store.read("stream_transactions").drop(BATCH)))
    printed = routing.transaction_keys(printable).join(keys, ["_acct", "_cut"], "left_semi")
    pairs = routing.statement_pairs(valid, stored("customers"), stored("barcodes"))
    summary = statements.statement_summary_from_pairs(pairs, printed)
    # The stream's own statements are kept by invoice.  In the shared summary they
    # replace what earlier loads stored under their keys, and all stay beside each other.
    with store.scratch(summary, "touched") as touched_rows:
        store.upsert(touched_rows, "stream_summary", ["BILLING_DATE_FIM", "CONTA"], "BILLING_DATE_FIM")
        summary_keys = touched_rows.select(*[F.col(c).alias(f"_{c}") for c in SUMMARY_KEY]).distinct()
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SUMMARY_KEY]
        with store.scratch(store.read("stream_summary").join(summary_keys, same, "left_semi"), "own") as own:
            store.upsert(own, SUMMARY, SUMMARY_KEY, "CYCLE_DATE")


def statement_summary_writer(spark: SparkSession, base_dir: str, store: Store,
                             max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """Each micro-batch stored and the statements it touched upserted."""
    mark = _mark(spark, base_dir, store, "summary")
    master = read_table(spark, base_dir, "account_master")
    stream = _feeds_stream(spark, base_dir, mark, FEEDS, max_files_per_trigger)

    def write(batch: DataFrame, epoch: int) -> None:
        with store.scratch(batch, "micro_batch") as rows:
            refresh_statements(spark, store, master, rows, epoch)

    return (stream.writeStream.foreachBatch(write)
            .option("checkpointLocation", _checkpoint(store, "statement_summary")))


def streaming_statement_summary(spark: SparkSession, base_dir: str, store_dir: str | None = None,
                                max_files_per_trigger: int | None = None):
    """Statement summary rows maintained as the four feeds land, in any order."""
    prepare(spark)
    store = Store(spark, store_dir or new_store_dir(spark, "stream-summary"))
    writer = statement_summary_writer(spark, base_dir, store, max_files_per_trigger)
    _run(writer.trigger(availableNow=True).start())
    if not store.exists("statement_summary"):
        return spark.createDataFrame([], CONTRACTS["statement_summary"])
    return store.read("statement_summary")


# -- continuous operation -------------------------------------------------------------
WRITERS = {
    "streaming_account_staging": account_staging_writer,
    "streaming_transaction_routing": transaction_routing_writer,
    "streaming_route_counts": route_counts_writer,
    "streaming_statement_summary": statement_summary_writer,
}


def start(job: str, spark: SparkSession, base_dir: str, store_dir: str,
          every: str = "1 minute") -> StreamingQuery:
    """Start one of the streaming jobs continuously, one micro-batch per ``every``.

    It shares its sink and checkpoint with the catch-up form of the same job
    over ``store_dir``, so the two can alternate: either resumes where the
    other stopped.
    """
    prepare(spark)
    writer = WRITERS[job](spark, base_dir, Store(spark, store_dir))
    return writer.trigger(processingTime=every).start()
