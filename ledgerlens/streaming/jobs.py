"""Streaming refreshes over arriving invoices, orders and receivables.

Every job reads Parquet files as they land in a folder, keeps its progress and state in a
checkpoint folder (so a stopped job restarts where it left off without losing or recounting
rows) and keeps a result table current.

* Aggregates run as stateful streaming aggregations with no watermark, because late rows must
  still count.  Small results (branch x month, day x channel) are written whole per micro-batch;
  per-customer results are upserted for the changed customers only.  Either way, rewriting a
  batch after a restart gives the same table, so the sink is idempotent.
* De-duplication keeps every key seen in the state store and appends first arrivals through
  the file sink, whose commit log makes each micro-batch's output exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions import billed, channel_letter, month_label, open_receivable, qualifying_order
from ledgerlens.functions.codes import MOBILE, TELESALES
from ledgerlens.sources.curated import upsert
from ledgerlens.sources.schema import SCHEMAS

INVOICE_KEY = ["branch_id", "series", "invoice_no"]
ORDER_COLUMNS = ["branch_id", "seller_id", "ordered_at", "amount"]
# Version of the state each job keeps; bump it when a job's aggregation changes shape.
STATE_VERSION = "state-v2"


def read_stream(spark: SparkSession, folder: str, table: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of one table arriving in ``folder`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _overwrite_table(path: str, shape: Callable[[DataFrame], DataFrame] | None = None):
    def write(batch: DataFrame, _epoch: int) -> None:
        out = batch if shape is None else shape(batch)
        out.write.mode("overwrite").parquet(path)
    return write


def _start_complete(agg: DataFrame, checkpoint: str, table_path: str, name: str,
                    shape: Callable[[DataFrame], DataFrame] | None, available_now: bool) -> StreamingQuery:
    writer = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .foreachBatch(_overwrite_table(table_path, shape))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def billed_revenue_stream(stream: DataFrame, checkpoint: str, table_path: str,
                          available_now: bool = True) -> StreamingQuery:
    """Billed revenue and invoice count per branch and month; late rows always count."""
    agg = (
        stream.filter(billed("status"))
        .groupBy("branch_id", month_label("issued_at").alias("period"))
        .agg(
            F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(28,4)").alias("revenue"),
            F.count(F.lit(1)).alias("invoice_count"),
        )
    )
    return _start_complete(agg, checkpoint, table_path, "billed_revenue", None, available_now)


def _stack_channels(batch: DataFrame) -> DataFrame:
    structs = [
        F.struct(F.lit(name).alias("channel"), F.col(f"{key}_amount").alias("amount"), F.col(f"{key}_count").alias("order_count"))
        for name, key in ((TELESALES, "t"), (MOBILE, "m"), ("Total", "all"))
    ]
    return batch.select("day", F.inline(F.array(*structs)))


def channel_stats_stream(stream: DataFrame, checkpoint: str, table_path: str, branch: int | None = 0,
                         available_now: bool = True) -> StreamingQuery:
    """Daily order value and count for T, M and Total at the branch; late orders count on their day."""
    rows = stream.filter(qualifying_order("order_type", "status"))
    if branch is not None:
        rows = rows.filter(F.col("branch_id") == F.lit(branch))
    ch = channel_letter("origin")
    measures = []
    for key, cond in (("t", ch == F.lit(TELESALES)), ("m", ch == F.lit(MOBILE)), ("all", F.lit(True))):
        hit = F.coalesce(cond, F.lit(False))
        measures.append(F.coalesce(F.sum(F.when(hit, F.col("amount"))), F.lit(0)).cast("decimal(28,4)").alias(f"{key}_amount"))
        measures.append(F.count(F.when(hit, F.lit(1))).alias(f"{key}_count"))
    agg = rows.groupBy(F.col("ordered_at").cast("date").alias("day")).agg(*measures)
    return _start_complete(agg, checkpoint, table_path, "channel_stats", _stack_channels, available_now)


def open_receivables_stream(stream: DataFrame, checkpoint: str, table_path: str,
                            available_now: bool = True, buckets: int = 64) -> StreamingQuery:
    """Open receivable items and balance per customer, counted whenever the rows arrive.

    The per-customer state lives in the checkpoint; each micro-batch emits only the customers
    whose totals changed (update mode) and upserts them into the result table, which is bucketed
    by customer so a batch rewrites only the buckets it touches.  Re-running a batch after a
    restart writes the same totals again.
    """
    agg = (
        stream.filter(open_receivable("status", "balance"))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("open_items"), F.sum("balance").cast("decimal(28,4)").alias("open_balance"))
    )
    bucket = {"bucket": F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int")}

    def write(batch: DataFrame, _epoch: int) -> None:
        upsert(batch.sparkSession, batch, table_path, ["customer_id"], ["bucket"], bucket)

    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .queryName("open_receivables")
        .foreachBatch(write)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_open_receivables(spark: SparkSession, table_path: str) -> DataFrame:
    """The current open-receivable totals per customer."""
    return spark.read.parquet(table_path).select("customer_id", "open_items", "open_balance")


def unbilled_orders_stream(orders: DataFrame, links: DataFrame, checkpoint: str, table_path: str,
                           available_now: bool = True, buckets: int = 64) -> StreamingQuery:
    """Orders still waiting for an invoice, from a stream of orders and one of their invoice links.

    Both streams share one state per order number, so a link may arrive before, with or long after its order.
    A stream-to-stream outer join would need a watermark and lose late links. Rows of the same order are copies.
    Each micro-batch upserts the orders that it changed, with whether they still wait.
    """
    known = orders.filter(qualifying_order("order_type", "status")).select("order_no", *ORDER_COLUMNS, F.lit(1).alias("ordered"))
    linked = links.select("order_no", F.lit(1).alias("linked"))
    agg = known.unionByName(linked, allowMissingColumns=True).groupBy("order_no").agg(
        *(F.max(c).alias(c) for c in (*ORDER_COLUMNS, "ordered", "linked"))
    )
    bucket = {"bucket": F.pmod(F.xxhash64("order_no"), F.lit(buckets)).cast("int")}

    def write(batch: DataFrame, _epoch: int) -> None:
        changed = batch.filter("ordered = 1").select("order_no", *ORDER_COLUMNS, F.col("linked").isNull().alias("waiting"))
        upsert(batch.sparkSession, changed, table_path, ["order_no"], ["bucket"], bucket)

    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .queryName("unbilled_orders")
        .foreachBatch(write)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_unbilled_orders(spark: SparkSession, table_path: str) -> DataFrame:
    """The orders that wait for an invoice now."""
    return spark.read.parquet(table_path).filter("waiting").select("order_no", *ORDER_COLUMNS)


def invoice_dedup_stream(stream: DataFrame, checkpoint: str, table_path: str,
                         available_now: bool = True) -> StreamingQuery:
    """Pass each invoice key on the first time it arrives; re-deliveries are dropped at any lateness."""
    first = stream.dropDuplicates(INVOICE_KEY)
    writer = (
        first.writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", table_path)
        .queryName("invoice_dedup")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Block until an available-now query has processed everything that had arrived."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


STREAMING_BILLED_REVENUE_SQL = """
SELECT branch_id, strftime(issued_at, '%Y/%m') AS period, COALESCE(SUM(total), 0) AS revenue,
       COUNT(*) AS invoice_count
FROM invoices WHERE upper(rtrim(status)) = 'F' GROUP BY 1, 2
"""

STREAMING_CHANNEL_STATS_SQL = """
WITH o AS (
  SELECT CAST(ordered_at AS DATE) AS day, upper(substring(origin, 1, 1)) AS ch, amount FROM sales_orders
  WHERE branch_id = 0 AND upper(rtrim(order_type)) IS NOT NULL AND upper(rtrim(order_type)) <> 'C'
    AND upper(rtrim(status)) IN ('P', 'D')),
c(channel) AS (VALUES ('T'), ('M'), ('Total'))
SELECT o.day, c.channel,
       COALESCE(SUM(o.amount) FILTER (WHERE c.channel = 'Total' OR o.ch = c.channel), 0) AS amount,
       COUNT(*) FILTER (WHERE c.channel = 'Total' OR o.ch = c.channel) AS order_count
FROM o, c GROUP BY 1, 2
"""

STREAMING_OPEN_RECEIVABLES_SQL = """
SELECT customer_id, COUNT(*) AS open_items, SUM(balance) AS open_balance
FROM receivables WHERE upper(rtrim(status)) IN ('A', 'P') AND balance > 0 GROUP BY 1
"""

STREAMING_INVOICE_DEDUP_SQL = "SELECT DISTINCT * FROM invoices"

STREAMING_UNBILLED_ORDERS_SQL = """
SELECT DISTINCT order_no, branch_id, seller_id, ordered_at, amount FROM sales_orders
WHERE upper(rtrim(order_type)) <> 'C' AND upper(rtrim(status)) IN ('P', 'D') AND order_no NOT IN (SELECT order_no FROM order_invoices)
"""
