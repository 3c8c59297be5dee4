"""Tables for the systems behind the feed: repairs of a consumer's mirror, and order documents for a search index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json_text import drop_null_members
from tidemark.operators.mirror import BASE_TYPE, IDENTITY, canonical_json, loaded_rows, present, state_events
from tidemark.plans.common import captured_feed, output, staged, tables, write_table
from tidemark.plans.mirror import replica_final_state
from tidemark.plans.reports import in_time_ranges, run_ranges


def resync_rows_after_gap(spark: SparkSession, feed_dir: str, job: str = "publish") -> DataFrame:
    """Writes that repair the mirror of a consumer who saw only the changes that runs of ``job`` covered.

    A row is repaired if only one of the true and the consumer's mirror has it, or if they differ: ``upsert`` with the true
    row, or ``delete``.  ``missed_changes`` counts the row's changes that no run covered.  Both mirrors come from one
    aggregation per row.
    """
    t = tables(spark, feed_dir)
    events = state_events(loaded_rows(t.replica_rows()), captured_feed(spark, feed_dir))
    events = staged(events, output(spark, feed_dir, "repairs/events"))
    changes = events.where(F.col("type") != BASE_TYPE)
    runs = run_ranges(spark, feed_dir).where(F.col("job_name") == job).select("start_ms", "stop_ms")
    seen = in_time_ranges(changes.select("seq", "es"), runs).select("seq").distinct().withColumn("seen", F.lit(True))
    changes = changes.join(seen, "seq", "left").withColumn("seen", F.coalesce("seen", F.lit(False)))
    events = events.where(F.col("type") == BASE_TYPE).withColumn("seen", F.lit(True)).unionByName(changes)
    event = F.struct("seq", "type", "row")
    rows = events.groupBy(*IDENTITY).agg(
        F.max(event).alias("true"), F.max(F.when(F.col("seen"), event)).alias("held"), F.count_if(~F.col("seen")).alias("missed_changes")
    )

    def row(last: str) -> Column:
        return F.when(present(F.col(last)), drop_null_members(F.col(last)["row"]))

    rows = rows.where("missed_changes > 0").select(*IDENTITY, row("true").alias("row_json"), row("held").alias("held"), "missed_changes")
    wrong = rows.where(~canonical_json(F.col("row_json")).eqNullSafe(canonical_json(F.col("held"))))
    repair = F.when(F.col("row_json").isNull(), "delete").otherwise("upsert").alias("repair")
    return staged(wrong.select(*IDENTITY, repair, "row_json", "missed_changes"), output(spark, feed_dir, f"repairs/{job}"))


def _field(name: str) -> Column:
    return F.get_json_object("row_json", f"$.{name}")


def _items(rows: DataFrame, order: Column, name: str) -> DataFrame:
    """A JSON array of the rows of each order."""
    items = F.array_sort(F.collect_list(F.struct(order.alias("place"), "row_json")))
    joined = F.array_join(F.transform(items, lambda i: i["row_json"]), ",")
    return rows.where("order_id is not null").groupBy("order_id").agg(F.concat(F.lit("["), joined, F.lit("]")).alias(name))


def order_documents(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One JSON document per live order: the order, its customer, and its lines and invoices in order.

    Lines and invoices without a live order are written to the table ``documents/without_order``.
    """
    rows = replica_final_state(spark, feed_dir)

    def table(db: str, name: str) -> DataFrame:
        return rows.where((F.col("db_name") == db) & (F.col("table_name") == name))

    orders = table("shop", "orders").select("key", F.col("row_json").alias("order"), _field("order_id").alias("order_id"), _field("customer_id").alias("customer_id"))
    customers = table("crm", "customers").select(_field("id").alias("customer_id"), F.col("row_json").alias("customer"))
    lines = table("shop", "order_lines").withColumn("order_id", _field("order_id"))
    invoices = table("billing", "invoices").withColumn("order_id", _field("order_id"))
    loose = lines.unionByName(invoices).join(orders.select("order_id"), "order_id", "left_anti")
    write_table(loose.select(*IDENTITY, "row_json"), output(spark, feed_dir, "documents/without_order"))

    found = orders.join(customers, "customer_id", "left")
    found = found.join(_items(lines, _field("line_no").cast("long"), "lines"), "order_id", "left")
    found = found.join(_items(invoices, _field("invoice_no"), "invoices"), "order_id", "left")
    customer = F.coalesce(F.concat(F.lit(',"customer":'), "customer"), F.lit(""))
    arrays = [F.coalesce(name, F.lit("[]")) for name in ("lines", "invoices")]
    document = F.concat(F.lit('{"order":'), "order", customer, F.lit(',"lines":'), arrays[0], F.lit(',"invoices":'), arrays[1], F.lit("}"))
    return staged(found.select("key", document.alias("document")), output(spark, feed_dir, "documents/orders"))
