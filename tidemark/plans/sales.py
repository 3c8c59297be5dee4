"""The sales fact table: order lines with their order and customer as they stood when the line changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json_text import image_map
from tidemark.operators.mirror import loaded_rows, state_events
from tidemark.operators.sequence import last_before, seq_bucketing
from tidemark.plans.common import feed, output, staged, tables

LINES, ORDERS, CUSTOMERS = ("shop", "order_lines"), ("shop", "orders"), ("crm", "customers")


def _of(table: tuple[str, str]) -> Column:
    return (F.col("db_name") == table[0]) & (F.col("table_name") == table[1])


def _field(name: str, kind: str) -> Column:
    """A column of the row image ``row``, null where it does not fit the type."""
    return F.try_variant_get(F.col("image")[name], "$", kind).alias(name)


def _row_key(column: str, value: Column) -> Column:
    """The key string of a table whose only key column is ``column``."""
    return F.concat(F.lit(f"{column}="), value.cast("string"), F.lit("|"))


def order_line_facts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One row per order-line change with an after image: the line, its amount, and its order and customer at that commit.

    The order is looked up in the history of all orders as of the line's ``seq``, then that order's customer in the history of
    customers.  A row that did not exist then leaves nulls.  Later changes never alter a fact, so the table can be appended to.
    """
    t = tables(spark, feed_dir)
    changes = feed(spark, feed_dir).where(_of(LINES) | _of(ORDERS) | _of(CUSTOMERS))
    lines = changes.where(_of(LINES)).select(F.lit(LINES[0]).alias("db_name"), F.lit(LINES[1]).alias("table_name"), F.lit(None).cast("string").alias("key"), "seq", "es", "type", F.col("after_text").alias("row"))
    history = state_events(loaded_rows(t.replica_rows()), changes).where(_of(ORDERS) | _of(CUSTOMERS))
    # The feed is parsed once; what follows reads the images of three tables.
    events = staged(lines.unionByName(history), output(spark, feed_dir, "sales/events")).withColumn("image", image_map(F.col("row")))

    def versions(table: tuple[str, str], *fields: Column) -> DataFrame:
        return events.where(_of(table)).select("key", "seq", *fields)

    orders = versions(ORDERS, _field("status", "string"), _field("currency", "string"), _field("customer_id", "bigint"))
    customers = versions(CUSTOMERS, _field("tier", "string"))
    line = [_field(name, kind) for name, kind in (("order_id", "bigint"), ("line_no", "int"), ("sku", "string"), ("qty", "int"), ("price", "decimal(10,2)"))]
    facts = events.where(_of(LINES) & F.col("row").isNotNull()).select("seq", *line)
    bucketing = seq_bucketing(t.change_log())

    facts = last_before(facts.withColumn("key", _row_key("order_id", F.col("order_id"))), orders, "key", "seq", ["status", "currency", "customer_id"], bucketing)
    facts = facts.withColumns({"order_status": F.col("found.status"), "currency": F.col("found.currency"), "customer_id": F.col("found.customer_id")})
    facts = last_before(facts.drop("found").withColumn("key", _row_key("id", F.col("customer_id"))), customers, "key", "seq", ["tier"], bucketing)
    amount = (F.col("qty").cast("decimal(10,0)") * F.col("price")).cast("decimal(21,2)")
    facts = facts.select(
        "seq", "order_id", "line_no", "sku", "qty", "price", amount.alias("amount"), "order_status", "currency", "customer_id", F.col("found.tier").alias("customer_tier")
    )
    return staged(facts, output(spark, feed_dir, "sales/order_line_facts"))
