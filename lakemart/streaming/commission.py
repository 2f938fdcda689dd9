"""Compute the platform commission per fare from order and payment streams, whichever side arrives first."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemart.functions.times import DAY_SECONDS
from lakemart.operators.cubes import union_by_name
from lakemart.operators.joins import join_dimension, filter_to_parent_key_range
from lakemart.plans.rides.rules import is_fare
from lakemart.sources.raw import stream_raw
from lakemart.sources.warehouse import Warehouse
from lakemart.streaming.sinks import BATCH_ID_COLUMN, AppendTable, TableStream

FARE_COLUMNS = ("amount", "coupon_amount")
COMMISSION_SCHEMA = """
    order_id bigint, amount decimal(18,2), coupon_amount decimal(18,2), dt string, product_id int,
    driver_price decimal(18,2), take_amount decimal(20,2)"""


def _include_adjacent_days(days: Collection[str]) -> set[str]:
    return {str(int(day) + offset) for day in days for offset in (-1, 0, 1)}


def _compute_new_commissions(staged_df: DataFrame, batch_id: int) -> DataFrame:
    """Compute commissions for the order and fare pairs that first match in this batch."""
    orders_df = staged_df.filter(F.col("order").isNotNull()).select(
        "order_id",
        "order.*",
        F.col("create_time").alias("ordered_at"),
        F.col(BATCH_ID_COLUMN).alias("order_batch"),
    )
    fares_df = (
        staged_df.filter(F.col("order").isNull())
        .groupBy("order_id", *FARE_COLUMNS, "create_time")
        .agg(F.min(BATCH_ID_COLUMN).alias("fare_batch"))
    )
    in_payment_window = F.try_subtract("create_time", "ordered_at").between(
        0, DAY_SECONDS
    )
    joined_df = join_dimension(
        fares_df, orders_df, ["order_id"], spread_by="create_time", counted_in=staged_df
    ).filter(in_payment_window)
    matches_df = joined_df.groupBy(
        "order_id", *FARE_COLUMNS, "dt", "product_id", "driver_price"
    ).agg(F.min(F.greatest("order_batch", "fare_batch")).alias("known_since"))
    commission = F.col("amount") + F.col("coupon_amount") - F.col("driver_price")
    return (
        matches_df.filter(F.col("known_since") == batch_id)
        .drop("known_since")
        .withColumn("take_amount", commission)
    )


def build_commission_stream(
    orders_df: DataFrame, payments_df: DataFrame, warehouse: Warehouse, name: str
) -> TableStream:
    """Append one row per order and distinct fare paid within a day of the order.

    A stream-stream join would either need unbounded state or, with a watermark, drop late rows. Instead, both inputs
    are staged in a table partitioned by creation day. Matching rows are at most a day apart, so a batch reads only its
    own and adjacent days, regardless of age. Days are epoch day numbers, so even out-of-range timestamps map to one.
    """
    order_struct = F.struct("dt", "product_id", "driver_price").alias("order")
    fares_df = payments_df.filter(is_fare() & F.col("create_time").isNotNull())
    combined_df = union_by_name(
        [
            orders_df.select("order_id", "create_time", order_struct),
            fares_df.select("order_id", "create_time", *FARE_COLUMNS),
        ]
    ).withColumn("dt", F.expr(f"create_time div {DAY_SECONDS}").cast("string"))
    staging_table = AppendTable(warehouse, f"{name}_arrivals", combined_df.schema)
    commission_table = AppendTable(
        warehouse, name, StructType.fromDDL(COMMISSION_SCHEMA)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_table.append(batch_df, batch_id)
        candidates_df = staging_table.read(
            _include_adjacent_days(staging_table.days_of(batch_id))
        )
        if batch_id > 0:
            candidates_df = filter_to_parent_key_range(
                candidates_df, staging_table.read(batch_id=batch_id), "order_id"
            )
        commission_table.append(
            _compute_new_commissions(candidates_df, batch_id), batch_id
        )

    return TableStream(
        combined_df.writeStream.foreachBatch(process_batch),
        warehouse,
        name,
        lambda: commission_table.read().drop(BATCH_ID_COLUMN),
    )


def stream_platform_take(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join the available ride orders and payments and return all fare commissions computed so far."""
    orders_df = stream_raw(spark, source_dir, "ride_orders")
    payments_df = stream_raw(spark, source_dir, "ride_payments")
    return build_commission_stream(
        orders_df, payments_df, Warehouse(spark, warehouse_dir), "app_fare_commission"
    ).catch_up()
