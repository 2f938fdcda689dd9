"""Borrower checks: repeat loans, and groups of borrowers who share phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.numbers import total
from lakemart.operators.checks import find_duplicate_keys
from lakemart.operators.graphs import connected_components
from lakemart.operators.joins import join_dimension
from lakemart.operators.sequences import bucket_by_sort_range, with_previous
from lakemart.plans.loans.rules import (
    VEHICLE_DISBURSED,
    entry_date,
    is_disbursed,
    is_phone,
    is_vehicle,
    filter_disbursed_phone_loans,
)
from lakemart.sources.raw import read_raw
from lakemart.sources.scratch import materialize_with_count

WAITING_MONTHS = 3

# Phone numbers of the borrower, a relative and the two guarantors.
PHONE_COLUMNS = (
    "cell_phone",
    "related.cln_cell_phone",
    "related.w1_cell_phone",
    "related.w2_cell_phone",
)
MIN_PHONE_DIGITS = 7


def find_repeat_borrowers(orders: DataFrame) -> DataFrame:
    """Return borrowers with two or more disbursed phone loans, with their first and last entry dates."""
    date_aggs = {"first_entry": F.min(entry_date()), "last_entry": F.max(entry_date())}
    repeat_borrowers = find_duplicate_keys(
        orders.filter(is_phone() & is_disbursed()), ["borrower_id"], date_aggs
    )
    return repeat_borrowers.withColumnRenamed("row_count", "loan_cnt")


def find_early_repeat_loans(
    orders: DataFrame, waiting_months: int = WAITING_MONTHS
) -> DataFrame:
    """Return disbursed phone loans entered within the waiting period after the borrower's previous loan."""
    partition_keys = ["borrower_id"]
    sort_keys = ["create_time", "order_id"]
    loans = bucket_by_sort_range(
        filter_disbursed_phone_loans(orders).select(
            *partition_keys, *sort_keys, "entry_date"
        ),
        partition_keys,
        sort_keys,
    )
    loans_with_previous = with_previous(
        loans, partition_keys, sort_keys, ["order_id", "entry_date"]
    )
    return loans_with_previous.select(
        "order_id",
        "borrower_id",
        "entry_date",
        F.col("previous.order_id").alias("previous_order_id"),
        F.col("previous.entry_date").alias("previous_entry_date"),
        F.add_months("previous.entry_date", waiting_months).alias("allowed_from"),
    ).filter(F.col("entry_date") < F.col("allowed_from"))


def build_shared_phone_edges(orders: DataFrame) -> DataFrame:
    """Build edges from each borrower ``a`` sharing a phone number to its minimum borrower ID ``b``, avoiding an all-pairs join."""
    raw_phones = orders.select(
        "order_id", "borrower_id", F.explode(F.array(*PHONE_COLUMNS)).alias("number")
    )
    normalized_phones = raw_phones.dropna().withColumn(
        "number", F.regexp_replace("number", "[^0-9]+", "")
    )
    valid_phones = normalized_phones.filter(
        (F.length("number") >= MIN_PHONE_DIGITS) & (F.ltrim("number", F.lit("0")) != "")
    )
    borrower_id_ranges = valid_phones.groupBy("number").agg(
        F.min("borrower_id").alias("b"), F.max("borrower_id").alias("highest")
    )
    shared_phones, shared_count = materialize_with_count(
        borrower_id_ranges.filter(F.col("b") < F.col("highest")).drop("highest")
    )
    joined = join_dimension(
        valid_phones, shared_phones, ["number"], "order_id", shared_count
    )
    return joined.select(F.col("borrower_id").alias("a"), "b").dropna()


def build_contact_groups(orders: DataFrame) -> DataFrame:
    """Return each borrower's contact group, identified by its minimum borrower ID, with its size and disbursed credit."""
    is_disbursed_loan = (is_phone() & is_disbursed()) | (
        is_vehicle() & (F.col("order_status") == VEHICLE_DISBURSED)
    )
    borrowers = orders.groupBy("borrower_id").agg(
        total("loan_amount", where=is_disbursed_loan).alias("credit")
    )
    groups = connected_components(build_shared_phone_edges(orders)).withColumnRenamed(
        "node", "borrower_id"
    )
    members, member_count = materialize_with_count(
        borrowers.join(groups, "borrower_id", "left").withColumn(
            "group_id", F.coalesce("group_id", "borrower_id")
        )
    )
    group_totals = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("credit").alias("group_credit")
    )
    members_with_totals = join_dimension(
        members, group_totals, ["group_id"], "borrower_id", member_count
    )
    return members_with_totals.select(
        "borrower_id", "group_id", "group_size", "group_credit"
    )


def borrowers_funded_twice(spark: SparkSession, source_dir: str) -> DataFrame:
    """List borrowers who exceed the limit of one disbursed phone loan."""
    return find_repeat_borrowers(read_raw(spark, source_dir, "loan_orders"))


def repeat_loan_violations(
    spark: SparkSession, source_dir: str, waiting_months: int = WAITING_MONTHS
) -> DataFrame:
    """List the phone loans that were granted within the waiting period."""
    return find_early_repeat_loans(
        read_raw(spark, source_dir, "loan_orders"), waiting_months
    )


def borrower_contact_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group borrowers transitively linked by shared phone numbers to measure credit exposure per group."""
    return build_contact_groups(read_raw(spark, source_dir, "loan_orders"))
