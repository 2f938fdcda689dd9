"""Referral chains between passengers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.operators.graphs import find_roots
from lakemart.operators.joins import join_dimension
from lakemart.sources.partitions import on_day
from lakemart.sources.raw import read_raw

NO_INVITER = 0


def resolve_referral_chains(passengers: DataFrame) -> DataFrame:
    """Return each passenger's root referrer, depth from the root and referral tree size.

    Passengers in or descended from a cycle get nulls for all three and are flagged ``in_loop``.
    """
    edges = passengers.select(
        "passenger_id", F.nullif("inviter_id", F.lit(NO_INVITER))
    ).toDF("node", "parent")
    roots = find_roots(edges.distinct())
    tree_sizes = roots.groupBy("root").agg(F.count("*").alias("tree_size"))
    return join_dimension(roots, tree_sizes, ["root"], spread_by="node").select(
        F.col("node").alias("passenger_id"),
        F.col("root").alias("root_id"),
        F.col("depth").cast("int"),
        "tree_size",
        F.col("root").isNull().alias("in_loop"),
    )


def passenger_invite_chains(
    spark: SparkSession, source_dir: str, day: date
) -> DataFrame:
    """Resolve the referral chains in a day's passenger snapshot, for referral attribution and cycle detection."""
    return resolve_referral_chains(
        read_raw(spark, source_dir, "passenger_snapshots").filter(on_day(day))
    )
