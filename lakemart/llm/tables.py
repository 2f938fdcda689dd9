"""Corpus table schemas, and helpers that operators use to prepare documents and join results back to them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{source_dir}/{name}.parquet")


def or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. All rows with a null id are kept.

    Checks for duplicate ids eagerly, so the texts are shuffled only if there are any.
    """
    non_null_df = docs.filter(F.col("doc_id").isNotNull())
    if non_null_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    rank_col = _temp_column_name()
    dedup_window = Window.partitionBy("doc_id").orderBy(
        F.desc("text"), F.to_json(F.struct("*"))
    )
    deduplicated_df = (
        non_null_df.withColumn(rank_col, F.row_number().over(dedup_window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )
    return deduplicated_df.union(docs.filter(F.col("doc_id").isNull()))


def select_comparable_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` for comparison, excluding documents with a null id."""
    return docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"), "text"
    )


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in bytes. Triggers a Spark job."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating the struct only once."""
    temp_col = _temp_column_name()
    return _flatten_struct(df.withColumn(temp_col, struct_col), temp_col)


def join_results(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join ``results_df``, which must be unique by ``doc_id``. Its columns are null for unmatched documents."""
    temp_col = _temp_column_name()
    packed_df = results_df.select(
        "doc_id", F.struct(*results_df.drop("doc_id").columns).alias(temp_col)
    )
    return _flatten_struct(docs.join(packed_df, "doc_id", "left"), temp_col)


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
