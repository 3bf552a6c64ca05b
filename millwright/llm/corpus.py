"""Reading the corpus tables and naming their rows.

A document row is named by its ``doc_id`` together with a hash of its text:
ids may be null or repeated, but two rows that agree on both are exact repeats
and always get the same result.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.session import checkpoint_dir

ROW_KEY = ["doc_id", "text_key"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and ``text`` (null read as empty) of every row; other columns are left out."""
    text = F.coalesce(docs["text"], F.lit(""))
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def same_row(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on the row name; a null id matches a null id."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_key"] == right["text_key"])


def rows_of(docs: DataFrame, names: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs``, all columns as they are, that ``names`` holds (``left_semi``) or lacks (``left_anti``)."""
    key = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    named = names.select(F.col("doc_id").alias("_named_id"), F.col("text_key").alias("_named_key"))
    return docs.join(named, docs["doc_id"].cast("long").eqNullSafe(named["_named_id"]) & (key == named["_named_key"]), how)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the session's shared checkpoint folder and read back.

    Later steps start from the files, so they neither repeat the work nor
    depend on the executors that did it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of a query that runs inside go as soon as it ends.

    Otherwise they stay until the driver collects its garbage, and those of
    several passes over a corpus add up.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
