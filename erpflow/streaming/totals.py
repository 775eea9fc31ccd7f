"""Running totals from append-only extracts read as a stream.

Each micro-batch is reduced to partial totals per key and written to its
own folder ``batch_id=N`` (overwritten if the batch is replayed after a
failure, so a restart from the checkpoint never counts a row twice).  The
current totals are the sum of the partials.  No state store and no
watermark are involved: a row that arrives months late simply adds to its
key's total, and the per-batch work is proportional to the batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from erpflow.sources.raw import RAW_SCHEMAS, conform


def raw_schema(table: str) -> StructType:
    fields = ", ".join(f"{c} {t}" for c, t in RAW_SCHEMAS[table])
    return StructType.fromDDL(fields)


def read_extract_stream(spark: SparkSession, folder: str, table: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one raw table landing in ``folder``."""
    reader = spark.readStream.schema(raw_schema(table))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(folder), table)


def run_partial_totals(stream: DataFrame, partial: Callable[[DataFrame], DataFrame], output_dir: str,
                       checkpoint_dir: str) -> None:
    """Process every available file once: write the partial totals of each
    micro-batch, then stop."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_partials(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """All partial totals written so far (empty before the first batch)."""
    try:
        return spark.read.schema(schema).parquet(output_dir)
    except Exception as err:  # no batch written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


ITEM_REF = ["mandt", "vgbel", "vgpos"]


def delivery_partials(batch: DataFrame) -> DataFrame:
    return batch.groupBy(*ITEM_REF).agg(
        F.count(F.lit(1)).alias("delivery_items"),
        F.sum("lfimg").alias("delivered"),
        F.max("recordstamp").alias("last_recordstamp"),
    )


DELIVERY_PARTIALS = (
    "mandt string, vgbel string, vgpos string, delivery_items bigint, delivered decimal(25,3), "
    "last_recordstamp timestamp_ntz"
)


def delivery_item_totals(partials: DataFrame) -> DataFrame:
    """Delivered quantity, delivery item count and latest record stamp per
    referenced order item."""
    out = partials.groupBy(*ITEM_REF).agg(
        F.sum("delivery_items").alias("delivery_items"),
        F.sum("delivered").alias("delivered"),
        F.max("last_recordstamp").alias("last_recordstamp"),
    )
    return out.select(
        *ITEM_REF, F.col("delivery_items").cast("bigint"), F.col("delivered").cast("decimal(25,3)"),
        "last_recordstamp",
    )


def receipt_partials(batch: DataFrame) -> DataFrame:
    moves = batch.where(F.col("vgabe") == "1")
    receipt = F.col("bwart") == "101"
    return moves.groupBy("mandt", "budat").agg(
        F.count_if(receipt).alias("receipts"),
        F.sum(F.when(receipt, F.col("menge"))).alias("received"),
        F.count_if(F.col("bwart").isin("122", "161")).alias("rejections"),
        F.count_if(F.col("bwart") == "102").alias("reversals"),
    )


RECEIPT_PARTIALS = (
    "mandt string, budat date, receipts bigint, received decimal(25,3), rejections bigint, reversals bigint"
)


def daily_receipt_totals(partials: DataFrame) -> DataFrame:
    """Receipts, received quantity, rejections and reversals per tenant and
    posting date."""
    out = partials.groupBy("mandt", "budat").agg(
        F.sum("receipts").alias("receipts"),
        F.sum("received").alias("received"),
        F.sum("rejections").alias("rejections"),
        F.sum("reversals").alias("reversals"),
    )
    return out.select(
        "mandt", "budat", F.col("receipts").cast("bigint"), F.col("received").cast("decimal(25,3)"),
        F.col("rejections").cast("bigint"), F.col("reversals").cast("bigint"),
    )
