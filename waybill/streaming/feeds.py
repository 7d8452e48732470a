"""Streaming sources for Parquet files that arrive incrementally."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType, StructField, StructType

from waybill import storage
from waybill.functions.columns import named
from waybill.literals import to_struct_type

# Default micro-batch size limit, which also bounds how much data is reprocessed after a failure.
BATCH_BYTES = 64 << 30


class ParquetSource:
    """A Parquet table to which files, partitions or whole deliveries are appended over time."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema)

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Read the table as a stream. Micro-batches contain complete deliveries in arrival order.

        For order-independent stages, set `batch_bytes` to limit micro-batches by size instead.
        """
        read_schema = StructType([*self.schema, StructField("delivery", IntegerType())])
        # A delivery may contain files written long before it arrives.
        reader = self.spark.readStream.schema(read_schema).option(
            "maxFileAge", "36500d"
        )
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        # Spark requires a glob pattern to stream a single file or a directory that does not exist yet.
        parent, _, name = storage.qualify_path(self.spark, self.path).rpartition("/")
        source_path = (
            self.path
            if storage.is_folder(self.spark, self.path)
            else f"{parent}/{{{name}}}"
        )
        return reader.parquet(source_path).select(*map(named, self.schema.names))

    def deliver(self, df: DataFrame, delivery_id: int) -> None:
        """Publish a delivery atomically. Republishing the same delivery is a no-op."""
        storage.publish(df, f"{self.path}/delivery={delivery_id}")


def run_available_now(*writers: DataStreamWriter) -> None:
    """Start streaming queries from their checkpoints, process all available data, and stop them."""
    with ExitStack() as stack:
        queries = []
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
            stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()
