"""State that a stream carries from one micro-batch to the next, and results in one folder per batch.

For jobs whose state is a table of its own: each micro-batch reads what the batch
before it left waiting, and writes its results together with what it leaves waiting in
turn. A batch that is run again after a failure reads the same state and replaces its
own folder, so nothing is repeated or lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callstream.sinks.files import read_written
from callstream.streaming.runner import drain

WAITING = "waiting"


class BatchOutputs:
    """Rows of ``schema`` split by ``output``; those of output ``waiting`` are the state.

    ``mark`` is a number that travels with the state: how far the stream has got.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.folder = folder
        self.schema = T.StructType.fromDDL(f"{schema}, output string")
        self._spark = spark

    def before(self, batch_id: int) -> tuple[DataFrame, int | None]:
        """What the batch before ``batch_id`` left waiting, and its mark."""
        if batch_id == 0:
            return self._spark.createDataFrame([], self.schema).drop("output"), None
        mark = self._spark.read.schema("mark long").json(f"{self.folder}/marks/batch={batch_id - 1}").first()["mark"]
        return self._read(f"batch={batch_id - 1}").where(F.col("output") == WAITING).drop("output"), mark

    def write(self, batch_id: int, rows: DataFrame, mark: int | None) -> None:
        """Write a batch's rows, replacing those of a failed attempt, and then its mark."""
        rows.select(*self.schema.names).write.mode("overwrite").partitionBy("output").parquet(f"{self.folder}/rows/batch={batch_id}")
        marks = self._spark.createDataFrame([(mark,)], "mark long").coalesce(1)
        marks.write.mode("overwrite").json(f"{self.folder}/marks/batch={batch_id}")

    def results(self, output: str) -> DataFrame:
        """The rows that all batches have written to ``output``."""
        return self._read("").where(F.col("output") == output).select(*self.schema.names[:-1])

    def last_batch(self) -> int:
        """Id of the last batch written, also by earlier runs; -1 before the first."""
        try:
            batches = self._spark.read.schema("mark long, batch int").json(f"{self.folder}/marks")
        except AnalysisException:  # no folder yet
            return -1
        return batches.agg(F.max("batch")).first()[0]

    def _read(self, batch: str) -> DataFrame:
        return read_written(self._spark, f"{self.folder}/rows/{batch}", schema=self.schema)


def drain_batches(stream: DataFrame, checkpoint: str, step: Callable[[DataFrame, int], None]) -> None:
    """Run ``step`` on each micro-batch of what is available."""
    drain(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step))
