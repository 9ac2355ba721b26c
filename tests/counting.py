"""Helper for counting how many rows a job reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class RowReadCounter:
    """Accumulates the number of rows read across all scans of the instrumented DataFrames."""

    def __init__(self, spark: SparkSession):
        self._total = spark.sparkContext.accumulator(0)

    @property
    def total(self) -> int:
        return self._total.value

    def counting(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with a pass-through filter that counts every row read."""
        accumulator = self._total

        def count_row() -> bool:
            accumulator.add(1)
            return True

        return df.filter(F.udf(count_row, "boolean").asNondeterministic()())
