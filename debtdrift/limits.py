"""Size thresholds for choosing between a simple query plan and its partitioned equivalent.

They never affect results. Each can be overridden through its Spark config key.
"""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum row count for broadcasting a narrow lookup table.
BROADCAST_ROWS = Limit("spark.debtdrift.broadcastRows", 1_000_000)
# Maximum rows per join key in a single task before the key is salted.
JOIN_ROWS_PER_KEY = Limit("spark.debtdrift.joinRowsPerKey", 2_000_000)
# Rows sorted per task when computing ranks, positions or quarters of stored facts.
SORT_ROWS_PER_TASK = Limit("spark.debtdrift.sortRowsPerTask", 250_000)
# Parquet bytes processed per task. Facts are roughly twenty times larger in memory.
STORED_BYTES_PER_TASK = Limit("spark.debtdrift.storedBytesPerTask", 8 * 2**20)
