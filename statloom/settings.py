"""Size thresholds for choosing execution strategies, set through the Spark session config."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured table size for a broadcast join.
BROADCAST_BYTES = Setting("spark.statloom.broadcastBytes", 32 * 2**20)

# Maximum rows per key in a join or window task. Skewed keys above this limit are split.
TASK_ROWS = Setting("spark.statloom.taskRows", 2**16)

# Approximate maximum text size, including line keys, per sort or word count task.
TEXT_BYTES = Setting("spark.statloom.textBytes", 24 * 2**20)

# Maximum training rows held in memory by a subtree or nearest-neighbour task.
CELL_ROWS = Setting("spark.statloom.cellRows", 2**16)

# Maximum levels per column that can be expanded into columns or model terms.
MAX_LEVELS = Setting("spark.statloom.maxLevels", 4096)

# Maximum input size per micro-batch while a stream processes a backlog.
BATCH_BYTES = Setting("spark.statloom.batchBytes", 2**36)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
