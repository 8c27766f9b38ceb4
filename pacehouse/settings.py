"""Settings read from the Spark session, configurable with ``--conf``. All but ``AUDIT_SERVICE`` are tuning options."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int | float | str

    def get(self, spark: SparkSession) -> int | float | str:
        return type(self.default)(spark.conf.get(self.key, str(self.default)))


# In joins and windows, a key is treated as hot and split across tasks if it has at least this many rows
# and at least this multiple of the average shuffle partition's row count.
HOT_KEY_ROWS = Setting("spark.pacehouse.skew.hotKeyRows", 10_000)
HOT_KEY_LOAD = Setting("spark.pacehouse.skew.hotKeyLoad", 1.0)

# Fraction of rows sampled to detect hot keys.
HOT_KEY_SAMPLE_FRACTION = Setting("spark.pacehouse.skew.sampleFraction", 0.01)

# A batch with at most this many distinct ids is broadcast to avoid shuffling the target table.
MAX_BROADCAST_IDS = Setting("spark.pacehouse.load.broadcastIds", 5_000_000)

# Approximate number of edges per task in graph contraction. The default uses about 100 MB of memory per task.
EDGES_PER_TASK = Setting("spark.pacehouse.graph.edgesPerTask", 500_000)

# A keyed table is compacted once it consists of this many commits.
COMPACT_AFTER = Setting("spark.pacehouse.table.compactAfter", 32)

# Maximum source files per micro-batch for order-independent streams. 0 processes all pending files.
FILES_PER_BATCH = Setting("spark.pacehouse.stream.filesPerBatch", 0)

# Set to 1 if source files are guaranteed to arrive in row order, so that the limit above can apply to all streams.
FILES_IN_ORDER = Setting("spark.pacehouse.stream.filesInOrder", 0)

# Polling interval in seconds for long-running streams. 0 processes the available data and returns.
POLL_SECONDS = Setting("spark.pacehouse.stream.pollSeconds", 0)

# The warehouse's audit log service name. Loads log their completion under it, and only its events act as triggers.
AUDIT_SERVICE = Setting("spark.pacehouse.audit.serviceName", "warehouse.example")
