"""Parquet datasets in a data directory. Each is a file or folder named `NAME.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eventquay.schema import EVENT_COLUMN_TYPES, WIRE_FIELDS

# Maximum bytes of backlog that one micro-batch reads per cluster core.
BATCH_BYTES_PER_CORE = 128 * 1024 * 1024

# By default a file stream skips files that are a week older than the newest one it has seen.
KEEP_ALL_FILES = "36500d"


@dataclass(frozen=True)
class Dataset:
    """A named Parquet dataset with a declared schema."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Stream the dataset's files, oldest first, in micro-batches sized to the cluster."""
        batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        return self.stream_path(
            spark, self.path(data_dir), maxBytesPerTrigger=batch_bytes
        )

    def stream_path(
        self, spark: SparkSession, path: str, **options: object
    ) -> DataFrame:
        """Read a Parquet file or folder as a stream, using the dataset's schema."""
        reader = spark.readStream.schema(self.schema).options(
            maxFileAge=KEEP_ALL_FILES, **options
        )
        # A plain path must be a folder, so use a glob pattern, which also matches a single file.
        parent, separator, name = path.rstrip("/").rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{name}}}")


_SOURCE_METADATA_DDL = "file_name string, line_no int, landed_at timestamp"

# The event table, one row per event.
STORED_EVENTS = Dataset(
    "stored_events",
    ", ".join(
        f"{name} {data_type.simpleString()}"
        for name, data_type in EVENT_COLUMN_TYPES.items()
    ),
)

# Every line read from a landing folder, unparsed.
LANDING_LINES = Dataset("landing_lines", f"{_SOURCE_METADATA_DDL}, line_text string")

# The file listing of the landing folder.
LANDING_FILES = Dataset(
    "landing_files", "file_name string, modified_at timestamp, size_bytes bigint"
)

# The raw feed: landed records parsed into string fields, before casting and validation.
WIRE_EVENTS = Dataset(
    "wire_events",
    ", ".join([*(f"{name} string" for name in WIRE_FIELDS), _SOURCE_METADATA_DDL]),
)

# One row per ingestion batch attempt.
BATCH_LOG = Dataset(
    "batch_log",
    "run_id bigint, batch_id bigint, started_at timestamp, duration_ms bigint, input_rows bigint,"
    " valid_rows bigint, written_rows bigint, outcome string, error_text string",
)

# The continuation of the batch log after the event table snapshot was taken.
LATER_BATCH_LOG = Dataset("later_batch_log", BATCH_LOG.schema)

# The input files of each batch, as recorded in its checkpoint.
BATCH_FILES = Dataset(
    "batch_files",
    "run_id bigint, batch_id bigint, file_name string, landed_at timestamp",
)
