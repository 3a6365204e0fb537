"""Run this package's Python code in Spark tasks, on Arrow batches of bounded size."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import eventquay
from eventquay.llm.support.arrays import slices
from eventquay.llm.support.columns import sanitized_text, temp_column_name
from eventquay.storage import filesystem
from eventquay.storage.workspace import create_workspace

# Maps output column names to values that can be converted to Arrow arrays.
Columns = dict[str, object]

# Several copies of a batch are held off-heap at once, and Spark's default batch size is 64 MB.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

_contexts_with_library = WeakSet()
_distribution_lock = threading.Lock()


def distribute_library(spark: SparkSession) -> None:
    """Make the library importable on all current and future executors of the application."""
    context = spark.sparkContext
    with _distribution_lock:
        if context in _contexts_with_library:
            return
        package_path = Path(eventquay.__file__).parent
        # If the package isn't a directory, it came from an archive that Spark already distributed.
        if package_path.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
                for source in package_path.rglob("*.py"):
                    archive.write(source, source.relative_to(package_path.parent))
            archive_path = (
                f"{create_workspace(spark, 'library')}/eventquay-{uuid4().hex[:8]}.zip"
            )
            filesystem.write_bytes(spark, archive_path, buffer.getvalue())
            context.addPyFile(archive_path)
        _contexts_with_library.add(context)


def annotate_documents(
    docs: DataFrame, batch_fn: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns in `schema` to `docs` by applying `batch_fn` to each slice of texts.

    No shuffle is needed, and only the text column is sent to Python workers.
    """
    _prepare_session(docs.sparkSession)
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def annotate_batch(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(batch_fn(texts[row_slice]), arrow_schema)
            for row_slice in slices(texts)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Mark the UDF nondeterministic so Catalyst won't re-evaluate it for each filter on its result.
    annotate_udf = F.arrow_udf(annotate_batch, result_schema).asNondeterministic()
    result_col = temp_column_name()
    annotated_docs = docs.withColumn(result_col, annotate_udf(sanitized_text())).drop(
        *result_schema.names
    )
    return annotated_docs.select("*", f"{result_col}.*").drop(result_col)


def scan_texts(
    docs: DataFrame, batch_fn: Callable[[pa.Array, pa.Array], Columns], schema: str
) -> DataFrame:
    """Apply `batch_fn` to each slice of ids and texts. It may return any number of rows."""
    _prepare_session(docs.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch["text"]):
                yield pa.record_batch(
                    batch_fn(batch["doc_id"][row_slice], batch["text"][row_slice]),
                    arrow_schema,
                )

    return docs.select(F.col("doc_id").cast("long"), sanitized_text()).mapInArrow(
        process_batches, schema
    )


def _prepare_session(spark: SparkSession) -> None:
    """Distribute the library and set a small Arrow batch size unless one is already configured."""
    distribute_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
