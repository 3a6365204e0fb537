"""Builders for small test inputs. All events are synthetic."""

import json
import os
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventquay.functions.utc import to_epoch_micros
from eventquay.sources.datasets import Dataset

START = datetime(2025, 3, 24, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `START`, a Monday at midnight UTC."""
    return START + timedelta(**offset)


def make_stored_event(event_id: str, **overrides) -> dict:
    """Build a typed event from default values and `overrides`."""
    return {
        "event_id": event_id,
        "event_type": "view",
        "user_id": "u",
        "product_id": "p",
        "timestamp": START,
        "device": None,
        "browser": None,
        "location": None,
        "ingestion_timestamp": START,
        "metadata": None,
        "price": Decimal("10.00"),
        "quantity": 1,
        "discount_applied": False,
        "product_category": "c",
        "session_id": "s",
    } | overrides


def sent(event_id: str | None, line_no: int = 1, **overrides) -> dict:
    """Build a feed row from valid defaults and `overrides`."""
    source_position = {"file_name": "f", "line_no": line_no, "landed_at": at(hours=1)}
    fields = {
        "event_id": event_id,
        "event_type": "view",
        "timestamp": "2025-03-24T00:00:00",
    }
    return fields | source_position | overrides


def line(event_id: object, **overrides) -> str:
    """Build a JSON line from valid defaults and `overrides`."""
    fields = {
        "event_id": event_id,
        "event_type": "view",
        "timestamp": "2025-03-24T00:00:00",
    }
    return json.dumps(fields | overrides, ensure_ascii=False)


def land(
    landing_dir: Path, file_name: str, lines: Iterable[str], landed_at: datetime = START
) -> None:
    """Write a landing file with its modification time set to `landed_at`."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    temp_path = landing_dir / f".{file_name}.draft"
    temp_path.write_bytes("".join(f"{text}\n" for text in lines).encode())
    os.utime(temp_path, ns=(to_epoch_micros(landed_at) * 1000,) * 2)
    temp_path.rename(landing_dir / file_name)


def make_arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str | Dataset
) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Missing columns are null."""
    schema = schema.schema if isinstance(schema, Dataset) else schema
    columns = StructType.fromDDL(schema).names
    records = (
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    )
    return spark.createDataFrame(make_arrow_table(records, schema))


def add_file(data_dir: Path | str, dataset: Dataset, rows: Iterable[dict]) -> None:
    """Add a Parquet file to a dataset. Streams read files in the order in which they were added."""
    dataset_dir = Path(dataset.path(str(data_dir)))
    dataset_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(dataset_dir.iterdir()))
    temp_path = dataset_dir / ".draft"
    pq.write_table(make_arrow_table(rows, dataset.schema), temp_path)
    os.utime(temp_path, (START.timestamp() + file_index,) * 2)
    temp_path.rename(dataset_dir / f"part-{file_index}.parquet")
