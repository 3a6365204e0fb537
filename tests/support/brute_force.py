"""Line-by-line reference implementation of ingestion in plain Python, for testing the Spark jobs."""

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

from eventquay.schema import COLUMN_LIMITS, EVENT_TYPES, METADATA_FIELDS, WIRE_FIELDS

_INVALID_JSON = object()
_FLAGS = dict.fromkeys(["true", "t", "yes", "y", "1"], True)
_FLAGS |= dict.fromkeys(["false", "f", "no", "n", "0"], False)


class _Number(str):
    """A JSON number stored as its original text."""


def _parse_json(text: str) -> object:
    try:
        return json.loads(text, parse_int=_Number, parse_float=_Number)
    except ValueError:
        return _INVALID_JSON


def _to_json(value: object) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{json.dumps(key)}:{_to_json(v)}" for key, v in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_json, value)) + "]"
    return str(value) if isinstance(value, _Number) else json.dumps(value)


def _as_text(value: object) -> str | None:
    if value is None:
        return None
    return "".join(value) if isinstance(value, str) else _to_json(value)


def normalize_metadata(rows: Iterable[dict]) -> list[dict]:
    """Normalize each row's metadata JSON so comparisons ignore whitespace and escaping."""

    def normalize_json(text: str | None) -> str | None:
        return (
            text
            if text is None or _parse_json(text) is _INVALID_JSON
            else _to_json(_parse_json(text))
        )

    return [row | {"metadata": normalize_json(row["metadata"])} for row in rows]


def records(lines: Iterable[dict]) -> Iterator[dict]:
    """Parse landing lines in arrival order, yielding an all-null record for a malformed line."""
    for row in sorted(
        lines, key=lambda row: (row["landed_at"], row["file_name"], row["line_no"])
    ):
        if not row["line_text"].strip(" \t\r"):
            continue
        payload = _parse_json(row["line_text"])
        items = payload if isinstance(payload, list) else [payload]
        for item in items if all(isinstance(item, dict) for item in items) else [{}]:
            yield {name: _as_text(item.get(name)) for name in WIRE_FIELDS}


def _parse_time(text: str) -> datetime | None:
    text += {4: "-01-01", 7: "-01"}.get(len(text), "")
    try:
        timestamp = (
            datetime.fromisoformat(text) if re.match(r"\d{4}-\d\d-\d\d", text) else None
        )
    except ValueError:
        return None
    return timestamp and timestamp.replace(tzinfo=timestamp.tzinfo or UTC)


def _parse_price(text: str) -> Decimal | None:
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text):
        return None
    price = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return price if abs(price) < 10**8 else None


def _parse_quantity(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"[+-]?\d+", text) and -(2**31) <= int(text) < 2**31
        else None
    )


def to_event(record: dict) -> dict | None:
    """Convert a raw record to a typed event, or return None if it fails validation."""
    metadata = None if record["metadata"] is None else _parse_json(record["metadata"])
    metadata_values = metadata if isinstance(metadata, dict) else {}
    trimmed = {name: (value or "").strip(" ") for name, value in record.items()}
    event = record | {
        name: _as_text(metadata_values.get(name)) for name in METADATA_FIELDS
    }
    event |= {
        "timestamp": _parse_time(trimmed["timestamp"]),
        "price": _parse_price(trimmed["price"]),
        "quantity": _parse_quantity(trimmed["quantity"]),
        "discount_applied": _FLAGS.get(trimmed["discount_applied"].lower()),
    }
    is_valid = event["event_id"] is not None and event["event_type"] in EVENT_TYPES
    within_limits = all(
        len(event[name] or "") <= limit for name, limit in COLUMN_LIMITS.items()
    )
    return (
        event
        if is_valid
        and event["timestamp"]
        and within_limits
        and metadata is not _INVALID_JSON
        else None
    )


@dataclass
class IngestionResult:
    """The result of ingestion, excluding the processing timestamp."""

    events: dict[str, dict] = field(default_factory=dict)
    deliveries: Counter = field(default_factory=Counter)
    rejects: list[dict] = field(default_factory=list)


def ingest(lines: Iterable[dict]) -> IngestionResult:
    """Ingest landing lines into an empty table, upserting valid events and collecting rejects."""
    result = IngestionResult()
    for record in records(lines):
        if event := to_event(record):
            result.events[event["event_id"]] = event
            result.deliveries[event["event_id"]] += 1
        else:
            result.rejects.append(record)
    return result
