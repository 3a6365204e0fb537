"""Generate small adversarial datasets that still satisfy their data contracts.

All data is synthetic, including the malformed JSON. Each kind of key has one hot key with a third
of the rows, timestamps tie and fall exactly on boundaries, every optional field contains nulls,
and each dataset is split across several files in random order.
"""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from random import Random
from unittest.mock import patch

from eventquay.operators import skew
from eventquay.schema import WIRE_FIELDS
from eventquay.sources import datasets
from eventquay.sources.datasets import (
    BATCH_FILES,
    BATCH_LOG,
    LANDING_FILES,
    LANDING_LINES,
    LATER_BATCH_LOG,
    STORED_EVENTS,
    WIRE_EVENTS,
    Dataset,
)
from tests.support.builders import add_file, at, make_stored_event

FILES_PER_DATASET = 3

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
_EDGE_CASE_IDS = ["", " ", "a", "A", "a ", "a |", "it's", "～", "😀"]
_CATEGORIES = ["Tools", "Toys", "Tea", "tea", "Tea ", "Thé", "", None]
_TYPES = [
    "view",
    "view",
    "view",
    "click",
    "click",
    "add_to_cart",
    "add_to_cart",
    "purchase",
]
_TYPES += ["purchase"]
_MICROSECOND = timedelta(microseconds=1)
_EVENT_GAPS = [
    gap + jitter
    for gap in (timedelta(seconds=seconds) for seconds in (0, 1, 60, 1800, 7 * 86_400))
    for jitter in (timedelta(0), timedelta(0), _MICROSECOND, -_MICROSECOND)
]
_METADATA_DOCUMENTS = [
    '{"device": "mobile", "browser": "safari", "location": "DE"}',
    '{"device":"desktop","campaign":"spring","app":{"version":"1.2","build":7}}',
    '{"campaign": "\\u00e9t\\u00e9", "search": " \\"red\\"\\n", "experiments": ["x", 2]}',
    '{"c\\u0061mpaign": "escaped", "app": {"version": 3, "build": "7"}, "experiments": []}',
    ' {\t"campaign": "", "app": {"build": 7.0}, "experiments": [null]} ',
    '{"campaign": 5, "Device": "x", "browser": 5, "app": {"build": 2147483648}}',
    '{"device": "😀😀😀😀😀😀😀😀😀😀😀😀😀😀😀😀😀😀😀😀", "location": null, "app": [1]}',
    '{"device": true, "experiments": "x", "nested": {"campaign": "inner"}}',
    '["campaign"]',
    '"campaign"',
    "17",
    "null",
    None,
]
_MALFORMED_METADATA = [
    "",
    "oops",
    '{"campaign": "cut", "device": "mobile", "x": {',
    "17 apples",
]
_EDGE_CASE_FIELD_VALUES = {
    "event_id": [None, "x" * 50, "x" * 51, "😀" * 50],
    "event_type": [None, "", " VIEW ", "Purchase", "vıew", "wishlist", "x" * 21],
    "timestamp": [
        *(
            None,
            "",
            "junk",
            "12:30",
            "123456",
            "2025-02-30",
            "24/03/2025",
            "0000-01-01",
        ),
        *(
            "1742774400",
            "1742774400123",
            "2025",
            "2025-03",
            " 2025-03-25 ",
            "2025-03-24 23:30",
        ),
        *(
            "2025-03-24T23:30Z",
            "2025-03-25T01:00:00.123456789+02:00",
            "1969-12-31T23:59:59.5",
        ),
    ],
    "metadata": [*_MALFORMED_METADATA, '{"location": "elevenchars"}'],
    "price": [
        None,
        "",
        "NaN",
        "1,5",
        " 19.995 ",
        "-1.005",
        "1e2",
        "99999999.995",
        "99999999.99",
    ],
    "quantity": [None, "3.0", "+3", " 007 ", "-2", "2147483647", "2147483648"],
    "discount_applied": [None, "T", " yes ", "0", "on"],
    "user_id": [None, "u" * 51],
    "session_id": [None, ""],
}
_EDGE_CASE_LINES = [
    *(
        "",
        " \t",
        "[]",
        "{}",
        "null",
        "42",
        '"text"',
        "<html>",
        "[1]",
        "[{}, null]",
        "[[{}]]",
    ),
    '{"event_id": "cut", "event_type": "view", "timestamp": "2025", "metadata": {"a":',
    '[{"event_id": "cut", "event_type": "view", "timestamp": "2025", "metadata": {"a":',
    '{"event_id": 1.50, "event_type": "view", "timestamp": 2025, "price": 2.5E1, "Extra": [1]}',
    ' {"event_id": "cr",\r"event_type": "view", "timestamp": "2025", "a`b: c": null}\r',
]


@contextmanager
def scaled_down() -> Iterator[None]:
    """Lower thresholds so a few dozen rows trigger a skew split and one small file fills a batch."""
    with patch.object(skew, "MIN_SLICE_ROWS", 2), patch.object(
        datasets, "BATCH_BYTES_PER_CORE", 1
    ):
        yield


def write_adversarial_data(data_dir: Path, seed: int = 1) -> None:
    """Generate all adversarial datasets and write them to `data_dir`."""
    rng = Random(seed)

    def write_shuffled(dataset: Dataset, rows: list[dict]) -> None:
        shuffled_rows = rng.sample(rows, len(rows))
        for file_index in range(FILES_PER_DATASET):
            add_file(data_dir, dataset, shuffled_rows[file_index::FILES_PER_DATASET])

    events = _generate_stored_events(rng)
    lines = _generate_landing_lines(rng, _generate_feed(rng, events))
    feed = _with_duplicates(rng, _generate_feed(rng, events))
    listing = _generate_file_listing(rng, lines)
    batch_log = _with_duplicates(rng, _generate_batch_log(rng))
    write_shuffled(STORED_EVENTS, events)
    write_shuffled(WIRE_EVENTS, feed)
    write_shuffled(LANDING_LINES, lines)
    write_shuffled(LANDING_FILES, listing)
    write_shuffled(BATCH_LOG, batch_log)
    write_shuffled(LATER_BATCH_LOG, _generate_batch_log(rng))
    write_shuffled(
        BATCH_FILES, _with_duplicates(rng, _generate_batch_files(rng, feed, batch_log))
    )


def _generate_batch_files(
    rng: Random, feed: list[dict], batch_log: list[dict]
) -> list[dict]:
    batch_keys = sorted(
        {(attempt["run_id"], attempt["batch_id"]) for attempt in batch_log} | {(9, 9)}
    )
    return [
        {
            "run_id": run_id,
            "batch_id": batch_id,
            "file_name": name,
            "landed_at": at(seconds=batch_id),
        }
        for name in sorted({row["file_name"] for row in feed} | set(_EDGE_CASE_IDS))
        for run_id, batch_id in rng.sample(batch_keys, rng.choice([1, 1, 2, 3]))
    ]


def _generate_skewed_key(rng: Random, prefix: str, cardinality: int) -> str | None:
    draw = rng.random()
    if draw < 0.08:
        return rng.choice([None, None, None, *_EDGE_CASE_IDS])
    return f"{prefix}-hot" if draw < 0.42 else f"{prefix}{rng.randrange(cardinality)}"


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 8)


def _generate_stored_events(rng: Random) -> list[dict]:
    events = []
    event_ids = iter([*_EDGE_CASE_IDS, "e-hot", *(f"e{i}" for i in range(10_000))])
    for _ in range(260):
        session_id = _generate_skewed_key(rng, "s", 400)
        user_id = _generate_skewed_key(rng, "u", 90)
        product_id = _generate_skewed_key(rng, "p", 40)
        event_time = at(days=rng.randrange(-3, 32), hours=rng.choice([0, 1, 17, 23]))
        if rng.random() < 0.02:
            event_time = at(days=rng.choice([-21_000, 400]))
        gaps = rng.choice([_EVENT_GAPS, _EVENT_GAPS[:16], _EVENT_GAPS[:8]])
        for _ in range(rng.choice([1, 2, 3, 5, 8, 8, 8, 24])):
            event_time += rng.choice(gaps)
            product_id = (
                _generate_skewed_key(rng, "p", 40) if rng.random() < 0.5 else product_id
            )
            user_id = (
                _generate_skewed_key(rng, "u", 90) if rng.random() < 0.04 else user_id
            )
            price = rng.choice([None, "0", "-5", "9.99", "9.99", "10", "99999999.99"])
            ingested_at = at(days=rng.randrange(3), seconds=rng.choice([0, 10, 99]))
            event = make_stored_event(
                next(event_ids),
                event_type=rng.choice(_TYPES),
                user_id=user_id,
                product_id=product_id,
                session_id=session_id,
                timestamp=event_time,
                ingestion_timestamp=ingested_at,
                device=rng.choice(["mobile", "desktop", "", None]),
                browser=rng.choice(["safari", None]),
                location=rng.choice(["DE", "de", None]),
                metadata=rng.choice(
                    _METADATA_DOCUMENTS + _MALFORMED_METADATA + ['{"a":\n1}']
                ),
                price=price and Decimal(price),
                quantity=rng.choice([None, -1, 0, 1, 1, 3, 2**31 - 1]),
                discount_applied=rng.choice([True, False, None]),
                product_category=rng.choice(_CATEGORIES),
            )
            events.append(event)
    return events


def _generate_feed(rng: Random, events: list[dict]) -> list[dict]:
    event_ids = [event["event_id"] for event in events[:80]] + [
        f"n{i}" for i in range(120)
    ]
    rows = []
    for file_index in range(34):
        name = f"{rng.choice(['batch', '～', '😀', 'a b+%'])}{file_index}.jsonl"
        landed_at = at(hours=rng.choice([0, 0, 1, 23, 24, 25, 48, 72]))
        for line_no in range(1, 300 if file_index == 0 else rng.randrange(2, 40)):
            if rng.random() < 0.02:
                landed_at += timedelta(seconds=rng.choice([-1, 1]))
            arrival_lag = timedelta(hours=rng.choice([-2, -1, 0, 0.25, 24, 200]))
            fields = {
                "event_id": "e-hot" if rng.random() < 0.35 else rng.choice(event_ids),
                "event_type": rng.choice(_TYPES),
                "user_id": rng.choice(["u1", "u2"]),
                "product_id": "p1",
                "timestamp": (
                    landed_at - arrival_lag - rng.choice(_EVENT_GAPS[:4])
                ).isoformat(),
                "metadata": rng.choice(_METADATA_DOCUMENTS),
                "price": rng.choice(["9.99", "10"]),
                "quantity": "1",
                "discount_applied": "true",
                "product_category": rng.choice(_CATEGORIES),
                "session_id": "s1",
            }
            for field, values in _EDGE_CASE_FIELD_VALUES.items():
                if rng.random() < (0.2 if field == "timestamp" else 0.07):
                    fields[field] = rng.choice(values)
            if rows and rng.random() < 0.25:
                fields = rng.choice([rows[-1], rng.choice(rows)])
            rows.append(
                fields | {"file_name": name, "line_no": line_no, "landed_at": landed_at}
            )
    return rows


def _generate_landing_lines(rng: Random, feed: list[dict]) -> list[dict]:
    def make_record(row: dict) -> dict:
        fields = {name: row[name] for name in rng.sample(WIRE_FIELDS, len(WIRE_FIELDS))}
        if row["metadata"] in _METADATA_DOCUMENTS[:-1] and rng.random() < 0.8:
            fields["metadata"] = json.loads(row["metadata"])
        return fields

    lines = []
    for row in feed:
        draw = rng.random()
        payload = (
            [make_record(row), make_record(rng.choice(feed))]
            if draw < 0.1
            else make_record(row)
        )
        text = json.dumps(payload, ensure_ascii=draw < 0.5)
        source_position = {
            name: row[name] for name in ("file_name", "line_no", "landed_at")
        }
        lines.append(
            source_position
            | {"line_text": rng.choice(_EDGE_CASE_LINES) if draw > 0.88 else text}
        )

    file_names = sorted({row["file_name"] for row in lines})
    for copy_index, name in enumerate(
        [feed[0]["file_name"], *rng.choices(file_names[:3], k=12)]
    ):
        texts = [row["line_text"] for row in lines if row["file_name"] == name]
        landed_at = at(hours=rng.choice([0, 1, 90]))
        for index, text in enumerate(reversed(texts) if copy_index > 9 else texts):
            source_position = {
                "file_name": f"copy{copy_index}",
                "line_no": 2 * index + 5,
                "landed_at": landed_at,
            }
            lines.append(source_position | {"line_text": text})
    return lines


def _generate_file_listing(rng: Random, lines: list[dict]) -> list[dict]:
    sizes = Counter()
    for row in lines:
        sizes[row["file_name"]] += len(row["line_text"].encode()) + 1
    listed_sizes = {
        name: size + rng.choice([0, 0, 1, -1])
        for name, size in sorted(sizes.items())[3:]
    }
    return [
        {"file_name": name, "modified_at": at(days=9), "size_bytes": size}
        for name, size in (listed_sizes | {"empty": 0, "unread": 12}).items()
    ]


def _generate_batch_log(rng: Random) -> list[dict]:
    attempts = []
    for run_id, num_batches in enumerate([300, 1, 40, 25]):
        in_outage = False
        for batch_id in sorted(rng.sample(range(2 * num_batches), num_batches)):
            in_outage ^= rng.random() < 0.15
            for attempt in range(rng.choice([1, 1, 1, 2])):
                attempts.append(
                    {
                        "run_id": run_id,
                        "batch_id": batch_id,
                        "started_at": at(seconds=5 * batch_id + 7.25 * attempt),
                        "duration_ms": rng.choice([None, 0, 900, 5000, 5001]),
                        "input_rows": rng.choice([None, 0, 70, 500]),
                        "valid_rows": rng.choice([None, 0, 60]),
                        "written_rows": rng.choice([None, 0, 50, 400]),
                        "outcome": (
                            "failed" if in_outage else rng.choice(["upserted", None])
                        ),
                    }
                )
    return attempts
