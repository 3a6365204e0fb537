"""Event schemas for the wire format and the table. Schemas are declared, never inferred."""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

EVENT_KEY = "event_id"

# The table's partition column: the UTC date of the event timestamp.
EVENT_DATE = "event_date"

# Event types that the table accepts unless the caller overrides them.
EVENT_TYPES = ("view", "click", "purchase", "add_to_cart")

# The fields of a JSON event, all read as strings.
WIRE_FIELDS = (
    "event_id",
    "event_type",
    "user_id",
    "product_id",
    "timestamp",
    "metadata",
    "price",
    "quantity",
    "discount_applied",
    "product_category",
    "session_id",
)

# Metadata JSON keys that are extracted into their own columns.
METADATA_FIELDS = ("device", "browser", "location")

# Maximum string length, in code points, per column of the event table.
COLUMN_LIMITS = {
    "event_id": 50,
    "event_type": 20,
    "user_id": 50,
    "product_id": 50,
    "device": 20,
    "browser": 20,
    "location": 10,
    "product_category": 50,
    "session_id": 50,
}

# The columns of the event table, in order.
EVENT_COLUMN_TYPES = {
    "event_id": StringType(),
    "event_type": StringType(),
    "user_id": StringType(),
    "product_id": StringType(),
    "timestamp": TimestampType(),
    "device": StringType(),
    "browser": StringType(),
    "location": StringType(),
    "ingestion_timestamp": TimestampType(),
    "metadata": StringType(),
    "price": DecimalType(10, 2),
    "quantity": IntegerType(),
    "discount_applied": BooleanType(),
    "product_category": StringType(),
    "session_id": StringType(),
}
EVENT_COLUMNS = tuple(EVENT_COLUMN_TYPES)

# Columns used for change detection between event versions. Raw metadata is excluded because its
# whitespace is insignificant, and the ingestion timestamp because any redelivery changes it.
COMPARED_COLUMNS = tuple(
    name
    for name in EVENT_COLUMNS
    if name not in (EVENT_KEY, "metadata", "ingestion_timestamp")
)

WIRE_SCHEMA = StructType([StructField(name, StringType()) for name in WIRE_FIELDS])

# Sort key for arrival order. Structs compare field by field, so a greater value arrived later.
# `split_start` is the byte offset of the record's input split when a large file is read in parts.
ARRIVAL = "arrival"
ARRIVAL_TYPE = StructType(
    [
        StructField("landed_at", TimestampType()),
        StructField("file_name", StringType()),
        StructField("split_start", LongType()),
        StructField("record_no", LongType()),
    ]
)

# The equivalent sort key for datasets that record each row's source file and line number.
ARRIVAL_COLUMNS = ("landed_at", "file_name", "line_no")

# Sort key for event-time order. The id breaks ties, so that the order is total.
EVENT_ORDER = ("timestamp", EVENT_KEY)
