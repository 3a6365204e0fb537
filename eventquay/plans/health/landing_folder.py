"""Landing folder maintenance: completeness audits, duplicate file detection and archiving."""

from pyspark.sql import DataFrame, SparkSession

from eventquay.functions.expressions import alias_expressions
from eventquay.operators.ordered import (
    SlicedWindow,
    partition_aggregate,
    running_aggregate,
)
from eventquay.sources.archive import LANDED_DATE, archive_lines
from eventquay.sources.datasets import LANDING_FILES, LANDING_LINES
from eventquay.storage.workspace import materialize, create_workspace

# Lines are stored without their one-byte line break.
_BYTES_READ_SQL = "sum(octet_length(line_text) + 1)"


def audit_files(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each file's listed size with the bytes that were read from it.

    A `partial` status indicates that the file was read while it was still being written.
    """
    read_totals = lines.groupBy("file_name").agg(
        *alias_expressions(lines="count(*)", bytes=_BYTES_READ_SQL)
    )
    return listing.join(read_totals, "file_name", "full_outer").selectExpr(
        "file_name",
        "coalesce(lines, 0) AS lines_read",
        "coalesce(bytes, 0) AS bytes_read",
        "size_bytes",
        """CASE WHEN size_bytes IS NULL THEN 'unlisted'
                WHEN lines IS NULL THEN if(size_bytes = 0, 'empty', 'unread')
                WHEN bytes < size_bytes THEN 'partial'
                WHEN bytes > size_bytes THEN 'shrunk'
                ELSE 'complete' END AS status""",
    )


def fingerprint_files(lines: DataFrame) -> DataFrame:
    """Return each file's `line_count`, earliest `landed_at` and content `fingerprint`.

    Each line is hashed with its position using SHA-256, and the hashes are summed in four 60-bit
    chunks. Sums support partial aggregation, so a file never has to be reassembled.
    """
    numbered_lines = SlicedWindow(lines, ["file_name"], ["line_no"]).add(
        lines, place=running_aggregate("sum", "1")
    )
    hashed_lines = numbered_lines.selectExpr(
        "*", "sha2(place || ':' || line_text, 256) AS digest"
    )
    chunk_sums_sql = ", ".join(
        f"sum(CAST(conv(substr(digest, {1 + 15 * chunk}, 15), 16, 10) AS decimal(28)))"
        for chunk in range(4)
    )
    return hashed_lines.groupBy("file_name").agg(
        *alias_expressions(
            line_count="count(*)",
            landed_at="min(landed_at)",
            fingerprint=f"concat_ws('-', count(*), {chunk_sums_sql})",
        )
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find duplicate files and pair each with the earliest file that has the same content."""
    fingerprints = materialize(fingerprint_files(lines), "fingerprints")
    return (
        SlicedWindow(fingerprints, ["fingerprint"], ["landed_at", "file_name"])
        .add(
            fingerprints,
            original=partition_aggregate("min", "struct(landed_at, file_name)"),
        )
        .filter("file_name <> original.file_name")
        .selectExpr(
            "file_name",
            "original.file_name AS original_file",
            "line_count",
            "landed_at",
            "original.landed_at AS original_landed_at",
        )
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the landing folder's file listing against the lines that were read."""
    return audit_files(
        LANDING_FILES.read(spark, data_dir), LANDING_LINES.read(spark, data_dir)
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files redelivered under a new name, which can overwrite corrections."""
    return find_duplicate_files(LANDING_LINES.read(spark, data_dir))


def compact_landing_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Archive landed lines to `target` and return file, line and byte counts per landing date."""
    lines = LANDING_LINES.read(spark, data_dir)
    archive = archive_lines(lines, target or create_workspace(spark, "archive"))
    return archive.groupBy(LANDED_DATE).agg(
        *alias_expressions(
            file_count="count(DISTINCT file_name)",
            line_count="count(*)",
            byte_count=_BYTES_READ_SQL,
            first_landed="min(landed_at)",
            last_landed="max(landed_at)",
        )
    )
