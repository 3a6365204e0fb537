"""Helpers for building small test corpora. All text defined here is synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.builders import make_df

# Output and intermediate column names used by the operators.
CLASHING_NAMES = (
    """size shard slot key id line position rank keep n_lines n_dropped n_shingles
    component_id kept digest hub bucket piece start length ids offset sequence_id n_tokens label
    turn score lang_pred spans expected_grade tail_probability item_id distance listed_id count
    segment block dimension query_id""".split()
)


def words(rng: Random, count: int, alphabet: str = "abcdefghijklmnop") -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


def random_text(seed: int, word_count: int, alphabet: str = "abcdefghijklmnop") -> str:
    return " ".join(words(Random(seed), word_count, alphabet))


# Null, empty, blank and very long texts, duplicate texts, a duplicate row and a null ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, random_text(4, 120_000)),
    (5, "x" * 600_000),
    (6, random_text(6, 30)),
    (7, random_text(6, 30)),
    (8, random_text(8, 30)),
    (8, random_text(8, 30)),
    (None, random_text(6, 30)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame with extra columns to test name clashes."""
    return with_clashing_columns(
        make_df(spark, rows, "doc_id long, text string").repartition(3)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("mine")))


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without using Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))
