"""Removing the lines that many documents share, such as menus, footers and licence notes.

Lines travel as 128-bit hashes with their document and position. These are range-partitioned by
hash and sorted further by document and position, so that one pass over each partition meets a
line's keeper first. The verdicts return as one compressed bitmap per document. Everything is a
built-in expression.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventquay.functions.expressions import alias_expressions
from eventquay.llm.support.columns import temp_column_name
from eventquay.operators.skew import find_hot_keys
from eventquay.storage.workspace import Store, materialize, scratch_tables

WHITE_SPACE = " \t\n\v\f\r"

_HASH_COLUMNS = ["hash_high", "hash_low"]


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """`docs` with `text` cleared of shared lines, and with `n_lines` before and `n_dropped`.

    Texts are split at line feeds. Lines are equal if they are so without the ASCII white space at
    their ends and with A to Z in lower case. A line of at least `min_length` code points that at
    least `min_documents` documents hold stays only in the one with the largest `doc_id`, as often
    as it occurs there.

    A null or empty text is one empty line and stays as it is. Texts may have any length. Rows with
    one `doc_id` are copies of one document: they count once and get the same result. Rows without
    an id take no part and stay whole. No documents give no rows.
    """
    return apply_bitmaps(docs, keep_bitmaps(docs, min_length, min_documents))


def keep_bitmaps(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """The `doc_id` and the bitmap `keep` of each document that loses a line.

    Bit i of word w is set if line 64 * w + i stays. The bitmap maps w to its word, and leaves out
    the words in which every line stays.
    """
    with scratch_tables(docs.sparkSession, "line-hashes") as store:
        lines = store(_hash_lines(docs, min_length))
        bitmaps = (
            _find_lines_to_drop(lines, min_documents, store)
            .repartition("doc_id")
            .groupBy("doc_id", F.expr("int(position div 64) AS word"))
            .agg(*alias_expressions(bits="~bit_or(shiftleft(1L, position % 64))"))
            .groupBy("doc_id")
            .agg(
                *alias_expressions(
                    keep="map_from_entries(sort_array(collect_list(struct(word, bits))))"
                )
            )
        )
        return materialize(bitmaps, "keep-bitmaps")


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """`docs` with only the lines that `bitmaps` keep, and with `n_lines` and `n_dropped`."""
    owner, words, lines, kept = (temp_column_name() for _ in range(4))
    expanded = bitmaps.selectExpr(
        f"doc_id AS {owner}",
        f"""transform(sequence(0, array_max(map_keys(keep))),
                      word -> coalesce(keep[word], -1L)) AS {words}""",
    )

    def stays(_: Column, position: Column) -> Column:
        word = F.coalesce(F.get(words, F.shiftright(position, 6)), F.lit(-1))
        return F.bit_get(word, position % 64) == 1

    # Bitmaps grow with the corpus, so they aren't broadcast. A hash join spares the texts a sort.
    joined = docs.join(
        expanded.hint("shuffle_hash"), F.col("doc_id") == F.col(owner), "left"
    )
    return (
        joined.withColumn(lines, F.split(F.coalesce("text", F.lit("")), "\n"))
        .withColumn(kept, F.filter(lines, stays))
        .withColumn("text", F.when(F.col("text").isNotNull(), F.array_join(kept, "\n")))
        .withColumn("n_lines", F.size(lines).cast("long"))
        .withColumn("n_dropped", (F.size(lines) - F.size(kept)).cast("long"))
        .drop(owner, words, lines, kept)
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    line = F.btrim("line", F.lit(WHITE_SPACE))
    # `lower` is much faster, but would also change letters beyond A to Z.
    key = F.when(F.octet_length("line") == F.length("line"), F.lower("line")).otherwise(
        F.translate("line", string.ascii_uppercase, string.ascii_lowercase)
    )
    return (
        docs.filter("doc_id IS NOT NULL")
        .selectExpr(
            "doc_id", r"posexplode(split(coalesce(text, ''), '\n')) AS (position, line)"
        )
        .withColumn("line", line)
        .filter(F.length("line") >= min_length)
        .withColumn("key", key)
        .selectExpr(
            "xxhash64(key) hash_high", "xxhash64(1, key) hash_low", "doc_id", "position"
        )
    )


def _find_lines_to_drop(
    lines: DataFrame, min_documents: int, store: Store
) -> DataFrame:
    """The `doc_id` and `position` of each line that goes."""
    hot = find_hot_keys(lines, _HASH_COLUMNS)
    beaten = lines.limit(0)
    if hot.cuts:
        # A hot line first runs in many lanes. A document with `min_documents` others ahead in its
        # lane has lost for sure, and the few at the head of each lane settle the rest.
        lane = F.expr(f"pmod(hash(doc_id), {hot.lanes(_HASH_COLUMNS)})")
        dealt = lines.filter(hot.among(_HASH_COLUMNS)).withColumn("lane", lane)
        heats = store(_rank_lines_by_document(dealt, [*_HASH_COLUMNS, "lane"]))
        beaten = heats.filter(F.col("rank") > min_documents)
        leaders = heats.filter(F.col("rank") <= min_documents).select(*lines.columns)
        lines = lines.filter(f"NOT {hot.among(_HASH_COLUMNS)}").unionByName(leaders)

    return (
        _rank_lines_by_document(lines, _HASH_COLUMNS)
        .withColumn("holders", F.max("rank").over(Window.partitionBy(*_HASH_COLUMNS)))
        .filter(f"rank > 1 AND holders >= {min_documents}")
        .select("doc_id", "position")
        .unionByName(beaten.select("doc_id", "position"))
    )


def _rank_lines_by_document(lines: DataFrame, run: list[str]) -> DataFrame:
    """`lines` with the `rank` of their document within their `run`, the largest id first."""
    keeper_first = F.desc("doc_id")
    return (
        lines.repartitionByRange(*run)
        .sortWithinPartitions(*run, keeper_first, "position")
        .withColumn(
            "rank", F.dense_rank().over(Window.partitionBy(*run).orderBy(keeper_first))
        )
    )
