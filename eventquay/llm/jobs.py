"""Jobs that run the corpus operators on the tables in a data directory with production settings.

Results contain checksums instead of full texts, so that runs can be audited and compared cheaply.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventquay.functions.expressions import alias_expressions
from eventquay.llm.decontamination import find_contamination
from eventquay.llm.language import fit_language_model, identify_languages
from eventquay.llm.line_dedup import drop_repeated_lines
from eventquay.llm.near_duplicates import find_near_duplicate_groups
from eventquay.llm.neighbours import build_index, search_index
from eventquay.llm.packing import pack_documents
from eventquay.llm.privacy.candidates import BASE_KINDS
from eventquay.llm.privacy.spans import find_personal_data, fit_span_classifier
from eventquay.llm.quality import fit_grade_model, grade_documents
from eventquay.llm.sharding import assign_shards
from eventquay.llm.token_counts import count_tokens
from eventquay.llm.tokenizing import resolve_tokenizer_path
from eventquay.sources.datasets import Dataset

DOCUMENTS = Dataset(
    "documents", "doc_id long, text string, lang string, source string, n_chars long"
)
# Labels for a subset of documents: `quality` is 1 if well written, and `toxic` is 1 if abusive.
LABELS = Dataset("labels", "doc_id long, quality int, toxic int")
# Evaluation items that must be excluded from the training data.
BENCHMARK = Dataset("benchmark", "item_id long, text string")

TOKENIZER_FILENAME = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, keeping shards nearly equal in byte size.

    `law` names the balancing criterion. Balancing by bytes gives no guarantee about a document's
    placement after a shard is added, so `grown_shard` is null.
    """
    docs = DOCUMENTS.read(spark, data_dir)
    checksummed = docs.selectExpr(
        "*", "crc32(binary(coalesce(text, ''))) AS text_crc32"
    )
    strategy_columns = alias_expressions(law="'bytes'", grown_shard="int(NULL)")
    sharded = assign_shards(checksummed, shards).select("*", *strategy_columns)
    return sharded.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, top-grade probability and `keep` flag.

    Labels map to three grades: 0 for toxic, 1 for non-toxic but low quality, and 2 for high
    quality. A document is kept if its probability of grade 2 is at least 0.5.
    """
    docs = DOCUMENTS.read(spark, data_dir)
    ratings = LABELS.read(spark, data_dir).selectExpr(
        "doc_id", "CASE toxic WHEN 1 THEN 0 WHEN 0 THEN 1 + quality END AS grade"
    )
    return grade_documents(docs, fit_grade_model(docs, ratings), at_least=2).selectExpr(
        "doc_id",
        "expected_grade",
        "tail_probability",
        "(tail_probability >= 0.5) IS TRUE AS keep",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity of three-word shingles."""
    return find_near_duplicate_groups(
        DOCUMENTS.read(spark, data_dir), shingle_words=3, similarity=0.85
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    docs = DOCUMENTS.read(spark, data_dir)
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir)
    return pack_documents(docs, tokenizer_path, CONTEXT_TOKENS, with_ids=False)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII `spans` as kind:start:end, with a count for each base kind."""
    docs = DOCUMENTS.read(spark, data_dir)
    spans_sql = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    pii = find_personal_data(docs, fit_span_classifier(docs))
    return pii.selectExpr(
        "doc_id", "spans", "filter(spans, s -> s.is_base) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({spans_sql('base')}, 256) AS base_sha256",
        f"{spans_sql('spans')} AS spans",
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Find the ten nearest other embeddings for each id that is a multiple of `query_every`."""
    # Read the schema from the file, since embeddings may be single or double precision.
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    return search_index(build_index(vectors), queries).withColumnRenamed(
        "distance", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and their minimum edit distance."""
    docs = DOCUMENTS.read(spark, data_dir)
    matches_by_doc = find_contamination(docs, BENCHMARK.read(spark, data_dir)).groupBy(
        "doc_id"
    )
    contamination = matches_by_doc.agg(
        *alias_expressions(
            items="sort_array(collect_set(item_id))", min_distance="min(distance)"
        )
    )
    return (
        docs.select("doc_id")
        .join(contamination, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "min_distance IS NOT NULL AS contaminated",
            "bigint(coalesce(array_size(items), 0)) AS n_items",
            "concat_ws(',', CAST(items AS array<string>)) AS items",
            "min_distance",
        )
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third `held_out` of training as a test set."""
    is_held_out = F.expr("crc32(string(doc_id)) % 3 = 1")
    docs = DOCUMENTS.read(spark, data_dir).withColumn("held_out", is_held_out)
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    docs = DOCUMENTS.read(spark, data_dir)
    return count_tokens(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boilerplate lines dropped from each document and checksum the remaining text."""
    deduplicated = drop_repeated_lines(
        DOCUMENTS.read(spark, data_dir), min_length=40, min_documents=5
    )
    checksum = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", checksum)
