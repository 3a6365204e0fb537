"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the output of the previous stage and the directory of reference tables.
Its result is materialized to shared storage, so a failure recomputes at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventquay.llm.decontamination import drop_contaminated_documents, add_line_variants
from eventquay.llm.jobs import BENCHMARK, CONTEXT_TOKENS, DOCUMENTS, TOKENIZER_FILENAME
from eventquay.llm.language import fit_language_model, filter_by_language
from eventquay.llm.line_dedup import WHITE_SPACE, drop_repeated_lines
from eventquay.llm.near_duplicates import drop_near_duplicates
from eventquay.llm.packing import pack_documents
from eventquay.llm.tokenizing import resolve_tokenizer_path
from eventquay.storage.workspace import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents identified as one of the corpus's labelled languages.

    Null texts and texts with no letters are dropped. A null `lang` only excludes a document from
    model training; if every `lang` is null, there is no training data and all documents are kept.
    """
    model = fit_language_model(docs)
    return (filter_by_language(docs, model) if model.within else docs).select(
        *DOCUMENT_COLUMNS
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long lines that appear in five or more documents, and update `n_chars`.

    Documents left blank are dropped. Those already null or blank pass through unchanged.
    """
    has_dropped_lines = F.col("n_dropped") > 0
    return (
        drop_repeated_lines(docs)
        .filter(~has_dropped_lines | (F.btrim("text", F.lit(WHITE_SPACE)) != ""))
        .withColumn(
            "n_chars",
            F.when(has_dropped_lines, F.length("text")).otherwise(F.col("n_chars")),
        )
        .select(*DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep each cluster's smallest id.

    Documents with no words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8).select(
        *DOCUMENT_COLUMNS
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, allowing edits to 10% of the item.

    Matching one long line of an item is enough, since line deduplication may have removed the
    rest. Null and empty texts never match and are kept.
    """
    benchmark = add_line_variants(BENCHMARK.read(spark, sf_dir))
    return drop_contaminated_documents(docs, benchmark).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a training sequence.

    A null or empty text produces one chunk containing only the end token.
    """
    return pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), CONTEXT_TOKENS
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Empty input produces an empty result."""
    df = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir), name)
    return df
