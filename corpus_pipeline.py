"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents.parquet`` and
``benchmark.parquet``. All stages but the last return the retained rows with all input columns. Every stage drops rows
with a null ``doc_id``, deduplicates by ``doc_id`` (keeping the maximum text), and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from tierhouse.functions.columns import quoted
from tierhouse.llm.corpus import deduplicate_by_id, read_table, resolve_tokenizer_path
from tierhouse.llm.decontamination import find_contamination
from tierhouse.llm.language_id import identify_languages, train_text_model
from tierhouse.llm.line_dedup import remove_boilerplate
from tierhouse.llm.packing import pack, tokenize
from tierhouse.llm.queries import END_OF_DOCUMENT_ID, PACKING_TOKENIZER
from tierhouse.llm.simhash import group_near_duplicates
from tierhouse.storage.scratch import materialize


def _select_host_and_text(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", col("source").alias("host"), "text")


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join on rejected ids, materialized so Spark knows their size and avoids shuffling text if they are few."""
    return docs.join(
        materialize(rejected_df.select("doc_id")), "doc_id", "left_anti"
    ).select(*map(quoted, docs.columns))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages, including those with null or empty text."""
    docs = deduplicate_by_id(docs)
    languages_df = identify_languages(
        _select_host_and_text(docs),
        train_text_model(read_table(spark, sf_dir, "documents")),
    )
    return _exclude_rejected(docs, languages_df.where(~col("accepted")))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source. No document is dropped or emptied, and null text becomes an empty string.

    Each SimHash group counts as one text. Otherwise near-duplicates would lose their shared lines, and the next
    stage would see unrelated fragments instead of a group from which it can keep one intact document.
    """
    docs = deduplicate_by_id(docs)
    cleaned_df = remove_boilerplate(
        _select_host_and_text(docs), groups=group_near_duplicates(docs)
    )
    texts_df = cleaned_df.select(
        "doc_id",
        "text",
        length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars"),
    )
    return (
        docs.drop("text", "n_chars")
        .join(texts_df, "doc_id")
        .select(*map(quoted, docs.columns))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group."""
    docs = deduplicate_by_id(docs)
    return _exclude_rejected(
        docs, group_near_duplicates(docs).where(col("doc_id") != col("component_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    docs = deduplicate_by_id(docs)
    contamination_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _exclude_rejected(docs, contamination_df.where(size("hit_words") > 0))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the token ids into 2048-token sequences, returned as sequence pieces."""
    return pack(
        tokenize(docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on ``documents``, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
