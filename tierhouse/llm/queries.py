"""Queries that run each operator on a directory of corpus tables, replacing large texts and token ids with digests.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html) and ``benchmark``
(item_id, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    col,
    crc32,
    greatest,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    split,
)

from tierhouse.llm.corpus import WHITESPACE_CHARS, read_table, resolve_tokenizer_path
from tierhouse.llm.decontamination import find_contamination
from tierhouse.llm.language_id import identify_languages, train_text_model
from tierhouse.llm.lattice import Vocabulary
from tierhouse.llm.line_dedup import remove_boilerplate
from tierhouse.llm.lm_scoring import score_documents
from tierhouse.llm.packing import pack, tokenize
from tierhouse.llm.pages import parse_pages
from tierhouse.llm.quality_rules import apply_cascade, base_rules
from tierhouse.llm.simhash import group_near_duplicates
from tierhouse.llm.substring_dedup import remove_repeated_words
from tierhouse.llm.suffix_dedup import remove_repeated_bytes
from tierhouse.storage.scratch import materialize

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SCORING_VOCABULARY = "piece_bpe_32k.model"
FOLDS, HELD_OUT_FOLD = 7, 2


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and token id checksum."""
    tokenized = tokenize(
        read_table(spark, corpus_dir, "documents"),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        END_OF_DOCUMENT_ID,
    )
    return (
        pack(tokenized)
        .withColumn("ids", crc32("ids"))
        .withColumnRenamed("ids", "ids_crc32")
    )


def document_likelihoods(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's likelihood over all subword segmentations, holding one of seven folds out of training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    vocabulary = Vocabulary.read(resolve_tokenizer_path(SCORING_VOCABULARY))
    return score_documents(
        read_table(spark, corpus_dir, "documents"),
        vocabulary,
        held_out=fold == HELD_OUT_FOLD,
    )


def repeated_bytes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return per-document statistics from removing 50-byte substrings that also occur in an earlier document."""
    n_removed = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return remove_repeated_bytes(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def corpus_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Identify the language of every document and web page; each row has either a ``doc_id`` or a ``page_id``.

    The text model is trained on the document labels. Pages also provide markup and a URL, documents only a source.
    """
    docs = read_table(spark, corpus_dir, "documents")
    texts = docs.select("doc_id", col("source").alias("host"), "text")
    texts = texts.unionByName(
        parse_pages(read_table(spark, corpus_dir, "pages")), allowMissingColumns=True
    )
    languages = identify_languages(
        texts, train_text_model(docs), keys=["doc_id", "page_id"]
    )
    return languages.withColumnRenamed("accepted", "kept")


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text metrics, whether it fails a base rule, and whether it passes the full cascade."""
    return apply_cascade(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        greatest(*base_rules().values()).alias("base_failed"),
        "kept",
    )


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarize the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, corpus_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_words(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return per-document statistics from removing 50-word windows that also occur in an earlier document."""
    normalized_text = array_join(
        array_remove(split("text", f"[{WHITESPACE_CHARS}]"), ""), " "
    )
    deduplicated = remove_repeated_words(read_table(spark, corpus_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def texts_without_boilerplate(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove per-site boilerplate from documents and web pages; each row has either a ``doc_id`` or a ``page_id``.

    The site is the source for a document and the URL host for a page.
    """
    docs = read_table(spark, corpus_dir, "documents").select(
        "doc_id", col("source").alias("host"), "text"
    )
    pages = parse_pages(read_table(spark, corpus_dir, "pages")).withColumnRenamed(
        "page_id", "doc_id"
    )
    cleaned_pages = remove_boilerplate(materialize(pages)).withColumnRenamed(
        "doc_id", "page_id"
    )
    return remove_boilerplate(docs).unionByName(cleaned_pages, allowMissingColumns=True)
