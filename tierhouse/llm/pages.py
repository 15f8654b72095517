"""Extraction of the host, declared language and visible text from raw web pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
)

HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
DECLARED_LANGUAGE_PATTERN = r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]+)"""

# An unclosed element hides the rest of the page, matching browser behavior.
INVISIBLE_HTML_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|title)\b.*?(?:</\1\s*>|\z)"
)
BLOCK_TAG_PATTERN = r"(?i)</?(?:article|aside|br|div|footer|h[1-6]|header|li|nav|p|pre|section|table|td|th|tr)\b[^<>]*>"
OTHER_TAG_PATTERN = r"<[A-Za-z/!?][^<>]*>"

# Common HTML entities. The ampersand must come last to avoid double decoding.
HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&nbsp;": " ",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def extract_visible_text(html: Column) -> Column:
    """Extract the visible text from HTML, with one line per block element."""
    text = regexp_replace(
        regexp_replace(
            regexp_replace(html, INVISIBLE_HTML_PATTERN, ""), BLOCK_TAG_PATTERN, "\n"
        ),
        OTHER_TAG_PATTERN,
        "",
    )
    for entity, character in HTML_ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return btrim(regexp_replace(text, r"\n\s+", "\n"), lit("\n "))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse ``page_id, url, html`` into ``page_id, host, declared, text``. Missing values are null."""

    def extract(column: str, pattern: str) -> Column:
        return nullif(lower(regexp_extract(column, pattern, 1)), lit(""))

    return pages.select(
        "page_id",
        extract("url", HOST_PATTERN).alias("host"),
        extract("html", DECLARED_LANGUAGE_PATTERN).alias("declared"),
        extract_visible_text(col("html")).alias("text"),
    )
