"""Builders for small test corpora. All texts, addresses and chat turns are synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "benchmark": {"item_id": "int64", "text": "string"},
}
# Extra input columns whose names collide with the operators' internal columns.
CLASHING_COLUMNS = [
    "n_words",
    "host",
    "count",
    "start",
    "ids",
    "row",
    "fingerprint",
    "held_out",
    "lines",
    "a.b",
]

SYLLABLES = {
    "en": "the ing wh ly sh ou and ed".split(),
    "de": "sch ung ein ß ü keit pf ver".split(),
}


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def split_words(text: str, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def write_corpus(corpus_dir: Path, **tables: list[dict]) -> str:
    """Write all corpus tables to a directory and return its path. Omitted tables are written empty."""
    for table, columns in SCHEMAS.items():
        schema = pa.schema(columns | dict.fromkeys(CLASHING_COLUMNS, "string"))
        pq.write_table(
            pa.Table.from_pylist(tables.get(table, []), schema),
            corpus_dir / f"{table}.parquet",
        )
    return str(corpus_dir)


def read_rows(corpus_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/{table}.parquet").to_pylist()


def read_documents(corpus_dir: str) -> dict[int, dict]:
    """Return the row with the maximum text per non-null id, ordered by id. Null text becomes an empty string."""
    rows = [
        row | {"text": row["text"] or ""}
        for row in read_rows(corpus_dir, "documents")
        if row["doc_id"] is not None
    ]
    return {
        row["doc_id"]: row
        for row in sorted(rows, key=lambda row: (row["doc_id"], row["text"]))
    }


def read_texts(corpus_dir: str) -> dict[int, str]:
    return {doc_id: row["text"] for doc_id, row in read_documents(corpus_dir).items()}


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with nulls, empty and long texts, duplicate texts, rows and ids, and boundary-length passages."""
    rng = random.Random(7)
    passage = generate_text(rng, 120)
    item_text = generate_text(rng, 30)
    original = generate_text(rng, 900)
    texts = [
        None,
        "",
        " \n\t ",
        "word",
        "word",
        "Two WORDS",
        "two words",
        "É é\x00 😀\r\n\v\f\x1c  <|endoftext|>",
    ]
    texts += [
        original,
        original,
        original.upper(),
        original + " tail",
        original.replace(" ", " \n "),
    ]
    texts += [
        f"{generate_text(rng, 9)} {' '.join(passage.split()[:size])} {generate_text(rng, 9)}"
        for size in (120, 49, 50, 51, 80)
    ]
    texts += [
        f"x{size}|{'é' * 20}{'0123456789ab'[: size - 41]}" for size in (49, 50, 51, 52)
    ]
    texts += [" ".join(passage.split()[:30]), " ".join(passage.split()[30:60])]
    texts += [
        f"{generate_text(rng, 12)} {', '.join(item_text.upper().split()[2:size])}. {generate_text(rng, 5)}"
        for size in (11, 12, 30)
    ]
    texts += [
        f"{item_text} {item_text}",
        "to be, or NOT",
        "ha " * 400,
        "ha " * 77 + "ho",
        "a" * 3_000,
        "a" * 70,
        "# | <b> " * 30,
    ]
    texts += [
        (generate_text(rng, 9) + "\n") * 3 + generate_text(rng, 70),
        generate_text(rng, 170_000) + " " + passage,
        "ab" * 20_000,
    ]
    texts += [
        f"{generate_text(rng, 25)} one short phrase that many of them share {generate_text(rng, 6)}"
        for _ in range(60)
    ]
    footer = "All rights are reserved by the made-up owner of this site"
    texts += [f"Home\n\n{generate_text(rng, 40)}\n  {footer} " for _ in range(30)]
    docs = [
        {"text": text, "lang": "en", "source": rng.choice(["a", "a", "b", None])}
        for text in texts
    ]
    docs += [
        {
            "text": generate_text(rng, 60, "de"),
            "lang": rng.choice(["de", "de", None]),
            "source": "b",
        }
        for _ in range(20)
    ]
    docs = [{"doc_id": 3 * index - 9, **row} for index, row in enumerate(docs)]
    docs += [
        docs[8],
        docs[13],
        docs[14] | {"text": "a lesser text"},
        docs[9] | {"doc_id": None},
        {},
    ]
    docs += [docs[8] | {"doc_id": 2**62}]
    rng.shuffle(docs)

    items = [
        (2, item_text),
        (2, item_text),
        (10, item_text[20:]),
        (3, "Be or not"),
        (4, None),
        (5, "?!"),
        (6, "ha " * 15),
    ]
    items += [(7, "TAIL"), (None, "two words")]
    pages = [
        {
            "page_id": page_id,
            "url": "HTTP://me@Shop.Example.com:80/a",
            "html": f"<nav>Menu</nav><p>{generate_text(rng, 30)}",
        }
        for page_id in range(6)
    ]
    pages += [
        pages[0],
        {"page_id": 7},
        {"page_id": 8, "url": "", "html": "<script>never closed"},
    ]
    return {
        "documents": docs,
        "pages": pages,
        "benchmark": [dict(zip(SCHEMAS["benchmark"], row)) for row in items],
    }
