"""Stage-by-stage tests for the corpus pipeline."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import generate_text, read_texts, write_corpus
from tierhouse.llm.corpus import read_table
from tierhouse.storage.scratch import materialize


def every_stage_takes_effect(session, folder):
    docs_df, texts, stage_outputs = (
        read_table(session, folder, "documents"),
        read_texts(folder),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, materialize(
            stage(session, docs_df, folder)
        )
        rows = docs_df.collect()
        stage_outputs.append({row.doc_id: row for row in rows})
        assert docs_df.dtypes == input_dtypes and len(stage_outputs[-1]) == len(rows)
    identified, stripped, deduped, clean = stage_outputs
    assert (
        texts.keys()
        > identified.keys()
        >= stripped.keys()
        > deduped.keys()
        > clean.keys()
    )

    assert all(row.text.strip() for row in identified.values())
    assert all(row.n_chars == len(row.text) for row in stripped.values())
    assert {row.source for row in stripped.values() if "All rights" in row.text} == {
        None
    }
    duplicate_ids = {
        key
        for key, text in texts.items()
        if text.lower().split() == texts[2**62].split()
    }
    assert len(duplicate_ids) > 3 and duplicate_ids & deduped.keys() == {
        min(duplicate_ids)
    }
    (contaminated_id,) = [
        key
        for key, text in texts.items()
        if text.strip() and text.split()[:30] == text.split()[30:]
    ]
    assert contaminated_id in deduped and contaminated_id not in clean
    assert {
        key
        for key, text in texts.items()
        if "short phrase" in text or "All rights" in text
    } <= clean.keys()
    assert {
        chunk.doc_id
        for chunk in corpus_pipeline.pack_documents(session, docs_df, folder).collect()
    } == clean.keys()


def nothing_is_packed(session, folder):
    assert corpus_pipeline.run(session, folder).collect() == []


@pytest.mark.parametrize(
    ("corpus", "check"),
    [("odd", every_stage_takes_effect), ("empty", nothing_is_packed)],
)
def test_pipeline_end_to_end(corpus, check, request, side_by_side, corpora):
    side_by_side(request, lambda corpus, check: check(*corpora[corpus]))


def test_dedup_keeps_one_intact_document_from_large_duplicate_cluster(harsh, tmp_path):
    # All texts are synthetic. The duplicate cluster makes up a third of the corpus.
    rng = random.Random(3)
    body = "\n".join(generate_text(rng, 200) for _ in range(6))
    unique_texts = [generate_text(rng, 60) for _ in range(120)]
    texts = [
        *unique_texts,
        *[body] * 30,
        *[f"{body}{sep}{i}" for i in range(15) for sep in " \n"],
    ]
    rows = [
        {"doc_id": key, "text": f"{text}\nFooter", "source": "abc"[key % 3]}
        for key, text in enumerate(texts)
    ]
    folder = write_corpus(tmp_path, documents=rows)

    stripped_df = materialize(
        corpus_pipeline.strip_boilerplate(
            harsh, read_table(harsh, folder, "documents"), folder
        )
    )
    assert {row.doc_id: row.text for row in stripped_df.collect()} == dict(
        enumerate(texts)
    )
    deduped_df = corpus_pipeline.drop_near_duplicates(harsh, stripped_df, folder)
    assert {row.doc_id: row.text for row in deduped_df.collect()} == dict(
        enumerate([*unique_texts, body])
    )
