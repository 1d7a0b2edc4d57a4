"""Tests that each pipeline stage handles its target documents and leaves clean ones unchanged."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from railhouse.llm import plans
from railhouse.operators.rows import report_frame
from railhouse.scratch import materialize_parquet
from railhouse.sources.tables import write_parquet
from tests.llm import support

# The insult, the email address and all other words are synthetic test data.
CLEAN_TEXTS = {
    key: support.generate_text(key, 80).replace(" ", "\n", 1) for key in range(60)
}
CLEAN_TEXTS[60] = support.generate_text(60, 100_000)
TOXIC_TEXTS = {
    key: f"{support.generate_text(key, 80)} grumph grumph grumph"
    for key in range(100, 130)
}
PASSAGE = support.generate_text(200, 55)
COPIED = support.generate_text(201, 2_000)
OTHER_ROWS = [
    (201, COPIED),
    (201, COPIED),
    (202, COPIED + " more"),
    (203, f"{support.generate_text(203, 70)} {PASSAGE}"),
    (204, f"{PASSAGE} {support.generate_text(204, 70)}"),
    (205, PASSAGE),
    (206, "write to ann@example.org today"),
    (207, None),
    (208, ""),
    (None, "a text without an id"),
]
EXPECTED_TEXTS = CLEAN_TEXTS | {
    201: COPIED,
    203: support.generate_text(203, 70),
    204: support.generate_text(204, 70),
    206: "write to [EMAIL] today",
    207: None,
    None: "a text without an id",
}


def _write_tables(spark, data_dir, rows):
    documents = support.with_clashing_columns(
        support.make_documents(spark, rows)
    ).withColumns(
        {
            "n_chars": F.length("text").cast("long"),
            "n_words": F.lit(-1),
            "lang": F.lit(None).cast("string"),
        }
    )
    labels = [
        (key, int(key in TOXIC_TEXTS))
        for key, _ in rows
        if key and key < 200 and key % 5
    ]
    write_parquet(
        report_frame(spark, labels, "doc_id long, toxic int"),
        f"{data_dir}/labels.parquet",
    )
    return write_parquet(documents, f"{data_dir}/documents.parquet")


def test_stages_only_affect_targeted_documents(spark, tmp_path):
    docs = _write_tables(
        spark, tmp_path, [*CLEAN_TEXTS.items(), *TOXIC_TEXTS.items(), *OTHER_ROWS]
    )
    expected_dtypes = docs.dtypes
    dropped_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = materialize_parquet(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == expected_dtypes
        dropped_df = input_df.select("doc_id").exceptAll(docs.select("doc_id"))
        dropped_ids_by_stage.append({row.doc_id for row in dropped_df.collect()})

    assert dropped_ids_by_stage == [set(TOXIC_TEXTS), {201, 202, 208}, {205}, set()]
    rows = docs.collect()
    assert {row.doc_id: row.text for row in rows} == EXPECTED_TEXTS
    assert all(
        (row.n_chars, row.n_words) == (row.text and len(row.text), -1) for row in rows
    )
    support.assert_clashing_columns_preserved(docs)

    tokens_by_doc = defaultdict(list)
    _, pack = corpus_pipeline.STAGES[-1]
    for segment in pack(spark, docs, str(tmp_path)).orderBy("start").collect():
        tokens_by_doc[segment.doc_id] += np.frombuffer(
            segment.token_ids, "<u4"
        ).tolist()
    tokenizer = Tokenizer.from_file(plans.get_tokenizer_path(plans.WORD_TOKENIZER))
    assert tokens_by_doc == {
        key: tokenizer.encode(text or "").ids + [1]
        for key, text in EXPECTED_TEXTS.items()
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, "a b"), (2, "A  b")]], ids=["empty", "copies"]
)
def test_pipeline_runs_end_to_end(spark, tmp_path, rows):
    _write_tables(spark, tmp_path, rows)
    segments = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "length")
    assert segments.collect() == [(1, 3)] * bool(rows)
