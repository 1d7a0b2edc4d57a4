"""Tests for PII regex rules, tagger gradients and decoding, and span detection on held-out text.

All addresses and numbers here are synthetic test data.
"""

import hashlib
import re
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railhouse.llm import pii, plans
from railhouse.llm.pii_examples import inject_synthetic_pii, generate_synthetic_examples
from railhouse.llm.pii_rules import PII_KINDS, Span, find_rule_spans
from railhouse.llm.tagger import Tagger, viterbi
from railhouse.sources.tables import read_table
from tests.llm import support

_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_FRAGMENTS = [
    *"a_@.-+ (é0",
    "1.",
    "25.",
    "256",
    "007",
    "b@c.d",
    "4111 1111",
    "11111111",
    "+4420",
]


def _find_reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        luhn = sum(
            sum(map(int, str(d * (1 + i % 2)))) for i, d in enumerate(digits[::-1])
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind in PII_KINDS
        for match in re.finditer(_PATTERNS[kind], text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, sample_dir):
    train_df = read_table(spark, sample_dir, "documents").filter("doc_id % 4 > 0")
    return pii.train_tagger(generate_synthetic_examples(train_df))


@pytest.fixture(scope="module")
def unseen_texts(spark, sample_dir):
    holdout_df = read_table(spark, sample_dir, "documents").filter("doc_id % 4 = 0")
    return [row.text for row in holdout_df.orderBy("doc_id").collect()]


@settings(support.deterministic_settings, max_examples=400)
@given(st.lists(st.sampled_from(_FRAGMENTS), max_size=14).map("".join))
def test_rule_spans_match_reference_regexes(text):
    assert find_rule_spans(text) == _find_reference_spans(text)


def test_rules_do_not_hang_on_long_repetitive_input():
    texts = ["a" * 500_000, "7" * 500_000, " @a.b" * 100_000, "0" * 9_000 + "1.2.3.4"]
    assert [len(find_rule_spans(text)) for text in texts] == [0, 0, 0, 1]


def _make_tiny_model():
    rng = np.random.default_rng(0)
    model = Tagger.untrained(
        symbols=5, tags=3, hidden=3, features=2, seed=1, dtype=np.float64
    )
    model.transitions[...] = rng.normal(size=(3, 3))
    model.bias[...] = 0
    return model, rng.integers(5, size=(4, 6)), rng.integers(3, size=(4, 6))


def _compute_padded_scores(model, symbols):
    return np.pad(model.scores(symbols), ((0, 0), (1, 0), (0, 0)))


def _compute_path_scores(model, scores):
    """Return the score of every possible tag path for one window."""
    return {
        path: scores[range(4), path].sum()
        + model.transitions[path[:-1], path[1:]].sum()
        for path in product(range(3), repeat=4)
    }


def test_gradients_match_finite_differences_of_brute_force_loss():
    model, symbols, tags = _make_tiny_model()

    def compute_loss() -> float:
        total = 0.0
        for scores, path in zip(
            _compute_padded_scores(model, symbols).transpose(2, 0, 1), tags.T
        ):
            path_scores = _compute_path_scores(model, scores)
            total += (
                np.logaddexp.reduce(list(path_scores.values()))
                - path_scores[tuple(path)]
            )
            total += (
                np.logaddexp.reduce(scores, axis=1).sum() - scores[range(4), path].sum()
            )
        return total / tags.shape[1]

    rng = np.random.default_rng(2)
    for name, gradient in model.gradients(symbols, tags).items():
        delta = rng.normal(scale=1e-7, size=gradient.shape)
        base_loss = compute_loss()
        getattr(model, name)[...] += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        ), name


def test_viterbi_finds_highest_scoring_path():
    model, symbols, _ = _make_tiny_model()
    scores = _compute_padded_scores(model, symbols) * 20
    for window, path in enumerate(viterbi(scores, model.transitions).T):
        path_scores = _compute_path_scores(model, scores[:, :, window])
        assert tuple(path) == max(path_scores, key=path_scores.get)


def test_decode_skips_only_windows_without_spans(tagger, unseen_texts):
    text = " ".join(
        inject_synthetic_pii(text, Random(n))[0] for n, text in enumerate(unseen_texts)
    )
    symbols = pii.encode_symbols(text[: len(text) // 40 * 40]).reshape(-1, 40).T
    windows, paths, _ = tagger.decode(symbols)

    all_paths = viterbi(_compute_padded_scores(tagger, symbols), tagger.transitions)
    assert (all_paths[:, windows] == paths).all()
    assert not np.delete(all_paths, windows, axis=1).any()
    assert 0 < len(windows) < symbols.shape[1]


def test_exact_span_precision_and_recall_on_held_out_text(tagger, unseen_texts):
    examples = [
        inject_synthetic_pii(text[:700], Random(n))
        for n, text in enumerate(unseen_texts * 10)
    ]
    predicted = pii.predict_spans(tagger, [text for text, _ in examples])
    true_positives = sum(
        len(set(spans) & set(expected))
        for spans, (_, expected) in zip(predicted, examples)
    )

    assert true_positives / sum(map(len, predicted)) > 0.9
    assert true_positives / sum(len(expected) for _, expected in examples) > 0.9


def test_no_false_positives_on_plain_prose(tagger, unseen_texts):
    prose = [text for text in unseen_texts if not re.search("[0-9@]", text)]
    assert prose and not any(pii.predict_spans(tagger, prose))


def test_detects_full_span_across_window_boundaries(tagger):
    filler = support.generate_text(1, 120)
    phone = "(212) 555-0147"
    starts = range(1, 2 * pii.WINDOW_SIZE)
    texts = [f"{filler[: start - 1]} {phone} {filler}" for start in starts]
    predicted = pii.predict_spans(tagger, texts)
    assert predicted == [[Span("phone", start, start + len(phone))] for start in starts]


def test_overlap_resolution_merges_same_kind_spans_and_maximizes_score():
    candidates = [("email", 0, 9, 1), ("email", 5, 12, 1)]
    candidates += [("ip", 20, 30, 3), ("card", 25, 45, 5), ("phone", 40, 50, 3)]
    resolved = pii.resolve_span_overlaps((Span(*c[:3]), c[3]) for c in candidates)
    assert resolved == [("email", 0, 12), ("ip", 20, 30), ("phone", 40, 50)]


def test_detects_and_redacts_pii_in_edge_case_rows(spark, tagger):
    long_text = support.generate_text(2, 150_000)
    cases = [
        (None, None),
        ("", ""),
        ("👩 mail ann@example.org now", "👩 mail [EMAIL] now"),
        ("👩 mail ann@example.org now", "👩 mail [EMAIL] now"),
        ("from bob@10.0.0.1 or +44 20 7946 0958", "from [EMAIL] or [PHONE]"),
        (
            "a mistyped card 4111 1111 1111 1112 was used",
            "a mistyped card [CARD] was used",
        ),
        (
            "version 3.1 of 2024-05-06 costs $1,200.00",
            "version 3.1 of 2024-05-06 costs $1,200.00",
        ),
        (f"{long_text} 192.0.2.7", f"{long_text} [IP]"),
    ]
    documents = support.with_clashing_columns(
        support.make_numbered_documents(spark, [text for text, _ in cases])
    )
    redacted_df = pii.redact(documents, tagger)
    assert support.collect_by_doc_id(redacted_df, "text") == [text for _, text in cases]
    support.assert_clashing_columns_preserved(redacted_df)

    spans = support.collect_by_doc_id(pii.with_pii_spans(documents, tagger), "spans")
    assert spans[:3] == [[], [], [("email", 7, 22, True)]]
    assert spans[4] == [
        ("email", 5, 17, True),
        ("ip", 9, 17, True),
        ("phone", 21, 37, True),
    ]
    assert spans[5] == [("card", 16, 35, False)]


def test_training_and_redaction_handle_empty_input(spark):
    empty_df = support.make_documents(spark, [])
    assert (
        pii.redact(
            empty_df, pii.train_tagger(generate_synthetic_examples(empty_df), steps=5)
        ).collect()
        == []
    )


def test_plan_includes_all_rule_spans(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    for row in plans.personal_data(spark, sample_dir).collect():
        rule_spans = _find_reference_spans(texts.pop(row.doc_id))
        serialized_spans = [":".join(map(str, span)) for span in rule_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in rule_spans) for kind in PII_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not texts
