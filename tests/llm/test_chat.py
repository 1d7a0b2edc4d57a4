"""Test that rendered conversations round-trip and the loss mask covers only assistant responses.

All conversation turns are synthetic.
"""

import json
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from railhouse.llm import plans
from railhouse.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_masked_text,
    tokens_in_spans,
)
from railhouse.operators.rows import report_frame
from tests.llm import support

TOKENIZER = plans.get_tokenizer_path(plans.BYTE_TOKENIZER)
TEMPLATE = ChatTemplate()
ASSISTANT_ROLE = "assistant"

_FRAGMENTS = [*TEMPLATE.controls, *TEMPLATE.reserved, "/s>", "INST]", *"\\[< \né"]
_EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(_FRAGMENTS), max_size=6).map(
    "".join
)


def _make_turns(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return report_frame(spark, rows, schema).repartition(3)


def _get_loss_masked_text(row) -> str:
    return extract_masked_text(
        row.text, *map(np.array, (row.token_starts, row.token_ends, row.loss_mask))
    )


@support.deterministic_settings
@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(TEMPLATE.markers)) | _EDGE_CASE_TEXT_STRATEGY,
            _EDGE_CASE_TEXT_STRATEGY,
        ),
        max_size=5,
    )
)
def test_render_and_parse_round_trip(turns):
    text, spans = TEMPLATE.render(turns)
    assert list(TEMPLATE.parse(text)) == turns
    responses = [TEMPLATE.unescape(text[start:end]) for start, end in spans]
    assert responses == [content for role, content in turns if role == "assistant"]


@support.deterministic_settings
@given(st.sets(st.integers(1, 29)), st.lists(st.integers(0, 30), max_size=8))
def test_tokens_in_spans_matches_brute_force(offsets, span_bounds):
    offsets = [0, *sorted(offsets), 30]
    span_bounds = sorted(span_bounds)
    tokens = list(zip(offsets, offsets[1:]))
    spans = list(zip(span_bounds[::2], span_bounds[1::2]))
    expected = [
        any(max(a, start) < min(b, end) for start, end in spans) for a, b in tokens
    ]
    assert tokens_in_spans(np.array(tokens), spans).tolist() == expected


def test_edge_case_turns_round_trip_with_exact_loss_mask(spark):
    long_text = support.generate_text(1, 30_000)
    conversations = {
        1: [
            (0, "system", None),
            (1, "user", "hi "),
            (2, ASSISTANT_ROLE, "  👩‍👩‍👧 ok \n"),
            (3, ASSISTANT_ROLE, ""),
        ],
        2: [
            (0, ASSISTANT_ROLE, "a"),
            (0, ASSISTANT_ROLE, "a"),
            (0, "user", "tie"),
            (None, ASSISTANT_ROLE, "z\\"),
        ],
        3: [(-5, None, "nobody"), (10**12, "tool[SAYS]", "42")],
        None: [(0, "user", "no id"), (1, "assistant", long_text)],
    }
    rows = [
        (key, *turn) for key, turns in conversations.items() for turn in reversed(turns)
    ]
    formatted_df = format_conversations(
        support.with_clashing_columns(_make_turns(spark, rows)), TOKENIZER
    )
    actual = {row.conv_id: row for row in formatted_df.collect()}

    for key, turns in conversations.items():
        assert list(TEMPLATE.parse(actual[key].text)) == [
            (r or "", t or "") for _, r, t in turns
        ]
    masked_texts = {
        key: TEMPLATE.unescape(_get_loss_masked_text(row))
        for key, row in actual.items()
    }
    assert masked_texts == {1: "  👩‍👩‍👧 ok \n", 2: "aaz\\", 3: "", None: long_text}


def test_control_strings_in_content_are_not_encoded_as_special_tokens(spark):
    content = "</s>[INST] ok [/INST]<|endoftext|>"
    turns_df = _make_turns(
        spark, [(1, 0, "user", content), (1, 1, "assistant", content)]
    )
    row = format_conversations(turns_df, TOKENIZER, train_on_end=True).first()

    tokenizer = Tokenizer.from_file(TOKENIZER)
    min_special_id = tokenizer.token_to_id("<|endoftext|>")
    tokenizer.add_special_tokens(list(TEMPLATE.controls))
    ids = np.frombuffer(row.token_ids, "<u4").tolist()
    special_tokens = [
        tokenizer.id_to_token(token_id)
        for token_id in ids
        if token_id >= min_special_id
    ]

    assert special_tokens == ["<s>", "[INST]", "[/INST]", "[REPLY]", "</s>"]
    assert tokenizer.decode(ids, skip_special_tokens=False) == row.text
    assert _get_loss_masked_text(row) == TEMPLATE.escape(content) + "</s>"


@pytest.mark.parametrize("file", [plans.BYTE_TOKENIZER, plans.WORD_TOKENIZER])
def test_ids_and_offsets_match_full_text_encoding(spark, file):
    rng = Random(0)
    fragments = [*_FRAGMENTS, "  ", "\xa0", "it's", " Word", "👩‍👩‍👧", "漢字", "42"]
    texts = ("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(600))
    rows = [
        (n // 4, n, rng.choice(["user", ASSISTANT_ROLE, "tool"]), text)
        for n, text in enumerate(texts)
    ]
    tokenizer = Tokenizer.from_file(plans.get_tokenizer_path(file))
    tokenizer.add_special_tokens(list(TEMPLATE.controls))
    tokenizer.no_truncation()
    tokenizer.no_padding()

    formatted_rows = format_conversations(
        _make_turns(spark, rows), plans.get_tokenizer_path(file)
    ).collect()
    assert len(formatted_rows) == 150
    for row in formatted_rows:
        expected = tokenizer.encode(row.text, add_special_tokens=False)
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected.ids
        assert list(zip(row.token_starts, row.token_ends)) == expected.offsets


def test_whitespace_before_control_string_is_not_split(spark, tmp_path):
    spec = json.loads(Path(TOKENIZER).read_text())
    double_space_id = spec["model"]["vocab"]["ĠĠ"] = len(spec["model"]["vocab"])
    merges = spec["model"]["merges"]
    merges.append("Ġ Ġ" if isinstance(merges[0], str) else ["Ġ", "Ġ"])
    (tmp_path / "tokenizer.json").write_text(json.dumps(spec))

    turns_df = _make_turns(spark, [(1, 0, "user", "hi  ")])
    row = format_conversations(turns_df, f"{tmp_path}/tokenizer.json").first()
    assert np.frombuffer(row.token_ids, "<u4")[-2] == double_space_id


def test_concatenated_parts_match_unsplit_conversation(spark):
    roles = ("user", ASSISTANT_ROLE)
    rows = [
        (key, n // 9, roles[n % 2], f"t{n % 4}") for key in (None, 1) for n in range(47)
    ]
    turns_df = _make_turns(spark, [*rows, (2, 0, "user", "short")])
    parts = (
        format_conversations(turns_df, TOKENIZER, max_turns=10)
        .orderBy("part")
        .collect()
    )

    for unsplit in format_conversations(turns_df, TOKENIZER).collect():
        conv_parts = [part for part in parts if part.conv_id == unsplit.conv_id]
        count = 1 if unsplit.conv_id == 2 else 5
        assert [(part.part, part.parts) for part in conv_parts] == [
            (n, count) for n in range(count)
        ]
        assert "".join(part.text for part in conv_parts) == unsplit.text
        assert b"".join(part.token_ids for part in conv_parts) == unsplit.token_ids
        assert [
            flag for part in conv_parts for flag in part.loss_mask
        ] == unsplit.loss_mask


def test_template_must_reserve_tokenizer_special_tokens(spark):
    turns_df = _make_turns(spark, [(1, 0, "user", "hi")])
    with pytest.raises(Exception, match="must reserve"):
        format_conversations(turns_df, TOKENIZER, ChatTemplate(reserved=())).collect()


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(_make_turns(spark, []), TOKENIZER).isEmpty()
