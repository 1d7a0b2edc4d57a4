"""Test that BPE encoding and decoding exactly match the reference ``tokenizers`` library."""

import hashlib
import json
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from railhouse.llm import bpe, plans, ragged
from railhouse.llm.lexicon import Lexicon, compile_lexicon
from railhouse.llm.vocabulary import NORMALIZATION_SAFE_CHARACTERS, Vocabulary
from railhouse.operators.rows import report_frame
from railhouse.sources.tables import read_table
from tests.llm import support

WORD_TOKENIZER_FILE = plans.get_tokenizer_path(plans.WORD_TOKENIZER)
BYTE_TOKENIZER_FILE = plans.get_tokenizer_path(plans.BYTE_TOKENIZER)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "It's DON'T we'll 'tis rock'n'roll!'s",
    "ΟΔΥΣΣΕΥΣ İstanbul STRAẞE ǅ ﬁ",
    "é ́x Å 한글 한",
    "a\xa0b\x85c d\x1ce᠎f​g\x00h",
    "x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|><|endoftext|>́",
    "3.14 ½ ²³ ٣ Ⅷ 👩‍👩‍👧 汉字。Привет—мир",
    "a" * 41 + " " + "ab" * 3_000 + " " + "!" * 999,
    "repeated",
    "repeated",
    support.generate_text(1, 60_000),
]


@pytest.fixture(
    scope="module",
    params=[WORD_TOKENIZER_FILE, BYTE_TOKENIZER_FILE],
    ids=["words", "bytes"],
)
def both(request):
    return Vocabulary(Path(request.param).read_bytes()), Tokenizer.from_file(
        request.param
    )


def _assert_same_ids(tokenizer_pair, texts):
    vocabulary, tokenizer = tokenizer_pair
    words = ragged.flat_map(
        vocabulary.chunks(pa.array(texts, pa.string())), vocabulary.words
    )
    expected = [
        encoded.ids
        for encoded in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert ragged.flat_map(words, vocabulary.merge).to_pylist() == expected


@support.deterministic_settings
@given(
    st.lists(st.text() | st.text("aeht'sl 1!.É\n\xa0\u2003"), min_size=1, max_size=5)
)
def test_token_ids_match_reference_for_arbitrary_text(both, texts):
    _assert_same_ids(both, texts)


def test_normalization_safe_characters_match_reference(both):
    safe_chars = re.findall(
        f"[{NORMALIZATION_SAFE_CHARACTERS}]", "".join(map(chr, range(0xD800)))
    )
    _assert_same_ids(both, [" ".join(f"a{char}{char}!{char}1" for char in safe_chars)])


@pytest.mark.parametrize(
    "path", [WORD_TOKENIZER_FILE, BYTE_TOKENIZER_FILE], ids=["words", "bytes"]
)
def test_edge_case_round_trip_matches_reference(spark, path):
    docs_df = support.with_clashing_columns(
        support.make_numbered_documents(spark, EDGE_CASE_TEXTS)
    )
    codec = bpe.Codec.load(spark, path, bpe.build_lexicon(docs_df, path, size=500))
    rows = sorted(
        bpe.decode(bpe.encode(docs_df, codec), codec, text_column="decoded").collect()
    )
    assert rows == sorted(bpe.round_trip(docs_df, codec).collect())

    tokenizer = Tokenizer.from_file(path)
    for row, text in zip(rows, EDGE_CASE_TEXTS, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
        assert (row.text, row.node, row["a.b"]) == (text, "mine", "mine")


@pytest.mark.parametrize(
    "path", [WORD_TOKENIZER_FILE, BYTE_TOKENIZER_FILE], ids=["words", "bytes"]
)
def test_decode_handles_unknown_ids_partial_characters_and_null(spark, path):
    ids = [5, 4_000_000, 127, 300]
    df = report_frame(
        spark, [(0, bpe.pack_ids(*ids)), (1, None)], "doc_id long, ids binary"
    )
    decoded_df = bpe.decode(df, bpe.Codec.load(spark, path), "ids")
    expected = Tokenizer.from_file(path).decode(ids, skip_special_tokens=False)
    assert support.collect_by_doc_id(decoded_df, "text") == [expected, ""]


@support.deterministic_settings
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=5), st.lists(st.integers(0, 2))
    ),
    st.lists(st.text("abé", max_size=6), max_size=20),
)
def test_lexicon_lookup_matches_compiled_entries(entries, extra_words):
    lexicon = Lexicon(
        compile_lexicon((word.encode(), ids) for word, ids in entries.items())
    )
    query_words = [*extra_words, *entries]
    is_known, ids = lexicon.lookup(pa.array(query_words, pa.binary()))

    assert is_known.tolist() == [word in entries for word in query_words]
    assert ids.to_pylist() == [entries[word] for word in query_words if word in entries]


def test_common_suffixes_share_lexicon_states():
    stems = {b"walk": 1, b"talk": 2}
    suffixes = {b"": [], b"ed": [7], b"ing": [8]}
    entries = [
        (stem + suffix, [n, *ids])
        for stem, n in stems.items()
        for suffix, ids in suffixes.items()
    ]
    # The start state, four states shared by the stems, one inside "ed", two inside "ing", their
    # shared end state, and the final state.
    assert Lexicon(compile_lexicon(entries)).state_count == 1 + 4 + 1 + 2 + 1 + 1


def test_encode_uses_lexicon_and_falls_back_to_bpe_merges(spark):
    codec = bpe.Codec.load(
        spark, WORD_TOKENIZER_FILE, compile_lexicon([(b"rail", [7, 7, 7])])
    )
    ids = (
        bpe.encode(support.make_numbered_documents(spark, ["Rail house"]), codec)
        .first()
        .token_ids
    )
    house_ids = Tokenizer.from_file(WORD_TOKENIZER_FILE).encode("house").ids
    assert np.frombuffer(ids, "<u4").tolist() == [7, 7, 7, *house_ids]


def test_lexicon_contains_most_frequent_corpus_words(spark):
    texts = ["B b, c", "b C a", "a d d once", None]
    docs_df = support.make_numbered_documents(spark, texts)
    counts = {
        bytes(word).decode(): n
        for word, n in bpe.count_normalised_words(
            docs_df, WORD_TOKENIZER_FILE
        ).collect()
    }
    assert counts == Counter("b b , c b c a a d d once".split())

    lexicon = Lexicon(bpe.build_lexicon(docs_df, WORD_TOKENIZER_FILE, size=2))
    is_known, _ = lexicon.lookup(pa.array([b"a", b"b", b"c", b"once"]))
    assert is_known.tolist() == [True, True, False, False]


def test_empty_input_returns_no_rows(spark):
    empty_df = support.make_documents(spark, [])
    codec = bpe.Codec.load(
        spark, WORD_TOKENIZER_FILE, bpe.build_lexicon(empty_df, WORD_TOKENIZER_FILE)
    )
    assert bpe.decode(bpe.encode(empty_df, codec), codec).collect() == []


def test_rejects_unsupported_tokenizer_config():
    spec = json.loads(Path(WORD_TOKENIZER_FILE).read_bytes())
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="plain byte-level BPE"):
        Vocabulary(json.dumps(spec).encode())


def test_round_trip_plan_digests_match_reference(spark, sample_dir):
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER_FILE)
    expected = []
    for row in read_table(spark, sample_dir, "documents").collect():
        ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        contents = (
            np.array(ids, "<u4"),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (row.doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        )
    assert sorted(plans.bpe_round_trip(spark, sample_dir).collect()) == sorted(expected)
