"""Test that sequence packing is lossless, contiguous and reversible."""

import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from railhouse.llm import packing, plans
from railhouse.operators.rows import report_frame
from railhouse.sources.tables import read_table
from tests.llm import support
from tests.support import get_physical_plan

END, PAD = 1, 0


def _make_encoded_documents(spark, rows, partitions=3):
    packed = [
        (key, None if ids is None else np.array(ids, "<u4").tobytes())
        for key, ids in rows
    ]
    return report_frame(spark, packed, "doc_id long, token_ids binary").repartition(
        partitions
    )


def _ids(packed) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def _sort_and_validate_pieces(pieces, sequence_length):
    """Return the pieces in order, asserting that they fill the sequences contiguously."""
    pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    position = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    return pieces


@pytest.mark.parametrize("partitions", [1, 7])
def test_edge_case_documents_round_trip(spark, partitions):
    rows = [(1, None), (2, []), (3, [9] * 7), (3, [9] * 7), (3, [8]), (None, [5] * 8)]
    rows += [(4, list(range(2, 50_000))), (5, [2**32 - 1] * 15)]
    docs_df = support.with_clashing_columns(
        _make_encoded_documents(spark, rows, partitions)
    )

    restored = []
    for piece in _sort_and_validate_pieces(packing.pack(docs_df, END, 8).collect(), 8):
        if piece.start == 0:
            restored.append((piece.doc_id, piece.doc_tokens, []))
        assert piece.start == len(restored[-1][2])
        restored[-1][2].extend(_ids(piece.token_ids))
    expected = [(key, len(ids or []) + 1, (*(ids or []), END)) for key, ids in rows]
    assert Counter((key, n, tuple(ids)) for key, n, ids in restored) == Counter(
        expected
    )


@pytest.mark.parametrize(
    "tokens, last", [(10, [7, 7, END] + [PAD] * 5), (11, [7, 7, 7, END])]
)
def test_pads_only_last_sequence_unless_length_is_power_of_two(spark, tokens, last):
    pieces_df = packing.pack(
        _make_encoded_documents(spark, [(4, [7] * tokens)]), END, 8
    )
    first, second = (
        packing.assemble_sequences(pieces_df, PAD, 8).orderBy("sequence_id").collect()
    )

    assert (_ids(first.token_ids), _ids(second.token_ids)) == ([7] * 8, last)
    assert (second.n_tokens, second.boundaries) == (tokens - 7, [(0, tokens - 7, 4, 8)])


def test_packing_does_not_shuffle_tokens(spark):
    plan = get_physical_plan(
        packing.pack(_make_encoded_documents(spark, [(1, [2, 3])]), END)
    )
    assert "Exchange hashpartitioning" not in plan and "SinglePartition" not in plan


def test_empty_input_returns_no_sequences(spark):
    assert packing.assemble_sequences(
        packing.pack(_make_encoded_documents(spark, []), END), PAD
    ).isEmpty()


def test_packed_documents_plan_matches_reference_token_ids(spark, sample_dir):
    tokenizer = Tokenizer.from_file(plans.get_tokenizer_path(plans.WORD_TOKENIZER))
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    pieces = _sort_and_validate_pieces(
        plans.packed_documents(spark, sample_dir).collect(), 2048
    )

    for doc_id, doc_pieces in groupby(pieces, lambda piece: piece.doc_id):
        ids = tokenizer.encode(texts.pop(doc_id), add_special_tokens=False).ids + [END]
        start = 0
        for piece in doc_pieces:
            checksum = zlib.crc32(np.array(ids[start : start + piece.length], "<u4"))
            assert (piece.start, piece.doc_tokens, piece.ids_crc32) == (
                start,
                len(ids),
                checksum,
            )
            start += piece.length
        assert start == len(ids)
    assert not texts
