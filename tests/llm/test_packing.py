"""Test chunking against the tokenizer, bounds against brute force, and packing by round trip."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_rows_equal
from tests.frames import create_df
from tests.llm.corpus import documents, edge_case_rows, generate_text
from wardflow.llm.jobs import packing_plan
from wardflow.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    lower_bound,
    pack_pieces,
)
from wardflow.llm.pieces import tokenize_and_chunk
from wardflow.llm.vocabularies import vocabulary_path

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def expected_pieces(rows: list[tuple], name: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(vocabulary_path(name)))
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            id_bytes = np.array(ids[start:end], "<u4").tobytes()
            pieces.append((doc_id, piece_index, start, end - start, id_bytes))
    return pieces


def collect_validated_sequences(packed_df, capacity: int) -> dict[int, list]:
    """Collect each sequence's pieces in order, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(packed_df.collect(), key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return sequences


def optimal_bin_count(lengths: list[int], capacity: int, loads: tuple = ()) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    placements = [
        (*loads[:n], load + first, *loads[n + 1 :])
        for n, load in enumerate((*loads, 0))
    ]
    return min(
        optimal_bin_count(rest, capacity, placement)
        for placement in placements
        if max(placement) <= capacity
    )


def test_optimal_bin_count_is_between_lower_bound_and_best_fit():
    rng = random.Random(1)
    for _ in range(300):
        capacity = rng.choice([10, 11, 24])
        lengths = np.array([rng.randint(1, capacity) for _ in range(rng.randint(1, 8))])
        bins = best_fit_decreasing(lengths, capacity)
        assert np.bincount(bins, lengths).max() <= capacity
        assert (
            lower_bound(lengths, capacity)
            <= optimal_bin_count([*lengths], capacity)
            <= bins.max() + 1
        )


def test_lower_bound_exceeds_total_size_bound_and_best_fit_picks_tightest_bin():
    assert lower_bound(np.full(100, 35), 100) == 50
    assert lower_bound(np.array([70] * 10 + [40] * 10), 100) == 15
    assert best_fit_decreasing(np.array([2, 14, 9, 9]), 20).tolist() == [1, 0, 1, 1]


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_pieces_match_full_text_encoding(spark, name):
    rng = random.Random(3)
    fragments = [
        *"   \n\t \u0085 　\x1fa1é.'中😀",
        "'s",
        "the",
        "\n",
        ",",
        "ßŉ",
        "<|endoftext|>",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 60))) for n in range(1000)
    ] + edge_case_rows()
    assert_rows_equal(
        tokenize_and_chunk(documents(spark, rows), name, 2, 16),
        expected_pieces(rows, name, 16),
    )


def test_packing_plan_places_every_piece_including_edge_cases(spark):
    rows = [(n, generate_text(n, n * 7 % 500)) for n in range(100)] + edge_case_rows()
    plan_df = packing_plan(documents(spark, rows))
    expected = [
        (*p[:4], zlib.crc32(p[4]))
        for p in expected_pieces(rows, BYTE_LEVEL_TOKENIZER, 1024)
    ]
    assert_rows_equal(
        plan_df.select("doc_id", "piece", "start", "length", "ids_crc32"), expected
    )
    lengths = np.array([piece[3] for piece in expected])
    assert (
        len(collect_validated_sequences(plan_df, 1024))
        <= lower_bound(lengths, 1024) + 1
    )


def test_exchanges_reduce_sequence_count_and_optimal_partitions_report_zero_gap(spark):
    rng = random.Random(4)
    pieces_df = create_df(
        spark, "length int, key int", [(rng.randint(10, 70), 0) for _ in range(1500)]
    )
    baseline_df, exchanged_df = (
        pack_pieces(pieces_df, 100, 40, exchanges) for exchanges in (0, 2)
    )
    assert exchanged_df.count() == 1500
    assert len(collect_validated_sequences(exchanged_df, 100)) < len(
        collect_validated_sequences(baseline_df, 100)
    )
    uniform_df = pack_pieces(create_df(spark, "length int", [(35,)] * 20), 100)
    assert_rows_equal(uniform_df.select("gap").distinct(), [(0,)])


def test_pieces_round_trip_through_assembled_sequences(spark):
    rows = [(n, generate_text(n, n)) for n in range(20)]
    packed_df = pack_pieces(
        tokenize_and_chunk(documents(spark, rows), BYTE_LEVEL_TOKENIZER, 2, 32), 32
    )
    actual = [
        (doc_id, bytes(row.ids[4 * start : 4 * end]))
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], 32], strict=True
        )
    ]
    assert sorted(actual) == sorted(
        (p[0], p[4]) for p in expected_pieces(rows, BYTE_LEVEL_TOKENIZER, 32)
    )


def test_handles_empty_table_and_rejects_oversized_piece(spark):
    assert packing_plan(documents(spark, [])).collect() == []
    with pytest.raises(Exception, match="1 to 10 tokens"):
        pack_pieces(create_df(spark, "length int", [(11,)]), 10)
