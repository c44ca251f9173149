"""Test line deduplication against a brute-force pairwise comparison."""

import random

import pytest

from tests.comparison import assert_rows_equal
from tests.frames import physical_plan
from tests.llm.corpus import documents, edit_distance, edge_case_rows, generate_text
from wardflow.llm.repeated_lines import remove_repeated_lines


def apply_random_edit(rng: random.Random, line: str) -> str:
    position = rng.randint(0, len(line))
    return (
        line[:position]
        + rng.choice(["", "a", "é", "😀"])
        + line[position + rng.randint(0, 1) :]
    )


def expected_line_dedup(
    rows: list[tuple], max_edits: int, min_chars: int
) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            is_eligible = line.strip() and len(line) >= min_chars
            candidates = (
                other for other in seen if abs(len(other) - len(line)) <= max_edits
            )
            if not (
                is_eligible
                and any(edit_distance(line, other) <= max_edits for other in candidates)
            ):
                retained_lines.append(line)
            if is_eligible:
                seen.add(line)
        result.append((doc_id, "\n".join(retained_lines)))
    return result


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(("max_edits", "min_chars"), [(1, 1), (0, 4)])
def test_dedup_matches_brute_force_on_short_repetitive_lines(
    spark, max_edits, min_chars
):
    rng = random.Random(1)
    lines = ["".join(rng.choices("aabé ", k=length)) for length in range(36)]
    for _ in range(500):
        edited_line = apply_random_edit(rng, rng.choice(lines))
        lines.append(
            apply_random_edit(rng, edited_line) if rng.random() < 0.5 else edited_line
        )
    lines += ["the same footer"] * 200
    rng.shuffle(lines)
    rows = [(n * 37 % 101, "\n".join(lines[n::100])) for n in range(100)]
    result_df = remove_repeated_lines(documents(spark, rows), max_edits, min_chars)
    assert not any(
        keyword in physical_plan(result_df) for keyword in ("Python", "Arrow", "Pandas")
    )
    assert_rows_equal(
        result_df.select("doc_id", "text"),
        expected_line_dedup(rows, max_edits, min_chars),
    )


def test_handles_edge_cases_and_single_edit_anywhere_in_long_line(spark):
    long_line = generate_text(1, 200_000)
    cases = {
        1: ("head\n\nhead\n\nheat", "head\n\n", [2], [4]),
        2: (long_line, long_line, [], []),
        3: (long_line[1:] + "\nrest", "rest", [], [0]),
        4: (long_line[:60_000] + "ß" + long_line[60_001:], "", [], [0]),
        5: (long_line + "!", "", [], [0]),
        6: (f"({long_line})", f"({long_line})", [], []),
        None: ("rest\nnameless", "nameless", [0], []),
    }
    rows = [(doc_id, text) for doc_id, (text, *_) in cases.items()]
    result_df = remove_repeated_lines(documents(spark, rows + edge_case_rows()))
    assert_rows_equal(
        result_df.select("document", "doc_id", "text", "exact_repeats", "near_repeats"),
        [("document", doc_id, *expected) for doc_id, (_, *expected) in cases.items()]
        + [("document", *row, [], []) for row in edge_case_rows()],
    )


def test_handles_empty_table_and_rejects_unsupported_max_edits(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="max_edits"):
        remove_repeated_lines(documents(spark, []), max_edits=2)
