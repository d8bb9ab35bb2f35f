"""Tests that the deletion-neighbourhood join removes the same lines as an all-pairs comparison."""

import random

import pytest

from casario.llm.line_dedup import find_duplicate_lines, remove_duplicate_lines
from casario.llm.queries import deduplicated_lines
from casario.sinks.scratch import materialize
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    random_text,
    read_sample_rows,
    split_words,
)


def is_within_edit_distance(left, right, max_edits):
    if abs(len(left) - len(right)) > max_edits or max_edits == 0:
        return left == right
    first_mismatch = next(
        (i for i, (a, b) in enumerate(zip(left, right, strict=False)) if a != b), None
    )
    return first_mismatch is None or any(
        is_within_edit_distance(
            left[first_mismatch + left_skip :],
            right[first_mismatch + right_skip :],
            max_edits - 1,
        )
        for left_skip, right_skip in ((1, 1), (1, 0), (0, 1))
    )


def reference_line_dedup(rows, max_char_edits, max_word_edits=1):
    def check_and_mark_seen(sequence, seen_by_length, max_edits):
        lengths = range(len(sequence) - max_edits, len(sequence) + max_edits + 1)
        candidates = (
            other for length in lengths for other in seen_by_length.get(length, ())
        )
        is_duplicate = any(
            is_within_edit_distance(sequence, other, max_edits) for other in candidates
        )
        seen_by_length.setdefault(len(sequence), set()).add(sequence)
        return is_duplicate

    seen_lines, seen_words, results = {}, {}, []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), []
        for index, line in enumerate(lines):
            if words := tuple(split_words(line)):
                is_word_duplicate = len(words) >= 4 and check_and_mark_seen(
                    words, seen_words, max_word_edits
                )
                if (
                    check_and_mark_seen(line, seen_lines, max_char_edits)
                    or is_word_duplicate
                ):
                    removed.append(index)
        deduplicated_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results.append((doc_id, removed, deduplicated_text))
    return results


@pytest.mark.parametrize("edits", [1, 2])
def test_matches_reference_on_random_character_edits(spark, low_hot_key_limit, edits):
    rng = random.Random(edits)
    alphabet = "abcé漢😀 "

    def apply_char_edits(line):
        for _ in range(rng.randint(0, edits + 2)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", *alphabet])
                + line[pos + rng.randint(0, 1) :]
            )
        return line

    originals = [
        "".join(rng.choices(alphabet, k=length)) for length in [*range(1, 35), 50, 72]
    ]
    texts = (
        "\n".join(map(apply_char_edits, rng.choices(originals, k=6))) for _ in range(80)
    )
    rows = list(zip(rng.sample(range(1000), 80), texts, strict=True))
    actual = find_duplicate_lines(make_documents_df(spark, rows), edits).collect()
    assert to_multiset(actual) == to_multiset(reference_line_dedup(rows, edits))


@pytest.mark.parametrize("edits", [1, 2])
def test_matches_reference_on_random_word_edits(spark, low_hot_key_limit, edits):
    rng = random.Random(edits)
    vocabulary = ["one", "three", "été", "漢字かな", "😀😀"]

    def apply_word_edits(words):
        for _ in range(rng.randint(0, edits + 2)):
            pos = rng.randint(0, len(words))
            inserted = rng.choices(vocabulary, k=rng.randint(0, 1))
            words = words[:pos] + inserted + words[pos + rng.randint(0, 1) :]
        return rng.choice([" ", " ", " \t"]).join(words)

    originals = [
        rng.choices(vocabulary, k=length) for length in [*range(1, 35), 50, 72]
    ]
    texts = (
        "\n".join(map(apply_word_edits, rng.choices(originals, k=6))) for _ in range(80)
    )
    rows = list(zip(rng.sample(range(1000), 80), texts, strict=True))
    actual = find_duplicate_lines(
        make_documents_df(spark, rows), max_word_edits=edits
    ).collect()
    assert to_multiset(actual) == to_multiset(reference_line_dedup(rows, 1, edits))


def test_removes_long_lines_within_one_word_edit(spark):
    # All lines are synthetic.
    words = random_text(2, 300).split()
    cases = [
        (" ".join(words), "stays"),
        (" ".join([*words[:150], "replacement", *words[151:]]), "goes"),
        (" ".join(["insertion", *words]), "goes"),
        (" ".join(words[:-1]), "goes"),
        ("  ".join(words), "goes"),
        # Deleting a space is two word edits but only one character edit.
        (" ".join(words).replace(" ", "", 1), "goes"),
        (
            " ".join([*words[:9], "double", *words[10:200], "change", *words[201:]]),
            "stays",
        ),
        ("the old cat sat", "stays"),
        ("the old dog sat", "goes"),
        ("the cat sat", "stays"),
        ("the dog sat", "stays"),
    ]
    lines, expected = zip(*cases, strict=True)
    actual = sorted(
        find_duplicate_lines(make_documents_df(spark, enumerate(lines))).collect()
    )
    assert tuple("goes" if row.removed_lines else "stays" for row in actual) == expected


def test_splits_words_on_ascii_whitespace_only(spark):
    # All lines are synthetic.
    separators = [
        "\t",
        "\v",
        "\f",
        "\r",
        "   ",
        " \t\r ",
        "\x00",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u2028",
    ]
    rows = []
    for doc_id, separator in enumerate(separators):
        line = random_text(doc_id, 12)
        edited_line = separator.join(["", "replacement", *line.split()[1:], ""])
        rows.append((doc_id, f"{line}\n{edited_line}"))
    actual = sorted(find_duplicate_lines(make_documents_df(spark, rows)).collect())
    assert [row.removed_lines for row in actual] == 6 * [[1]] + 5 * [[]]
    assert to_multiset(actual) == to_multiset(reference_line_dedup(rows, 1))


def test_hashes_variants_without_building_word_arrays(spark, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr("casario.llm.line_dedup.materialize", explain_and_materialize)
    find_duplicate_lines(
        make_documents_df(spark, [(1, random_text(1, 30)), (2, random_text(1, 31))])
    )
    plans = capsys.readouterr().out
    assert "coarse_keys" in plans
    assert "regexp_extract_all(" not in plans
    assert "slice(" not in plans


def test_remove_duplicate_lines_handles_edge_cases(spark):
    long_line = random_text(1, 20_000)
    cases = [
        (1, "the cat sat\n\nthe cat sat\n \nthe bat sat", "the cat sat\n\n "),
        # The first line matches an already removed line; the second is a transposition (two edits).
        (2, "the bat sit\nthe act sat", "the act sat"),
        (3, None, None),
        (4, "", ""),
        (5, long_line, long_line),
        (6, f"{long_line[:70_000]}é{long_line[70_000:]}", ""),
        # Two character edits: first within one word, then across two words.
        (7, f"{long_line}!?", ""),
        (9, f"¿{long_line}?", f"¿{long_line}?"),
        (8, "a repeated row", "a repeated row"),
        (8, "a repeated row", "a repeated row"),
        (8, "a reused id\nthe cat sat", "a reused id"),
        (None, "a repeated row.\nwithout an id", "without an id"),
    ]
    actual_df = remove_duplicate_lines(
        make_documents_df(spark, [row[:2] for row in cases])
    )
    expected_df = make_documents_df(spark, [row[::2] for row in cases])
    assert (actual_df.dtypes, to_multiset(actual_df.collect())) == (
        expected_df.dtypes,
        to_multiset(expected_df.collect()),
    )


def test_empty_input_returns_no_rows(no_documents):
    assert find_duplicate_lines(no_documents).collect() == []


def test_matches_reference_on_sample(spark, sample_archive):
    actual = deduplicated_lines(spark, sample_archive).collect()
    assert to_multiset(actual) == to_multiset(
        reference_line_dedup(read_sample_rows(sample_archive), 1)
    )
