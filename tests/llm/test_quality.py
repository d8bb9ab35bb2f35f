"""Tests quality metrics and boilerplate thresholds at their boundaries and against a reference."""

from collections import Counter

from casario.llm.duckdb_sql import QUALITY_VERDICTS_SQL
from casario.llm.quality import QualityLimits, evaluate_quality, filter_by_quality
from casario.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    random_text,
    run_reference_sql,
    split_words,
)


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        failed,
        not failed,
    )


def test_metrics_match_reference_on_edge_cases(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (60, "a b a b a\n \n#x* |\n \na b a b a\n#x* |\r\n#x* |"),
        (61, "la " * 30_000),
        (62, random_text(4, 49)),
        (63, random_text(5, 50)),
        (64, "la " * 25 + random_text(6, 25)),
        (65, "la " * 26 + random_text(7, 25)),
    ]
    actual = [
        row[:8] for row in evaluate_quality(make_documents_df(spark, rows)).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )
    assert [row[7] for row in sorted(row for row in actual if (row[0] or 0) > 61)] == [
        0,
        1,
        1,
        0,
    ]


def test_removes_lines_exceeding_either_per_host_limit(spark, low_hot_key_limit):
    def make_host_rows(host, num_documents, num_with_footer):
        footers = (
            f"\nPage  {page} of the SITE ".swapcase() for page in range(num_with_footer)
        )
        return [
            (random_text(len(host or "") * 100 + n, 60) + next(footers, ""), host)
            for n in range(num_documents)
        ]

    counts_by_host = {
        "a": (100, 7),
        "bb": (100, 6),
        "ccc": (39, 4),
        "dddd": (40, 4),
        "eeeee": (2, 2),
        None: (3, 3),
    }
    host_rows = [
        row
        for host, counts in counts_by_host.items()
        for row in make_host_rows(host, *counts)
    ]
    rows = [(doc_id, text, "en", host) for doc_id, (text, host) in enumerate(host_rows)]
    limits = QualityLimits(max_documents=6, max_host_percent=10, harmless_documents=2)
    # Every row is duplicated, which must not push a line over a limit.
    actual = evaluate_quality(
        make_documents_df(spark, rows * 2), limits=limits
    ).collect()
    trimmed_rows = [row for row in actual if row.removed_lines]
    assert Counter(rows[row.doc_id][3] for row in trimmed_rows) == {
        "a": 14,
        "ccc": 8,
        None: 6,
    }
    for row in trimmed_rows:
        assert (row.removed_lines, row.n_removed_words) == ([1], 5)
        assert row.text == rows[row.doc_id][1].split("\n")[0]
    assert all(row.kept for row in actual)


def test_removes_footer_above_one_percent_frequency_on_mid_sized_host(spark):
    # The footers are synthetic.
    footers = (
        ["\nSubscribe to our newsletter"] * 6
        + ["\nThanks for reading"] * 5
        + [""] * 489
    )
    rows = [
        (doc_id, random_text(doc_id, 60) + footer)
        for doc_id, footer in enumerate(footers)
    ]
    actual = evaluate_quality(make_documents_df(spark, rows)).collect()
    removed = {row.doc_id: row.removed_lines for row in actual if row.removed_lines}
    assert removed == {doc_id: [1] for doc_id in range(6)}


def test_drops_documents_with_over_half_of_words_removed(spark):
    boilerplate = random_text(0, 60)
    bodies = {
        1: random_text(1, 60),
        2: random_text(2, 59),
        3: random_text(3, 200),
        4: "",
        5: random_text(5, 61),
    }
    documents = make_documents_df(
        spark, [(doc_id, f"{boilerplate}\n\n{body}") for doc_id, body in bodies.items()]
    )
    actual_df = filter_by_quality(documents)
    expected_df = make_documents_df(
        spark, [(doc_id, f"\n{bodies[doc_id]}") for doc_id in (1, 3, 5)]
    )
    assert (actual_df.dtypes, to_multiset(actual_df.collect())) == (
        expected_df.dtypes,
        to_multiset(expected_df.collect()),
    )


def test_empty_input_returns_no_rows(no_documents):
    assert evaluate_quality(no_documents).collect() == []


def test_verdicts_match_reference_sql_on_sample(spark, sample_archive):
    actual = quality_verdicts(spark, sample_archive).collect()
    assert any(row.removed_lines for row in actual)
    assert to_multiset(actual) == run_reference_sql(
        QUALITY_VERDICTS_SQL, sample_archive, "documents"
    )
