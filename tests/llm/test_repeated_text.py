"""Tests for line, paragraph and passage deduplication."""

from random import Random

import pytest

from guildhall.llm import queries
from guildhall.llm.repeated_text import DedupSettings, remove_repeated_text
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    make_text,
    with_conflicting_columns,
)


def remove_spans(text, spans):
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def test_keeps_only_first_occurrence_of_each_line(spark, many_tasks):
    rng = Random(1)
    lines = [make_text(rng.randint(1, 4), seed) for seed in range(150)]
    transforms = [str, str.upper, lambda line: line.replace(" ", " \t")]
    texts = [
        "".join(
            f"{rng.choice(transforms)(line)}\n"
            for line in [lines[0], *rng.choices(lines, k=5)]
        )
        for _ in range(80)
    ]
    seen, expected = set(), []
    for text in texts:
        expected.append("")
        for line in text.splitlines(keepends=True):
            if (key := tuple(line.lower().split())) not in seen:
                seen.add(key)
                expected[-1] += line
    rows = collect_sorted(
        remove_repeated_text(
            make_documents(spark, texts), units=DedupSettings(min_words=1)
        )
    )
    assert [row.text for row in rows] == expected
    assert [
        remove_spans(text, row.removed) for text, row in zip(texts, rows)
    ] == expected


def test_paragraph_mode_compares_whole_paragraphs(spark):
    texts = ["a b\nc\n\nd", "a b\n\nA\nb c\n \ne"]
    settings = DedupSettings("paragraph", min_words=1)
    rows = collect_sorted(
        remove_repeated_text(make_documents(spark, texts), units=settings)
    )
    assert [row.text for row in rows] == [texts[0], "a b\n\ne"]


def test_detects_duplicate_fifty_word_passages_within_lines(spark):
    def add_context(passage, n):
        return f"😀 {make_text(n % 40, 1000 + n)} <{n}> {passage} </{n}> {make_text(n % 7, 2000 + n)}"

    texts = [add_context(make_text(50, n % 100), n) for n in range(300)]
    rows = collect_sorted(remove_repeated_text(make_documents(spark, texts)))
    assert [row.text for row in rows[:100]] == texts[:100]
    for n, row in enumerate(rows[100:], 100):
        [(start, end)] = row.removed
        assert texts[n][start:end].strip() in make_text(50, n % 100)
        assert len(texts[n][start:end].split()) >= 32 and row.text == remove_spans(
            texts[n], row.removed
        )


def test_fully_removes_duplicate_passages_of_at_least_window_size(spark):
    passages = [make_text(length, length) for length in range(28, 90)]
    texts = [f"<{n}> {passage} </{n}>" for n, passage in enumerate(3 * passages)]
    expected = [
        (
            f"<{n}> </{n}>"
            if n >= len(passages) and len(passage.split()) >= 32
            else texts[n]
        )
        for n, passage in enumerate(3 * passages)
    ]
    assert [
        row.text
        for row in collect_sorted(remove_repeated_text(make_documents(spark, texts)))
    ] == expected


@pytest.mark.parametrize("gap", [1, 5, 19])
def test_matches_brute_force_window_comparison(spark, many_tasks, gap):
    rng, window_size = Random(gap), 12
    word_lists = [
        [f"<{n}>", *rng.choices("aab", k=rng.randint(0, 80))] for n in range(100)
    ]
    seen, expected = set(), []
    for words in word_lists:
        removed_positions = set()
        for i in range(len(words) - window_size + 1):
            if (window := tuple(words[i : i + window_size])) in seen:
                removed_positions.update(range(i, i + window_size))
            seen.add(window)
        expected.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    docs = make_documents(spark, [" ".join(words) for words in word_lists])
    rows = collect_sorted(
        remove_repeated_text(
            docs, units=DedupSettings(window_words=window_size, window_gap=gap)
        )
    )
    assert [row.text.split() for row in rows] == expected


def test_empties_duplicate_documents_and_keeps_boilerplate_only_below_min_words(spark):
    long_text = "\n".join(make_text(10, seed) for seed in range(20_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"All rights reserved.\n{make_text(60, -n)}" for n in (10**6, 10**7)),
        long_text,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*texts, long_text]), "removed", "version", "repeats"
    )
    lenient_df = remove_repeated_text(docs, units=DedupSettings(min_words=32))
    assert [row.text for row in collect_sorted(lenient_df)] == [*texts, ""]
    expected = [
        *EDGE_CASE_TEXTS[:-1],
        "",
        texts[-3],
        make_text(60, -(10**7)),
        long_text,
        "",
    ]
    assert [row.text for row in collect_sorted(remove_repeated_text(docs))] == expected


def test_query_removes_short_duplicate_lines_and_reports_passages_separately(
    spark, root
):
    line = "All rights reserved.\n"
    passage = make_text(60, 1)
    unique_text = make_text(9, 2)
    line_a, line_b = (f"{make_text(20, seed)}\n" for seed in (3, 4))
    texts = [
        line + passage,
        f"{line}{unique_text}\n{passage}",
        line_a,
        line_b,
        line_a,
        line_b + line_a,
    ]
    make_documents(spark, texts).write.parquet(f"{root}/documents.parquet")
    rows = collect_sorted(queries.texts_without_repeats(spark, root))
    assert [row.text for row in rows] == [
        texts[0],
        f"{unique_text}\n",
        line_a,
        line_b,
        "",
        "",
    ]
    assert [row.n_passage_chars for row in rows] == [0, len(passage), 0, 0, 0, 0]
    assert [row.n_line_chars for row in rows] == [
        0,
        len(line),
        0,
        0,
        len(line_a),
        len(line_b + line_a),
    ]
    assert rows[1].removed_spans == f"{rows[1].line_spans},{rows[1].passage_spans}"


def test_duplicate_rows_count_as_one_document_and_null_ids_rank_last(spark):
    text = make_text(60, 1)
    rows = collect_sorted(
        remove_repeated_text(
            make_documents(spark, 7 * [text], [None, 2, 2, 1, 1, 1, 1])
        )
    )
    assert [row[:2] for row in rows] == [*4 * [(1, text)], (2, ""), (2, ""), (None, "")]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_text(make_documents(spark, [])).collect() == []


def test_query_leaves_no_fifty_word_overlap_between_documents(spark, medium_dir):
    def find_overlapping_doc_ids(rows):
        first_doc_by_hash, doc_ids = {}, set()
        for row in rows:
            words = row.text.lower().split()
            for i in range(len(words) - 49):
                if (
                    first_doc_by_hash.setdefault(
                        hash(tuple(words[i : i + 50])), row.doc_id
                    )
                    != row.doc_id
                ):
                    doc_ids.add(row.doc_id)
        return doc_ids

    before = collect_sorted(queries.read_table(spark, medium_dir, "documents"))
    after = collect_sorted(queries.texts_without_repeats(spark, medium_dir))
    assert find_overlapping_doc_ids(before) and not find_overlapping_doc_ids(after)
    assert [len(row.text) + row.n_removed_chars for row in after] == [
        len(r.text) for r in before
    ]
