"""Tests for running corpus jobs from the command line and with task retries."""

import pytest
from pyspark import TaskContext

from guildhall.llm.__main__ import main
from guildhall.llm.jaccard_join import find_similarity_components
from guildhall.llm.repeated_text import remove_repeated_text
from guildhall.storage.table import Table
from tests.llm.corpus import collect_sorted, make_documents, make_text


def test_job_runs_from_command_line(spark, small_dir, root):
    main(["document-token-counts", "--data-dir", small_dir, "--save-in", root])
    counts_df = Table.open(spark, root, "document_token_counts").read()
    assert (
        counts_df.count()
        == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    )


@pytest.fixture
def unreliable_docs(spark, configure):
    """Return 60 texts followed by a longer near-duplicate of each.

    Each task fails on its first attempt and yields its batches in reverse order on retry.
    """

    def fail_first_attempt(batches):
        is_first_attempt = TaskContext.get().attemptNumber() == 0
        yield from batches if is_first_attempt else reversed(list(batches))
        if is_first_attempt:
            raise OSError("the executor went away")

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    docs = make_documents(spark, [make_text(80 + n // 60, n % 60) for n in range(120)])
    return docs.mapInArrow(fail_first_attempt, docs.schema)


def test_task_retries_do_not_change_similarity_components(unreliable_docs):
    rows = collect_sorted(find_similarity_components(unreliable_docs))
    assert [row.component_id for row in rows] == 2 * list(range(60))


def test_task_retries_do_not_change_removed_passages(unreliable_docs):
    rows = collect_sorted(remove_repeated_text(unreliable_docs))
    assert [len(row.removed) for row in rows] == 60 * [0] + 60 * [1]
