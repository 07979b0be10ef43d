"""End-to-end CLI tests, from argument parsing to stored tables."""

import json

import pytest

from guildhall import cli
from guildhall.storage.table import Table, publish
from tests.comparison import values
from tests.samples import wide_order, write_tables


def run(command):
    cli.main(command.split())


@pytest.mark.parametrize("group", cli.JOBS)
def test_every_job_prints_help(group, capsys):
    for name in ["", *(job.__name__.replace("_", "-") for job in cli.JOBS[group])]:
        with pytest.raises(SystemExit) as exc_info:
            run(f"{group} {name} --help")
        assert exc_info.value.code == 0 and name in capsys.readouterr().out


def test_as_of_date_is_required(capsys):
    with pytest.raises(SystemExit):
        run("analyse overdue-open-orders --data-dir anywhere")
    assert "--as-of" in capsys.readouterr().err


def test_initial_nightly_run_produces_queryable_tables(spark, tmp_path, root, capsys):
    sources_dir = write_tables(tmp_path / "sources", src1_orders_wide=[wide_order(1)])
    run(
        f"batch run-nightly --sources-dir {sources_dir} --warehouse-dir {root} --report-dir {root}"
        " --run-time 2025-01-01T03:00 --strict"
    )
    load_summary, status = json.loads(capsys.readouterr().out)
    assert [table["inserted"] for table in load_summary] == [1, 1, 1, 1]
    assert (status["rows_inserted"], status["watermark_written"]) == (1, "2025-01-01")

    statement = "SELECT customer_name FROM customer_report"
    cli.main(["maintain", "run-sql", "--root-dir", root, "--statement", statement])
    assert "customer 1" in capsys.readouterr().out

    run(
        f"analyse customer-rfm-scores --data-dir {root} --as-of 2024-03-12 --save-in {root}"
    )
    scores_df = Table.open(spark, root, "customer_rfm_scores").read()
    assert values(scores_df, "recency_days", "spend") == [(2, 10)]


def test_lists_folders_retired_by_compaction(spark, root, capsys):
    publish(spark.range(10, numPartitions=4), "numbers", root)
    original_folders = Table.open(spark, root, "numbers").folders()
    run(f"maintain compact-table --root-dir {root} --table numbers")
    result = json.loads(capsys.readouterr().out)
    assert (result["files_before"], result["files_after"]) == (4, 1)
    run(f"maintain list-retired-folders --root-dir {root}")
    assert json.loads(capsys.readouterr().out) == original_folders
    assert len(Table.open(spark, root, "numbers").read().inputFiles()) == 1
