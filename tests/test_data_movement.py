"""Tests that large-table code paths match small-table results and avoid unnecessary shuffles.

All people, products and orders are synthetic test data.
"""

import re
from collections import Counter
from datetime import date
from random import Random
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, input_file_name, lit

from guildhall.defaults import RUN_TIME
from guildhall.functions.text import key_digest
from guildhall.operators import bitmaps, merge, overlap
from guildhall.plans import load, streams, trials
from guildhall.plans.report import refresh_report, reset_report
from guildhall.quality.warehouse import require_dimension_rows
from guildhall.report import checks, delta, measures
from guildhall.report.store import ReportStore
from guildhall.schemas import (
    CRAFTSMAN,
    CUSTOMER,
    FACT,
    FACT_KEY,
    SRC1_ORDERS,
    TableSpec,
)
from guildhall.sources.parquet import read_table
from guildhall.sources.staging import SYSTEMS
from guildhall.storage import files
from guildhall.storage.constraints import ConstraintError
from guildhall.storage.scratch import materialize
from guildhall.storage.table import Table, publish
from guildhall.streaming.staging import STREAMED_STAGING
from guildhall.warehouse import facts
from guildhall.warehouse.star import StarSchema, order_details
from guildhall.warehouse.store import Warehouse
from tests.comparison import values
from tests.samples import (
    craftsman,
    customer,
    default_dimensions,
    order,
    product,
    wide_order,
    write_tables,
)


@pytest.fixture
def large(monkeypatch, many_tasks):
    """Treat every file-backed table as large."""
    monkeypatch.setattr(files, "LARGE_BYTES", 0, raising=False)


@pytest.fixture
def shuffled(spark):
    """Provide a helper that calls a function and returns its result and shuffle write bytes."""
    context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes(stage_id):
        try:
            return context.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
        except Py4JJavaError as error:
            # Long sessions soon evict skipped stages from the status store; they wrote no data.
            assert "No stage with id" in str(error)
            return 0

    def measure_shuffle(func):
        tag = uuid4().hex
        context.addJobTag(tag)
        try:
            result = func()
        finally:
            context.removeJobTag(tag)
        context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        jobs = map(tracker.getJobInfo, context.statusTracker().getJobIdsForTag(tag))
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        assert stage_ids
        return result, sum(map(get_shuffle_write_bytes, stage_ids))

    return measure_shuffle


def filler(number):
    """Return 4,000 poorly compressible characters that stand out in shuffle metrics."""
    return Random(number).randbytes(2000).hex()


def test_large_table_is_partitioned_by_month_without_shuffle(
    spark, root, large, shuffled
):
    rows = [(n, date(2024, n % 3 + 1, 1) if n else None, filler(n)) for n in range(30)]
    source_df = publish(
        spark.createDataFrame(rows, "id long, day date, text string"), "source", root
    )
    stored_df, shuffle_bytes = shuffled(
        lambda: publish(source_df, "filed", root, month_column="day")
    )
    assert values(stored_df) == rows and shuffle_bytes == 0
    assert stored_df.select("day", input_file_name()).distinct().count() == len(
        stored_df.inputFiles()
    )
    assert all(path.endswith(".zstd.parquet") for path in stored_df.inputFiles())


@pytest.fixture
def long_names(tmp_path):
    """Write 200 orders twice, with long customer names; the dimension omits the last customer."""
    customers = [customer(n, customer_name=filler(n)) for n in range(200)]
    orders = [wide_order(n) | customer_row for n, customer_row in enumerate(customers)]
    tables = default_dimensions() | {
        "d_customer": customers[:-1],
        "src1_orders_wide": orders * 2,
    }
    return write_tables(tmp_path, **tables)


def test_key_resolution_does_not_shuffle_natural_keys(
    spark, long_names, large, shuffled
):
    staged_df = load.stage_extracts(spark, long_names)
    star = StarSchema.read(spark, long_names)
    ids, shuffle_bytes = shuffled(
        lambda: values(facts.resolve_keys(staged_df, star), "customer_id")
    )
    assert ids == [(n // 2,) for n in range(398)] and shuffle_bytes < 200_000


def test_key_digest_is_unique_per_key_and_null_for_incomplete_keys(spark):
    keys = [
        ("ab", "c"),
        ("a", "bc"),
        ("A", "bc"),
        ("a ", "bc"),
        ("", "1:a"),
        ("1:a", ""),
        ("", ""),
    ]
    df = spark.createDataFrame(
        [*keys, ("a", None), (None, None)], "name string, email string"
    )
    digests = [digest for [digest] in df.select(key_digest(df.columns)).collect()]
    assert len(set(map(bytes, digests[:-2]))) == len(keys) and digests[-2:] == [
        None,
        None,
    ]


def test_large_report_returns_same_rows_with_less_shuffle(
    spark, tmp_path, request, shuffled
):
    orders = [
        order(
            n,
            customer_id=n % 499 if n % 3 else 0,
            order_created_date=date(2024, n % 11 + 1, 1),
        )
        for n in range(6000)
    ]
    tables = default_dimensions() | {
        "d_customer": list(map(customer, range(490))),
        "f_order": orders,
    }
    star = StarSchema.read(spark, write_tables(tmp_path, **tables))
    request.getfixturevalue("many_tasks")
    expected, baseline_bytes = shuffled(
        lambda: Counter(measures.report_rows(star).collect())
    )
    request.getfixturevalue("large")
    rows, shuffle_bytes = shuffled(
        lambda: Counter(measures.report_rows(star).collect())
    )
    assert rows and rows == expected and shuffle_bytes < 0.8 * baseline_bytes


@pytest.fixture
def notes(spark, root):
    """Create a stored table of 200 wide rows where ``key`` equals ``-id``."""
    rows = [(n, -n, 0, filler(n)) for n in range(1, 201)]
    rows = spark.createDataFrame(rows, "id long, key long, edition int, text string")
    table = Table(spark, root, TableSpec("notes", rows.schema, id_column="id"))
    table.replace(rows)
    return table


def test_reading_amended_table_shuffles_only_selected_columns(notes, large, shuffled):
    original_df = notes.read()
    notes.amend(original_df.withColumn("edition", lit(1)), removed=col("id") == 1)
    notes.amend(
        original_df.filter("id > 100").withColumn("edition", lit(2)), col("id") == 200
    )
    rows, shuffle_bytes = shuffled(lambda: values(notes.read(), "id", "edition"))
    assert (
        rows == [(n, 1 + (n > 100)) for n in range(2, 200)] and shuffle_bytes < 100_000
    )


def test_upsert_shuffles_full_rows_only_for_unresolved_orders(
    spark, long_names, large, shuffled
):
    merged_df, shuffle_bytes = shuffled(lambda: facts.upsert_orders(spark, long_names))
    assert values(merged_df, "customer_id", "action") == [
        (n, "inserted") for n in range(199)
    ]
    assert shuffle_bytes < 300_000


def test_upsert_shuffles_only_target_rows_that_may_match(
    spark, tmp_path, large, shuffled
):
    orders = [order(n, customer_id=n, order_status=filler(n)) for n in range(200)]
    fact = Warehouse.trial(spark, write_tables(tmp_path, f_order=orders), [FACT]).table(
        FACT
    )
    source_df = fact.read().filter("order_id = 7").withColumn("customer_id", lit(-1))
    source_df = source_df.select(*FACT_KEY, *facts.ORDER_STATE)
    result, shuffle_bytes = shuffled(
        lambda: merge.upsert(fact, source_df, FACT_KEY, RUN_TIME)
    )
    assert (result.inserted, result.matched) == (1, 0) and shuffle_bytes < 100_000
    rerun_result = merge.upsert(fact, source_df, FACT_KEY, RUN_TIME)
    assert (rerun_result.inserted, rerun_result.matched, fact.read().count()) == (
        0,
        1,
        201,
    )


def test_small_bitmap_prefilter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(bitmaps, "MOST_WORDS", 2)
    keys_df = spark.range(-500, 500, 25)
    filtered = values(bitmaps.prefilter_by_key(spark.range(-500, 500), keys_df, ["id"]))
    assert (
        set(values(keys_df)) <= set(filtered)
        and len(set(filtered)) == len(filtered) < 500
    )


def test_customer_history_lookup_does_not_shuffle_orders(
    spark, tmp_path, large, shuffled
):
    orders = [order(n, customer_id=n // 2, order_status=filler(n)) for n in range(200)]
    star = StarSchema.read(spark, write_tables(tmp_path, f_order=orders))
    customers_df = spark.range(50).toDF("customer_id")
    history, shuffle_bytes = shuffled(
        lambda: star.orders_of(customers_df, CUSTOMER).collect()
    )
    assert (
        sorted(row.order_id for row in history) == list(range(100))
        and shuffle_bytes < 10_000
    )


@pytest.mark.parametrize("most_words", [1, bitmaps.MOST_WORDS])
def test_bitmap_flags_are_exact_for_edge_case_ids(
    spark, many_tasks, monkeypatch, most_words
):
    monkeypatch.setattr(bitmaps, "MOST_WORDS", most_words)
    known_ids = [-(2**63), -64, -1, 0, 63, 63, 2**40, 2**63 - 1, None]
    probe_ids = [*known_ids, -65, -2, 1, 64, 127, 2**40 + 64]
    df, lookup_df = (
        spark.createDataFrame(list(enumerate(ids)), "n int, id long")
        for ids in (probe_ids, known_ids)
    )
    flagged_df = bitmaps.with_flags(
        df, lookup_df, "id", known=lit(True), fifth=col("n") == 4
    )
    assert values(flagged_df) == [
        (n, key, key is not None and key in known_ids, key == 63)
        for n, key in enumerate(probe_ids)
    ]


@pytest.mark.parametrize(
    "watermark", [date(1900, 1, 1), date(2024, 12, 1), date(2030, 1, 1)]
)
def test_large_delta_matches_baseline_without_fact_join(
    spark, awkward_dir, request, monkeypatch, watermark
):
    star = StarSchema.read(spark, awkward_dir)
    expected_df, expected_totals = delta.customers_changed_since(star, watermark)
    request.getfixturevalue("large")
    monkeypatch.delattr(StarSchema, "look_up")
    customers_df, totals = delta.customers_changed_since(star, watermark)
    assert values(customers_df) == values(expected_df) and totals == expected_totals


def test_superseded_rows_are_labelled_without_extra_shuffle(notes, large, shuffled):
    updates_df = notes.read().drop("id").withColumn("key", col("key") - 1)
    result = merge.apply_changes(
        notes, merge.stage_batch(notes, updates_df), ["key"], col("key") == -2
    )
    _, baseline_bytes = shuffled(lambda: notes.read().collect())
    rows, shuffle_bytes = shuffled(lambda: merge.with_actions(notes, result).collect())
    actions = [
        (-201, "inserted"),
        *((key, "updated") for key in range(-200, -2)),
        (-1, "kept"),
    ]
    assert (
        sorted((row.key, row.action) for row in rows) == actions
        and shuffle_bytes < 1.1 * baseline_bytes
    )
    notes.replace(notes.read())
    assert values(merge.with_actions(notes, result), "key", "action") == actions


def test_deduplication_does_not_shuffle_full_rows(spark, tmp_path, large, shuffled):
    addresses = [None, "", *map(filler, range(200))]
    orders = [
        wide_order(1) | {"customer_address": address} for address in addresses * 2
    ]
    data_dir = write_tables(tmp_path, **default_dimensions(), src1_orders_wide=orders)
    rows, shuffle_bytes = shuffled(
        lambda: facts.resolve_order_keys(spark, data_dir).collect()
    )
    assert (
        len(rows) == len(addresses) and len(set(rows)) == 1 and shuffle_bytes < 200_000
    )


def test_upsert_rewrites_unchanged_rows_without_shuffling_them(
    spark, tmp_path, large, shuffled
):
    orders = [order(n, customer_id=n, order_status=filler(n)) for n in range(200)]
    fact = Warehouse.trial(spark, write_tables(tmp_path, f_order=orders), [FACT]).table(
        FACT
    )
    updates_df = (
        fact.read().filter("order_id = 7").withColumn("order_status", lit("done"))
    )
    updates_df = updates_df.select(*FACT_KEY, *facts.ORDER_STATE)
    result, shuffle_bytes = shuffled(
        lambda: merge.upsert(fact, updates_df, FACT_KEY, RUN_TIME)
    )
    expected = [(n, "done" if n == 7 else filler(n)) for n in range(200)]
    assert values(fact.read(), "order_id", "order_status") == expected
    assert result.changed == 1 and shuffle_bytes < 100_000


def test_pending_orders_keep_all_columns_without_shuffling_resolved_orders(
    spark, long_names, large, shuffled
):
    warehouse = Warehouse.trial(spark, long_names)
    staged_df = load.stage_extracts(spark, long_names)
    star = warehouse.star()
    _, shuffle_bytes = shuffled(
        lambda: facts.hold_back_unresolved(warehouse, staged_df, star, RUN_TIME)
    )
    assert (
        shuffle_bytes < 300_000
        and facts.retry_pending_orders(warehouse, RUN_TIME).inserted == 0
    )
    pending = values(
        warehouse.table(facts.PENDING_ORDERS).read(), *staged_df.columns, "reasons"
    )
    assert pending == [
        (*staged_df.filter("order_id = 199").first(), "unknown_customer")
    ]


def test_streamed_orders_are_validated_without_shuffling_full_rows(
    spark, long_names, root, large, shuffled, monkeypatch
):
    read_table(spark, long_names, SRC1_ORDERS).write.parquet(
        f"{root}/{SRC1_ORDERS.name}"
    )
    shuffle_bytes = []
    original_func = facts.hold_back_unresolved

    def record_shuffle_bytes(*args):
        shuffle_bytes.append(shuffled(lambda: original_func(*args))[1])

    monkeypatch.setattr(facts, "hold_back_unresolved", record_shuffle_bytes)
    warehouse_dir = Warehouse.trial(spark, long_names).root
    streams.stream_orders(spark, warehouse_dir=warehouse_dir, arrivals_dir=root)
    assert values(Table(spark, warehouse_dir, FACT).read(), "customer_id") == [
        (n,) for n in range(199)
    ]
    assert 0 < sum(shuffle_bytes) < 300_000


@pytest.fixture
def small_and_large(tmp_path, request, many_tasks, shuffled):
    """Provide a helper that measures a job in small- then large-table mode, using long names."""
    customers = [customer(n, customer_name=filler(n)) for n in range(200)]
    orders = [order(n, customer_id=n) for n in range(200)]
    data_dir = write_tables(
        tmp_path, **default_dimensions() | {"d_customer": customers, "f_order": orders}
    )

    def run(job):
        baseline = shuffled(lambda: job(data_dir))
        request.getfixturevalue("large")
        return baseline, shuffled(lambda: job(data_dir))

    return run


def test_large_order_details_skip_shuffle_after_final_join(spark, small_and_large):
    (expected, baseline_bytes), (rows, shuffle_bytes) = small_and_large(
        lambda d: values(order_details(spark, d))
    )
    assert (
        len(rows) == 200 and rows == expected and shuffle_bytes < 0.8 * baseline_bytes
    )


def test_overlap_partition_count_scales_with_cooccurrences(spark, monkeypatch, capsys):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(overlap, "TASK_MEETINGS", 30, raising=False)
    for member_count in (20 * cores, 40 * cores):
        memberships_df = (
            spark.range(3).crossJoin(spark.range(member_count)).toDF("set", "member")
        )
        nearest_df = overlap.nearest_by_overlap(
            memberships_df, neighbours=1, min_shared=3
        )
        nearest_df.explain()
        partition_counts = re.findall(
            r"partitioning\(set#\w+, other#\w+, (\d+)", capsys.readouterr().out
        )
        assert partition_counts == [str(3 * member_count // 30)]
        assert values(nearest_df) == [
            (n, 1, int(n == 0), member_count, 1.0) for n in range(3)
        ]


def test_large_report_rebuild_matches_baseline_with_less_shuffle(
    spark, root, small_and_large
):
    def rebuild_report(data_dir):
        reset_report(spark, root)
        status = refresh_report(spark, data_dir, root, RUN_TIME)
        return status, values(ReportStore(spark, root).report.read().drop("id"))

    (expected, baseline_bytes), (actual, shuffle_bytes) = small_and_large(
        rebuild_report
    )
    assert (
        actual[0].rows_inserted == 200
        and actual == expected
        and shuffle_bytes < 0.8 * baseline_bytes
    )


def test_streamed_rows_are_staged_once_without_extra_shuffle(
    spark, long_names, root, large, shuffled, monkeypatch
):
    for spec in [system.orders for system in SYSTEMS] * 2:
        df = read_table(spark, long_names, spec)
        df.coalesce(1).write.parquet(f"{root}/arrivals/{spec.name}", "append")
    shuffle_bytes, append = [], Table.append
    monkeypatch.setattr(
        Table,
        "append",
        lambda *args: shuffle_bytes.append(shuffled(lambda: append(*args))[1]),
    )
    stream_options = {"arrivals_dir": f"{root}/arrivals", "files_per_batch": 1}
    streams.stream_staging(
        spark, sources_dir=long_names, output_dir=root, **stream_options
    )
    staged_df = Table(spark, root, STREAMED_STAGING).read()
    assert values(staged_df, "order_id") == [
        (n,) for n in range(200)
    ] and shuffle_bytes == [0, 0]


def test_large_report_check_repartitions_by_customer(
    spark, small_dir, root, large, capsys
):
    report_df = ReportStore(spark, root).report.read()
    star = StarSchema.read(spark, small_dir)
    stale_df = checks.find_stale_rows(report_df, star)
    stale_df.explain()
    assert re.search(
        r"\(customer_id#\w+, \d+\), REPARTITION_BY_COL", capsys.readouterr().out
    )
    assert set(values(stale_df, "finding")) == {("missing",)}


def test_initial_fact_load_does_not_shuffle_names(
    spark, long_names, root, large, shuffled
):
    warehouse = Warehouse(spark, root)
    staged_df = load.stage_extracts(spark, long_names)
    warehouse.create()
    load.load_dimensions(warehouse, staged_df, RUN_TIME)
    star = warehouse.star()
    result, shuffle_bytes = shuffled(
        lambda: facts.merge_orders(warehouse, staged_df, star, RUN_TIME)
    )
    assert result.inserted == 200 and shuffle_bytes < 300_000


def test_initial_fact_load_does_not_shuffle_names(
    spark, long_names, root, large, shuffled
):
    warehouse = Warehouse(spark, root)
    staged_df = load.stage_extracts(spark, long_names)
    warehouse.create()
    load.load_dimensions(warehouse, staged_df, RUN_TIME)
    star = warehouse.star()
    result, shuffle_bytes = shuffled(
        lambda: facts.merge_orders(warehouse, staged_df, star, RUN_TIME)
    )
    assert result.inserted == 200 and shuffle_bytes < 300_000


def test_deferring_unresolved_orders_shuffles_only_keys(
    spark, tmp_path, large, shuffled
):
    customers = [customer(n) for n in range(200)]
    orders = [wide_order(n) | customers[n % 200] for n in range(20_000)]
    tables = default_dimensions() | {
        "d_customer": customers[1:],
        "src1_orders_wide": orders,
    }
    data_dir = write_tables(tmp_path, **tables)
    warehouse = Warehouse.trial(spark, data_dir)
    staged_df = load.stage_extracts(spark, data_dir)
    star = warehouse.star()
    _, shuffle_bytes = shuffled(
        lambda: facts.hold_back_unresolved(warehouse, staged_df, star, RUN_TIME)
    )
    pending = values(
        warehouse.table(facts.PENDING_ORDERS).read(), "order_id", "reasons"
    )
    assert (
        pending == [(n, "unknown_customer") for n in range(0, 20_000, 200)]
        and shuffle_bytes < 100_000
    )


@pytest.mark.parametrize("most_words", [1, bitmaps.MOST_WORDS])
def test_large_dimensions_produce_same_pending_orders(
    spark, awkward_dir, request, monkeypatch, most_words
):
    def compute_pending_orders():
        warehouse = Warehouse.trial(spark, awkward_dir)
        facts.hold_back_unresolved(warehouse, staged_df, warehouse.star(), RUN_TIME)
        return Counter(warehouse.table(facts.PENDING_ORDERS).read().collect())

    staged_df = load.stage_extracts(spark, awkward_dir)
    expected = compute_pending_orders()
    request.getfixturevalue("large")
    monkeypatch.setattr(bitmaps, "MOST_WORDS", most_words)
    assert expected and compute_pending_orders() == expected


@pytest.mark.parametrize("how", ["inner", "left"])
def test_packed_join_matches_regular_join(spark, many_tasks, how):
    known_ids = [-(2**63), -65, -1, *range(64), 66, 127, 2**40, 2**63 - 1, None]
    texts = [None, "", "a", "A", "a ", "🧶", "a"]
    lookup_rows = [
        (key, texts[n % 7], n if n % 5 else None) for n, key in enumerate(known_ids)
    ]
    lookup_df = spark.createDataFrame(
        lookup_rows[::-1], "id long, text string, number int"
    )
    df = spark.createDataFrame(
        list(enumerate([*known_ids, 0, -2, 64, 67, 999])), "n int, id long"
    )
    joined_df = bitmaps.join_packed(df, bitmaps.pack(lookup_df, "id"), "id", how)
    assert Counter(joined_df.collect()) == Counter(
        df.join(lookup_df, "id", how).collect()
    )


def test_pack_returns_none_for_oversized_table_or_duplicate_ids(spark, monkeypatch):
    monkeypatch.setattr(bitmaps, "MOST_PACKED_BYTES", 10_000)
    df = spark.createDataFrame(
        [(n, filler(n), "x") for n in range(3)], ["id", "long", "short"]
    )
    assert bitmaps.pack(df.drop("long"), "id") is not None
    assert bitmaps.pack(df, "id") is None
    assert bitmaps.pack(df.union(df).drop("long"), "id") is None


def random_orders(count):
    """Generate one month of orders, distributed randomly across 50 IDs per dimension."""
    randrange = Random(0).randrange
    id_columns = "customer_id", "craftsman_id", "product_id"
    return [
        order(n, **{column: randrange(50) for column in id_columns})
        for n in range(count)
    ]


def test_order_details_shuffle_excludes_names(
    spark, tmp_path, large, shuffled, monkeypatch
):
    data_dir = write_tables(
        tmp_path,
        d_customer=[customer(n, customer_name=filler(n)) for n in range(50)],
        d_craftsman=[craftsman(n) for n in range(50)],
        d_product=[product(n) for n in range(50)],
        f_order=random_orders(2000),
    )
    rows, shuffle_bytes = shuffled(lambda: values(order_details(spark, data_dir)))
    assert [row[:3] for row in rows] == [
        (
            order_row["order_id"],
            order_row["customer_id"],
            filler(order_row["customer_id"]),
        )
        for order_row in random_orders(2000)
    ]
    monkeypatch.setattr(bitmaps, "MOST_PACKED_BYTES", 10_000, raising=False)
    unpacked_rows, unpacked_shuffle_bytes = shuffled(
        lambda: values(order_details(spark, data_dir))
    )
    assert (
        unpacked_rows == rows and max(shuffle_bytes, unpacked_shuffle_bytes) < 1_000_000
    )


def test_micro_batch_shuffles_only_referenced_dimension_rows(
    spark, tmp_path, large, shuffled
):
    customers = [*map(customer, range(10_000)), customer(7, customer_id=-7)]
    orders = [wide_order(n) | customer(n) for n in (7, 8, 10_000)]
    tables = default_dimensions() | {
        "d_customer": customers,
        "src1_orders_wide": orders,
    }
    data_dir = write_tables(tmp_path, **tables)
    states_df = facts.get_latest_states_by_fingerprint(
        read_table(spark, data_dir, SRC1_ORDERS)
    )
    star = StarSchema.read(spark, data_dir)
    ids, shuffle_bytes = shuffled(
        lambda: values(facts.resolve_fingerprints(states_df, star), "customer_id")
    )
    assert ids == [(-7,), (7,), (8,)] and shuffle_bytes < 20_000


def test_report_price_lookup_does_not_shuffle_orders(
    spark, tmp_path, request, shuffled
):
    products = [
        product(n, f"{n}.50" if n % 7 else None, f"kind {n % 3}") for n in range(48)
    ]
    tables = {"d_product": products, "d_craftsman": list(map(craftsman, range(2, 50)))}
    star = StarSchema.read(
        spark, write_tables(tmp_path, **tables, f_order=random_orders(10_000))
    )
    expected = Counter(measures.prepare_priced_orders(star, CRAFTSMAN).collect())
    request.getfixturevalue("large")
    rows, shuffle_bytes = shuffled(
        lambda: Counter(measures.prepare_priced_orders(star, CRAFTSMAN).collect())
    )
    assert 0 < rows.total() < 10_000 and rows == expected and shuffle_bytes < 20_000


def test_materialize_writes_fewer_rows_per_file_for_wide_tables(spark):
    narrow_df = spark.range(100_000, numPartitions=1)
    wide_df = materialize(
        narrow_df.withColumns({f"copy_{n}": col("id") for n in range(23)})
    )
    assert (len(materialize(narrow_df).inputFiles()), len(wide_df.inputFiles())) == (
        1,
        3,
    )
    assert wide_df.count() == 100_000


def test_stale_row_check_does_not_reshuffle_recomputed_rows(
    spark, tmp_path, root, large, shuffled
):
    customers = [customer(n, customer_name=filler(n)) for n in range(200)]
    tables = default_dimensions() | {"d_customer": customers}
    old_orders = [order(n, f"2024-0{n}-10", customer_id=0) for n in (2, 3)]
    refresh_report(
        spark,
        write_tables(tmp_path / "old", **tables, f_order=old_orders),
        root,
        RUN_TIME,
    )
    orders = [order(n, customer_id=n if n < 200 else 0) for n in range(1000)]
    star = StarSchema.read(
        spark, write_tables(tmp_path / "new", **tables, f_order=orders)
    )
    stale_df = checks.find_stale_rows(ReportStore(spark, root).report.read(), star)
    rows, shuffle_bytes = shuffled(
        lambda: values(stale_df, "customer_id", "report_period", "finding")
    )
    assert rows == [
        (0, date(2024, 2, 1), "surplus"),
        (0, date(2024, 3, 1), "different"),
        *((n, date(2024, 3, 1), "missing") for n in range(1, 200)),
    ]
    assert shuffle_bytes < 1_200_000


def test_reading_initial_load_does_not_shuffle_names(
    spark, long_names, large, shuffled
):
    loaded_df = trials.warehouse_first_load(spark, long_names)
    names, shuffle_bytes = shuffled(lambda: values(loaded_df, "customer_name"))
    assert names == sorted((filler(n),) for n in range(200)) and shuffle_bytes < 100_000


def test_missing_dimension_rows_are_counted_without_shuffling_ids(
    spark, tmp_path, large, shuffled
):
    orders = [order(n, customer_id=n or None) for n in range(10_002)]
    tables = default_dimensions() | {
        "d_customer": list(map(customer, range(10_000))),
        "f_order": orders,
    }
    star = StarSchema.read(spark, write_tables(tmp_path, **tables))
    exc_info, shuffle_bytes = shuffled(
        lambda: pytest.raises(ConstraintError, require_dimension_rows, star)
    )
    assert (
        str(exc_info.value).endswith("(missing_customer: 3)") and shuffle_bytes < 20_000
    )
