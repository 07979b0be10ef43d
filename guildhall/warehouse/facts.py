"""Load staged orders into the order fact table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnull,
    lit,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StructType

from guildhall import defaults
from guildhall.functions.dates import timestamp_ntz_literal
from guildhall.functions.nulls import any_null, all_not_null, concat_matching_names
from guildhall.functions.orders import has_created_date, status_rank
from guildhall.functions.text import fingerprint, key_digest, row_digest
from guildhall.operators import merge
from guildhall.operators.bitmaps import prefilter_by_key, prefilter_by_any
from guildhall.operators.hot_keys import SkewJoiner, is_broadcastable
from guildhall.operators.joins import union_all
from guildhall.operators.merge import INSERTED, MergeResult
from guildhall.operators.ordering import ROW_ID, materialize_with_row_ids
from guildhall.schemas import (
    CRAFTSMAN,
    CUSTOMER,
    DIMENSIONS,
    FACT,
    FACT_KEY,
    ORDER_NATURAL_KEY,
    PRODUCT,
    STAGING,
    TEXT,
    TIMESTAMP,
    Dimension,
    TableSpec,
    required,
)
from guildhall.session import run_in_parallel
from guildhall.sources.staging import union_source_orders, read_extracts
from guildhall.storage.scratch import materialize
from guildhall.warehouse.star import StarSchema
from guildhall.warehouse.store import Warehouse

ORDER_STATE = ["order_completion_date", "order_status"]
PENDING_ORDERS = TableSpec(
    "held_back_orders",
    StructType(STAGING.schema.fields + required(reasons=TEXT, held_at=TIMESTAMP)),
)
_JOIN_ORDER = (PRODUCT, CRAFTSMAN, CUSTOMER)


def resolve_keys(staged: DataFrame, star: StarSchema, *also: str) -> DataFrame:
    """Replace natural keys with warehouse ids, returning one row per matching dimension row.

    Staged columns that are not in the fact table are dropped unless listed in ``also``.
    """
    return _with_warehouse_ids(staged, star, "inner").select(
        PRODUCT.id, CRAFTSMAN.id, CUSTOMER.id, "order_created_date", *ORDER_STATE, *also
    )


def _with_warehouse_ids(staged: DataFrame, star: StarSchema, how: str) -> DataFrame:
    """Look up warehouse ids by key digest to avoid shuffling names, e-mails and descriptions."""
    digests = {dimension.name: key_digest(dimension.key) for dimension in DIMENSIONS}
    staged = staged.withColumns(digests)
    skew_joiner = SkewJoiner(staged, *([name] for name in digests))
    for dimension in _JOIN_ORDER:
        name = dimension.name
        id_lookup = star.members(dimension).select(
            digests[name].alias(name), dimension.id
        )
        staged = skew_joiner.join(
            staged.drop(dimension.id), id_lookup, [name], how
        ).drop(name)
    return staged


def get_latest_states(orders: DataFrame, key: list[str], **also: Column) -> DataFrame:
    """Return the latest state of each order, ranked by completion date and then by status rank.

    Orders without a created date are dropped. ``also`` adds extra named aggregates to the result.
    """
    state = struct(
        "order_completion_date", status_rank().alias("progress"), "order_status"
    )
    return (
        orders.filter(has_created_date())
        .groupBy(key)
        .agg(
            F.max(state).alias("state"),
            *(agg_expr.alias(name) for name, agg_expr in also.items()),
        )
        .select(*key, *(f"state.{column}" for column in ORDER_STATE), *also)
    )


def get_latest_states_by_fingerprint(staged: DataFrame) -> DataFrame:
    """Apply ``get_latest_states`` to rows with complete natural keys, grouping by key fingerprints.

    Fingerprints are used because the natural keys can be very long.
    """
    fingerprints = map(_fingerprint, DIMENSIONS)
    valid_rows = staged.filter(all_not_null(ORDER_NATURAL_KEY))
    orders = valid_rows.select("order_created_date", *fingerprints, *ORDER_STATE)
    return get_latest_states(orders, orders.drop(*ORDER_STATE).columns)


def resolve_fingerprints(states: DataFrame, star: StarSchema) -> DataFrame:
    """Resolve warehouse ids for a batch from ``get_latest_states_by_fingerprint``.

    The batch is computed once. As in ``resolve_keys``, the join keys are 128 bits. A batch
    references few members of a large dimension, so the rest are filtered out before the shuffle.
    """
    join_keys = {
        dimension.name: substring(dimension.name, 1, 16) for dimension in DIMENSIONS
    }
    # Switch sessions: a stateful query's session disables AQE, and with it skew join handling.
    orders = batch_df = materialize(
        states.withColumns(join_keys), star.products.sparkSession
    )
    for dimension in _JOIN_ORDER:
        name = dimension.name
        id_lookup = star.members(dimension).select(
            _fingerprint(dimension), dimension.id
        )
        id_lookup = id_lookup.withColumn(name, join_keys[name])
        if not is_broadcastable(id_lookup):
            id_lookup = materialize(
                prefilter_by_any(id_lookup, batch_df.select(name), col(name))
            )
        orders = orders.join(id_lookup, name).drop(name)
    return orders


def _fingerprint(dimension: Dimension) -> Column:
    return fingerprint(dimension.key).alias(dimension.name)


def merge_orders(
    warehouse: Warehouse, staged: DataFrame, star: StarSchema, run_time: datetime
) -> MergeResult:
    """Resolve staged orders against the dimensions of ``star`` and upsert into the fact table."""
    return merge_resolved(warehouse, resolve_keys(staged, star), run_time)


def merge_resolved(
    warehouse: Warehouse, orders: DataFrame, run_time: datetime
) -> MergeResult:
    """Upsert orders that already have warehouse ids into the fact table."""
    states = get_latest_states(orders, FACT_KEY)
    return merge.upsert(warehouse.table(FACT), states, FACT_KEY, run_time)


def _split_resolved_orders(
    spark: SparkSession, staged: DataFrame, star: StarSchema, *also: str
) -> tuple[DataFrame, DataFrame]:
    """Split staged rows into resolved and unresolved orders.

    Resolved orders are the output of ``resolve_keys`` for rows with a created date. All other rows
    keep their staged columns and gain ``reasons``. The joins carry a row id instead of the full
    row, and the few unresolved rows are then looked up by that id.
    """
    staged, _ = materialize_with_row_ids(staged.select(*STAGING.columns, *also), spark)
    missing_id_checks = {
        f"unknown_{dimension.name}": isnull(dimension.id) for dimension in DIMENSIONS
    }
    reasons = concat_matching_names(
        {"undated": ~has_created_date()} | missing_id_checks
    ).alias("reasons")
    joined = _with_warehouse_ids(staged, _prefilter_dimensions(staged, star), "left")
    joined = materialize(joined.select(*FACT_KEY, *ORDER_STATE, *also, ROW_ID, reasons))
    failed = joined.filter(col("reasons") != "").select(ROW_ID, "reasons")
    unresolved = (
        prefilter_by_key(staged, failed, [ROW_ID]).join(failed, ROW_ID).drop(ROW_ID)
    )
    return joined.filter(col("reasons") == "").drop(ROW_ID, "reasons"), unresolved


def _prefilter_dimensions(staged: DataFrame, star: StarSchema) -> StarSchema:
    """Prefilter dimensions too large to broadcast by the keys of the materialized staged rows."""
    keys = {dimension.table.name: dimension.key for dimension in DIMENSIONS}

    def prefilter_table(spec: TableSpec) -> DataFrame:
        members = star.table(spec)
        return (
            members
            if is_broadcastable(members)
            else prefilter_by_key(members, staged, keys[spec.name])
        )

    return StarSchema(prefilter_table)


def _find_unresolved_candidates(staged: DataFrame, star: StarSchema) -> DataFrame:
    """Return all unresolved staged rows, possibly with a few false positives.

    Only the distinct keys are joined to the dimensions, in a single join. The orders are then
    filtered by a cheap hash of the unmatched keys, which avoids shuffling them.
    """

    def build_key_struct(dimension: Dimension) -> Column:
        return struct(
            lit(dimension.name).alias("dimension"),
            key_digest(dimension.key).alias("digest"),
            F.hash(*dimension.key).alias("hash"),
        )

    has_null_key = any_null(ORDER_NATURAL_KEY)
    staged_keys = (
        staged.filter(~has_null_key)
        .select(inline(array(*map(build_key_struct, DIMENSIONS))))
        .distinct()
    )
    stored_keys = union_all(
        star.members(d).select(build_key_struct(d).alias("key")) for d in DIMENSIONS
    )
    unmatched = materialize(
        staged_keys.join(
            stored_keys.select("key.*"), staged_keys.columns, "anti"
        ).select("hash")
    )
    return prefilter_by_any(
        staged, unmatched, *(F.hash(*d.key) for d in DIMENSIONS), or_else=has_null_key
    )


def _append_pending_orders(
    warehouse: Warehouse, unresolved: DataFrame, run_time: datetime
) -> None:
    merge.append_new_rows(
        warehouse.table(PENDING_ORDERS),
        unresolved,
        held_at=timestamp_ntz_literal(run_time),
    )


def hold_back_unresolved(
    warehouse: Warehouse, staged: DataFrame, star: StarSchema, run_time: datetime
) -> None:
    """Append staged rows that can't be resolved yet to ``PENDING_ORDERS``, skipping duplicates."""
    if not all(is_broadcastable(star.members(dimension)) for dimension in DIMENSIONS):
        staged = _find_unresolved_candidates(staged, star)
    _, unresolved = _split_resolved_orders(warehouse.spark, staged, star)
    _append_pending_orders(warehouse, unresolved, run_time)


def retry_pending_orders(warehouse: Warehouse, run_time: datetime) -> MergeResult:
    """Upsert pending orders that now resolve, and only then remove them from ``PENDING_ORDERS``.

    A fact row loaded since the pending order's ``held_at`` is newer and is not overwritten.
    """
    pending_table = warehouse.table(PENDING_ORDERS)
    star = warehouse.star()
    resolved, unresolved = _split_resolved_orders(
        warehouse.spark, pending_table.read(), star, "held_at"
    )
    states = get_latest_states(resolved, FACT_KEY, held_at=F.max("held_at"))
    merge_result = merge.upsert(
        warehouse.table(FACT), states, FACT_KEY, run_time, known_since="held_at"
    )
    pending_table.replace(unresolved.distinct())
    return merge_result


def resolve_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated staged orders with warehouse ids from the current dimensions."""
    # Deduplicate last, once three ids and a digest have replaced the wide columns.
    non_key_columns = [
        column for column in STAGING.columns if column not in ORDER_NATURAL_KEY
    ]
    source_orders = union_source_orders(read_extracts(spark, data_dir))
    non_key_digest = row_digest(non_key_columns).alias("rest")
    staged = materialize(
        source_orders.select(
            "order_id", *ORDER_NATURAL_KEY, *ORDER_STATE, non_key_digest
        )
    )
    return (
        resolve_keys(staged, StarSchema.read(spark, data_dir), "rest")
        .distinct()
        .drop("rest")
    )


def upsert_orders(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Dry-run the upsert of staged orders into the fact table only; return old and new values."""
    warehouse, staged = run_in_parallel(
        spark,
        lambda: Warehouse.trial(spark, data_dir, [FACT]),
        lambda: union_source_orders(read_extracts(spark, data_dir)),
    )
    resolved, unresolved = _split_resolved_orders(
        spark, staged, StarSchema.read(spark, data_dir)
    )
    merge_result, _ = run_in_parallel(
        spark,
        lambda: merge_resolved(warehouse, resolved, run_time),
        lambda: _append_pending_orders(warehouse, unresolved, run_time),
    )
    is_new = col("outcome") == INSERTED
    return merge_result.rows.select(
        "order_id",
        when(~is_new, col("order_id")).alias("old_order_id"),
        "product_id",
        "craftsman_id",
        "customer_id",
        "order_created_date",
        *ORDER_STATE,
        col("old_order_completion_date").alias("old_completion_date"),
        col("old_order_status").alias("old_status"),
        "load_dttm",
        when(is_new, "inserted").otherwise("updated").alias("action"),
    )
