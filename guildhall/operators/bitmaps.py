"""Bitmap filters and joins that match a large table against many keys without shuffling it.

The keys are broadcast as a bitmap, with one row of ``bits`` per 64-bit ``word``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    array_repeat,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    get,
    isnotnull,
    lit,
    octet_length,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from guildhall.operators.hot_keys import SkewJoiner
from guildhall.storage.scratch import materialize_with_metrics

# Maximum size of a broadcast bitmap: 67 million bits, which take tens of megabytes.
MOST_WORDS = 1 << 20
# Maximum size of a broadcast packed table, in bytes and as a fraction of the heap.
MOST_PACKED_BYTES = 256 << 20
MAX_HEAP_FRACTION = 1 / 16


def prefilter_by_key(rows: DataFrame, lookup: DataFrame, key: list[str]) -> DataFrame:
    """Return all rows whose ``key`` is in ``lookup``, plus possible false positives.

    Hash collisions only add false positives, which a subsequent join must remove.
    """
    position = _hash_to_bit_position(
        *(col(name).try_cast(rows.schema[name].dataType) for name in key)
    )
    is_match = (_word(position) == col("_word")) & _is_set("_bits", position)
    return rows.join(broadcast(_build_bitmap(lookup, position)), is_match, "semi")


def prefilter_by_any(
    rows: DataFrame, lookup: DataFrame, *values: Column, or_else: Column | bool = False
) -> DataFrame:
    """Like ``prefilter_by_key``, but match any of ``values`` against the single-column ``lookup``.

    The values must have that column's type. Rows that satisfy ``or_else`` are always kept.
    """
    bitmap = broadcast(_build_bitmap(lookup, _hash_to_bit_position(*lookup.columns)))
    rows = rows.withColumn("_passed", lit(or_else))
    for position in map(_hash_to_bit_position, values):
        rows = rows.withColumn("_word", _word(position)).join(bitmap, "_word", "left")
        is_match = col("_passed") | _is_set("_bits", position)
        rows = rows.withColumn("_passed", is_match).drop("_word", "_bits")
    return rows.filter("_passed").drop("_passed")


def with_flags(
    rows: DataFrame, table: DataFrame, id_column: str, **predicates: Column
) -> DataFrame:
    """Add a flag per predicate: whether any ``table`` row with the same integer id satisfies it.

    The result is exact because each id has its own bit. If the ids are too sparse to fit in
    ``MOST_WORDS`` words, this falls back to a shuffle join with hot keys salted.
    """
    row_id = col(id_column).cast("long")
    flag_bits = (
        bit_or(when(pred, _bit_mask(row_id))).alias(name)
        for name, pred in predicates.items()
    )
    bitmap, metrics = materialize_with_metrics(
        table.groupBy(_word(row_id).alias("_word")).agg(*flag_bits), words=count("*")
    )
    rows = rows.withColumn("_word", _word(row_id))
    if metrics["words"] <= MOST_WORDS:
        joined = rows.join(broadcast(bitmap), "_word", "left")
    else:
        joined = SkewJoiner(rows, ["_word"]).join(rows, bitmap, ["_word"], "left")
    return joined.withColumns(
        {name: _is_set(name, row_id) for name in predicates}
    ).drop("_word")


def bitmap_semi_join(rows: DataFrame, table: DataFrame, id_column: str) -> DataFrame:
    """Return exactly the rows whose integer id occurs in ``table``."""
    return (
        with_flags(rows, table, id_column, _found=lit(True))
        .filter("_found")
        .drop("_found")
    )


def bitmap_anti_join(rows: DataFrame, table: DataFrame, id_column: str) -> DataFrame:
    """Return exactly the rows that ``bitmap_semi_join`` excludes."""
    return (
        with_flags(rows, table, id_column, _found=lit(True))
        .filter("NOT _found")
        .drop("_found")
    )


def pack(table: DataFrame, id_column: str) -> DataFrame | None:
    """Pack a table into a bitmap of its integer ids, with the other columns as per-word arrays.

    This uses a fraction of the memory of a hash table of the rows. Returns None if the result is
    still too large to broadcast or if there are duplicate ids.
    """
    value_columns = [name for name in table.columns if name != id_column]
    sorted_rows = sort_array(collect_list(struct(id_column, *value_columns))).alias(
        "_rows"
    )
    bitmap = _build_bitmap(
        table.filter(isnotnull(id_column)), col(id_column).cast("long"), sorted_rows
    )
    row_count = F.size("_rows").cast("long")
    columns, size = [], lit(48)
    for name, dtype in table.select(value_columns).dtypes:
        column, column_size = _pack_column(
            col("_rows")[name], is_text=dtype == "string"
        )
        columns.append(column.alias(name))
        size += column_size
    duplicates = row_count - bit_count("_bits")
    packed, metrics = materialize_with_metrics(
        bitmap.select(
            "_word",
            "_bits",
            *columns,
            size.alias("_size"),
            duplicates.alias("_repeats")
        ),
        size=F.sum("_size"),
        repeats=F.sum("_repeats"),
    )
    fits_in_memory = (metrics["size"] or 0) <= _get_memory_budget(table.sparkSession)
    return (
        packed.drop("_size", "_repeats")
        if fits_in_memory and not metrics["repeats"]
        else None
    )


def join_packed(
    rows: DataFrame, packed: DataFrame, id_column: str, how: str = "inner"
) -> DataFrame:
    """Broadcast join (inner or left) to a table returned by ``pack``, avoiding a shuffle."""
    row_id = col(id_column).cast("long")
    is_match = _is_set("_bits", row_id)
    upper_mask = call_function("shiftleft", lit(-1).cast("long"), row_id.bitwiseAND(63))
    bit_rank = bit_count(col("_bits").bitwiseAND(bitwise_not(upper_mask)))

    def unpack_column(name: str) -> Column:
        column, index = col(name), bit_rank
        if "codes" in packed.schema[name].dataType.names:
            index = get(column["codes"], bit_rank).cast("int")
        return when(is_match, get(column["values"], index)).alias(name)

    joined = rows.withColumn("_word", _word(row_id)).join(
        broadcast(packed), "_word", how
    )
    joined = joined if how == "left" else joined.filter(is_match)
    unpacked_columns = map(unpack_column, packed.drop("_word", "_bits").columns)
    return joined.select(id_column, *rows.drop(id_column).columns, *unpacked_columns)


def _pack_column(values: Column, is_text: bool) -> tuple[Column, Column]:
    """Pack one word's column values, dictionary-encoding strings, and estimate their byte size."""
    if not is_text:
        return struct(values.alias("values")), 40 + 8 * F.size(values)
    distinct = array_distinct(values)
    # Referencing the distinct array inside the lambda would recompute it for every value.
    codes = zip_with(
        array_repeat(distinct, F.size(values)),
        values,
        lambda dictionary, value: (array_position(dictionary, value) - 1).cast("byte"),
    )
    size = (
        64
        + F.size(values)
        + 12 * F.size(distinct)
        + octet_length(array_join(distinct, ""))
    )
    return struct(distinct.alias("values"), codes.alias("codes")), size


def _get_memory_budget(spark: SparkSession) -> float:
    """Return the byte limit for a packed table, which must fit on the driver and every executor."""
    heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    context = spark.sparkContext._jsc.sc()
    if not context.isLocal():
        heap_bytes = min(heap_bytes, context.executorMemory() << 20)
    return min(MOST_PACKED_BYTES, heap_bytes * MAX_HEAP_FRACTION)


def _hash_to_bit_position(*key: Column | str) -> Column:
    return pmod(xxhash64(*key), lit(64 * MOST_WORDS))


def _build_bitmap(
    rows: DataFrame, place: Column, *extra_aggregates: Column
) -> DataFrame:
    bits = bit_or(_bit_mask(place)).alias("_bits")
    return rows.groupBy(_word(place).alias("_word")).agg(bits, *extra_aggregates)


def _word(place: Column) -> Column:
    return shiftright(place, 6)


def _bit_mask(place: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), place.bitwiseAND(63).cast("int")
    )


def _is_set(bits_column: str, place: Column) -> Column:
    return coalesce(col(bits_column).bitwiseAND(_bit_mask(place)) != 0, lit(False))
