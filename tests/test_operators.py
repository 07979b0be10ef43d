"""Test the generic operators against brute-force results, using multi-partition input."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement, permutations
from random import Random

import pytest
from pyspark.sql.functions import col, count, desc
from pyspark.sql.types import StructType

from guildhall.operators import ordering, overlap
from guildhall.operators.components import connected_components
from guildhall.operators.favourites import get_most_frequent
from guildhall.operators.joins import find_existing_keys
from guildhall.operators.near_texts import find_similar_texts
from guildhall.operators.overlap import nearest_by_overlap
from guildhall.storage.literals import create_dataframe
from tests.brute_force import edit_distance
from tests.comparison import values

pytestmark = pytest.mark.usefixtures("many_tasks")


def make_df(spark, rows, ddl):
    schema = StructType.fromDDL(ddl)
    return create_dataframe(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    )


def test_row_numbers_are_consecutive_in_sort_order(spark):
    words = Random(1).sample(
        [f"{letter}{n}" for letter in "aZя￮🧶" for n in range(60)], 300
    )
    df = make_df(spark, zip(words), "word string")
    numbered_df = ordering.with_row_numbers(df, ["word"], "n", after=2**40)
    assert values(numbered_df, "n", "word") == list(enumerate(sorted(words), 2**40 + 1))


def test_row_ids_are_positive_unique_and_stable(spark):
    df, metrics = ordering.materialize_with_row_ids(
        spark.range(500).repartition(7, "id"), rows=count("*")
    )
    row_ids = dict(values(df))
    assert len(set(row_ids.values())) == metrics["rows"] == 500
    assert 1 <= min(row_ids.values()) and max(row_ids.values()) < 1000
    assert dict(values(df.repartition(3))) == row_ids


def test_running_totals_accumulate_across_partitions(spark):
    df = ordering.with_running_totals(
        spark.range(-20, 200), [desc("id")], total=col("id")
    )
    descending = range(199, -21, -1)
    assert values(df) == sorted(zip(descending, accumulate(descending)))


def test_lag_handles_groups_spanning_partitions(spark):
    sizes = {"a": 2, "hot": 150, "x": 1, "z": 30}
    rows = [(group, n, 10 * n) for group, size in sizes.items() for n in range(size)]
    input_df = make_df(spark, rows, "g string, n int, v int")
    result_df = ordering.with_lag(
        input_df, group=["g"], order=["n"], value="v", name="previous"
    )
    assert values(result_df) == [(g, n, v, v - 10 if n else None) for g, n, v in rows]


def test_most_frequent_counts_ties_and_returns_smallest_value(spark):
    random = Random(2)
    rows = [(random.randrange(30), random.randrange(4)) for _ in range(200)]
    expected = []
    for group in sorted({group for group, _ in rows}):
        counts = Counter(value for g, value in rows if g == group)
        tied = [value for value in counts if counts[value] == max(counts.values())]
        expected.append((group, counts[tied[0]], len(tied), min(tied), counts.total()))
    assert (
        values(get_most_frequent(make_df(spark, rows, "g int, v int"), ["g"], "v"))
        == expected
    )


def test_find_existing_keys_deduplicates_matches(spark):
    stored_df = make_df(spark, zip([1, 1, 1, 2, 9, None]), "id long")
    assert values(find_existing_keys(stored_df, spark.range(4), ["id"])) == [(1,), (2,)]


def test_connected_components_handles_long_chains_stars_and_rings(spark):
    nodes = Random(3).sample(range(-500, 500), 400)
    chain = nodes[:300]
    star = nodes[300:390]
    ring = nodes[390:398]
    pair = nodes[398:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star[1:]),
        *zip(ring, ring[1:] + ring[:1]),
        *permutations(pair),
    ]
    components = defaultdict(list)
    for node, component_id in values(
        connected_components(make_df(spark, edges, "left long, right long"))
    ):
        components[component_id].append(node)
    assert sorted(components.values()) == sorted(map(sorted, [chain, star, ring, pair]))


@pytest.mark.parametrize("crowd", [0, 6, 1000])
def test_find_similar_texts_returns_all_pairs_for_any_block_size_threshold(
    spark, crowd
):
    random = Random(4)
    words = {
        "".join(random.choices("abя🧶", k=random.randint(1, 8))) for _ in range(220)
    }
    words |= {"x" * length + suffix for length in range(62, 67) for suffix in ("", "y")}
    texts = sorted(
        ((random.randrange(2), word) for word in sorted(words)), key=lambda t: len(t[1])
    )
    expected = [
        (block, left, right, distance)
        for (block, left), (other_block, right) in combinations_with_replacement(
            texts, 2
        )
        if block == other_block and (distance := edit_distance(left, right)) <= 2
    ]
    result_df = find_similar_texts(
        make_df(spark, texts + texts[:9], "block int, text string"), crowd
    )
    assert values(result_df) == sorted(expected)


@pytest.mark.parametrize("hub_sets", [0, 12, 1000])
def test_nearest_by_overlap_is_exact_for_any_hub_threshold(spark, hub_sets):
    random = Random(5)
    sets = {
        n: {m for m in range(90) if random.random() < (0.8 if m < 5 else 0.07)}
        for n in range(45)
    }
    expected = []
    for n, members in sets.items():
        shared = {
            o: len(members & sets[o])
            for o in sets
            if o != n and len(members & sets[o]) >= 3
        }
        similarity = {o: shared[o] / len(members | sets[o]) for o in shared}
        nearest = sorted(shared, key=lambda o: (-similarity[o], o))[:4]
        expected += [
            (n, rank, o, shared[o], similarity[o]) for rank, o in enumerate(nearest, 1)
        ]
    rows = [(n, member) for n, members in sets.items() for member in members]
    memberships_df = make_df(spark, rows + rows[:50], "set long, member long")
    result_df = nearest_by_overlap(
        memberships_df, neighbours=4, min_shared=3, hub_sets=hub_sets
    )
    assert values(result_df) == expected


def test_all_hubs_are_excluded_from_pair_generation(spark, monkeypatch):
    captured_dfs = []
    generate_pairs = overlap._meetings
    monkeypatch.setattr(
        overlap, "_meetings", lambda df: captured_dfs.append(df) or generate_pairs(df)
    )
    rows = [(n, hub) for n in range(12) for hub in range(100) if hub != n] + [
        (0, -1),
        (1, -1),
    ]
    result_df = nearest_by_overlap(
        make_df(spark, rows, "set long, member long"), 1, 3, hub_sets=10
    )
    assert values(result_df, "set", "other", "shared")[:3] == [
        (0, 1, 99),
        (1, 0, 99),
        (2, 3, 98),
    ]
    assert values(*captured_dfs) == [(0, -1), (1, -1)]
