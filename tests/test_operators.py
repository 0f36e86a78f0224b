import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from starloom.operators.components import connected_components, link_by_shared_value
from starloom.operators.dedup import first_per_key, last_per_key
from starloom.operators.frames import aggregate, literal_table, project
from starloom.operators.history import OPEN_END_DATE, Scd2Table, join_as_of
from starloom.operators.joins import (
    build_key_filter,
    build_bloom_filter,
    skew_aware_join,
)
from starloom.operators.numbering import add_sequential_id
from starloom.operators.places import standardize_locations
from starloom.operators.ranking import exact_percentiles, rank_descending, top_k
from starloom.sources.feed import texts
from starloom.sources.warehouse import Warehouse
from tests.support import (
    collect_multiset,
    execute_and_get_plan,
    collect_by_key,
    make_feed,
    count_shuffled_rows,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame of 300,000 rows, a third of which have key 0."""
    range_df = spark.range(300_000, numPartitions=8)
    return project(
        range_df,
        row_no="id",
        key="IF(id % 3 = 0, 0, id % 1000)",
        note="sha(string(id))",
    )


@pytest.fixture
def amounts(spark):
    """Return rows and a DataFrame of amounts in three groups, with ties, mixed signs and many magnitude buckets."""
    rng = random.Random(3)
    rows = [
        (
            rng.choice("aab"),
            Decimal(rng.randint(-30, 90) * rng.choice([1, 10**5, 10**9])) / 100,
        )
        for _ in range(600)
    ]
    rows.append(("alone", Decimal("7.00")))
    return rows, literal_table(
        spark, {"kind": "string", "amount": "decimal(18,2)"}, rows
    )


def test_first_and_last_per_key_sort_nulls_last_and_keep_null_keys(spark):
    rows = [("a", 5, 1), ("a", None, 2), ("a", 5, 3), (None, 1, 4), (None, 2, 5)]
    df = literal_table(spark, {"key": "string", "day": "int", "row_no": "int"}, rows)
    assert collect_by_key(
        first_per_key(df, ["key"], ["day", "row_no"]), "key", "row_no"
    ) == {"a": 1, None: 4}
    assert collect_by_key(
        last_per_key(df, ["key"], ["day", "row_no"]), "key", "row_no"
    ) == {"a": 2, None: 5}


@pytest.mark.parametrize(
    "reduce",
    [
        lambda df: last_per_key(df, ["key"]),
        lambda df: top_k(df, ["key"], "row_no", 3, "place"),
    ],
)
def test_hot_key_is_reduced_before_shuffle(skewed, reduce):
    pre_shuffle_plan = execute_and_get_plan(reduce(skewed)).partition(
        "Exchange hashpartitioning"
    )[2]
    assert "WindowGroupLimit" in pre_shuffle_plan and "Partial" in pre_shuffle_plan


def test_skew_aware_join_splits_hot_key_when_joining_an_aggregate(
    skewed, like_a_cluster, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    joined_df = skew_aware_join(
        skewed, aggregate(skewed, ["key"], size="count(*)"), "key"
    )
    count_check_df = aggregate(
        joined_df, ["key"], is_whole="count(*) = max(size)", note="max(note)"
    )
    assert "skew=true" in execute_and_get_plan(count_check_df)
    assert collect_multiset(count_check_df, "is_whole") == {(True,): 1000}


def test_sequential_ids_are_gapless_across_partitions_and_in_code_point_order(
    spark, like_a_cluster
):
    rng = random.Random(4)
    names = {"".join(rng.choices("aZé ～😀", k=4)) for _ in range(900)}
    numbered_df = add_sequential_id(
        literal_table(spark, texts("name"), [[name] for name in names]),
        ["name"],
        "number",
    )
    assert len(numbered_df.inputFiles()) > 1
    assert collect_by_key(numbered_df, "number", "name") == dict(
        enumerate(sorted(names), 1)
    )
    assert (
        add_sequential_id(numbered_df.filter("false"), ["name"], "again").count() == 0
    )


def test_exact_percentiles_match_sort_based_reference(amounts, like_a_cluster):
    rows, df = amounts
    fractions = {
        "least": Decimal(0),
        "low": Decimal("0.3"),
        "median": Decimal("0.5"),
        "most": Decimal(1),
    }

    def compute_percentile(group, fraction):
        values = sorted(amount for row_group, amount in rows if row_group == group)
        index, weight = divmod(fraction * (len(values) - 1), 1)
        return values[int(index)] + (
            weight * (values[int(index) + 1] - values[int(index)]) if weight else 0
        )

    expected = {
        group: tuple(compute_percentile(group, q) for q in fractions.values())
        for group in ("a", "b", "alone")
    }
    assert (
        collect_by_key(
            exact_percentiles(df, ["kind"], "amount", fractions), "kind", *fractions
        )
        == expected
    )


def test_ranks_match_brute_force_reference(amounts, like_a_cluster):
    rows, df = amounts
    expected = Counter(
        (group, amount, 1 + sum(g == group and a > amount for g, a in rows))
        for group, amount in rows
    )
    assert collect_multiset(rank_descending(df, ["kind"], "amount", "rank")) == expected


def test_locations_are_matched_by_name_or_alias(spark, tmp_path):
    reference_rows = [
        dict(row_no=9, nom_ville_standard="Aïn Vorzel", region_admin="Ouest"),
        dict(
            row_no=2,
            nom_ville_standard="Aïn Vorzel",
            alias_ville=["AVZ", " ", None],
            alias_region=["NE"],
        ),
    ]
    cases = {
        (" ain_VORZEL\t", None): ("Aïn Vorzel", "Nord-Est"),
        ("avz", "UNKNOWN"): ("Aïn Vorzel", "Nord-Est"),
        ("avz", "ouest"): ("Aïn Vorzel", "Ouest"),
        ("Ain  Vorzel ", " "): ("Ain  Vorzel", "Unknown"),
        ("", "ne"): ("Unknown", "Nord-Est"),
        (None, " Elsewhere "): ("Unknown", "Elsewhere"),
    }
    rows = [(i, *case) for i, case in enumerate(cases)]
    raw_df = literal_table(spark, {"no": "int", **texts("city", "region")}, rows)
    result_df = standardize_locations(
        raw_df, make_feed(spark, tmp_path, ref_regions=reference_rows)["ref_regions"]
    )
    assert collect_by_key(result_df, "no", "city", "region") == dict(
        enumerate(cases.values())
    )


def test_connected_components_match_breadth_first_search(spark, like_a_cluster):
    rng = random.Random(5)
    chain = rng.sample(range(100), 100)
    edges = [
        (node, f"link {i + offset}")
        for i, node in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(node, "counter") for node in range(100, 200)]
    edges += [
        (rng.randrange(190, 400), f"phone {rng.randrange(150)}") for _ in range(250)
    ]
    neighbours = defaultdict(set)
    for node, value in edges:
        neighbours[node].add(value)
        neighbours[value].add(node)
    component_ids = {}
    for start in sorted({node for node, _ in edges}):
        frontier = {start} - component_ids.keys()
        while frontier:
            component_ids |= dict.fromkeys(frontier, start)
            frontier = (
                set().union(*(neighbours[vertex] for vertex in frontier))
                - component_ids.keys()
            )

    null_edges = [(0, None), (399, None), (None, "counter")]
    df = literal_table(spark, {"node": "int", "value": "string"}, edges + null_edges)
    expected = {
        node: component_ids[node] for node, _ in edges if component_ids[node] != node
    }
    assert (
        collect_by_key(
            connected_components(link_by_shared_value(df, "node", "value")),
            "child",
            "parent",
        )
        == expected
    )


HOMES_TABLE = Scd2Table("homes", "person", ("city",), ("name",))
UPDATES_SCHEMA = {
    "person": "int",
    "city": "string",
    "name": "string",
    "landed_on": "date",
    "sequence": "int",
}


def make_date(day):
    return date(2025, 1, 1) + timedelta(day - 1)


def test_scd2_creates_versions_only_when_tracked_columns_change(spark):
    updates = [
        (1, "A", "old", 1),
        (1, "A", "old", 2),
        (1, "X", "old", 3),
        (1, None, "old", 3),
        (1, "A", None, 5),
    ]
    rows = [
        (person, city, name, make_date(day), i)
        for i, (person, city, name, day) in enumerate(updates)
    ]
    history = HOMES_TABLE.build(literal_table(spark, UPDATES_SCHEMA, rows))
    assert collect_by_key(
        history, "version_no", "city", "name", "date_debut", "date_fin", "is_current"
    ) == {
        1: ("A", None, make_date(1), make_date(3), False),
        2: (None, None, make_date(3), make_date(5), False),
        3: ("A", None, make_date(5), OPEN_END_DATE, True),
    }
    expected = {
        make_date(0): 1,
        make_date(2): 1,
        make_date(3): 2,
        make_date(5): 3,
        OPEN_END_DATE: 3,
    }
    facts = literal_table(
        spark, {"person": "int", "day": "date"}, [(1, day) for day in expected]
    )
    assert (
        collect_by_key(join_as_of(facts, history, "person", "day"), "day", "version_no")
        == expected
    )


def test_scd2_merge_matches_full_build_with_replayed_and_intraday_batches(
    spark, tmp_path
):
    rng = random.Random(6)
    rows = [
        (
            rng.choice([None, *range(12)]),
            rng.choice(["A", "B", None]),
            f"name {i}",
            make_date(i // 25),
            i,
        )
        for i in range(150)
    ]
    warehouse = Warehouse(spark, tmp_path)
    for batch in (rows[:40], rows[40:140], rows[40:140], rows[140:], rows[:40]):
        HOMES_TABLE.merge(warehouse, literal_table(spark, UPDATES_SCHEMA, batch))
    assert collect_multiset(HOMES_TABLE.read(warehouse)) == collect_multiset(
        HOMES_TABLE.build(literal_table(spark, UPDATES_SCHEMA, rows))
    )


@pytest.mark.parametrize("words, most_passing", [(1, 50_001), (256, 2_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, words, most_passing
):
    df = spark.range(50_000).union(literal_table(spark, {"id": "bigint"}, [(None,)]))
    keys_df = df.filter("id % 50 = 0 OR id IS NULL")
    matches = collect_multiset(build_bloom_filter(keys_df, "id", words)(df))
    assert collect_multiset(keys_df) <= matches
    assert matches.total() <= most_passing


def test_key_filter_matches_sparse_keys_without_full_shuffle(spark, like_a_cluster):
    df = project(spark.range(240_000), "id", amount="rand()")
    filtered_df = build_key_filter(spark.range(0, 240_000, 20), "id", sieve_words=4096)(
        df
    )
    assert collect_multiset(filtered_df, "id") == Counter(
        (key,) for key in range(0, 240_000, 20)
    )
    assert count_shuffled_rows(filtered_df, "amount") < 20_000
