"""Test generic operators against brute-force results, using both small- and large-input plans."""

import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from trackpulse.functions.times import DAY
from trackpulse.operators import cooccurrence, graphs, joins
from trackpulse.operators.slicing import SliceBoundaries
from trackpulse.operators.splitting import (
    assign_folds,
    allocate_test_sizes,
    stratified_split,
)
from trackpulse.operators.timelines import TimeRanges, as_of_join, collapse_value_runs
from trackpulse.sources.inputs import create_small_dataframe


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def generate_skewed_time_series(seed, n_rows):
    """Generate (id, key, epoch, value) rows with a hot key, a hot timestamp and many time ties."""
    rng = random.Random(seed)
    keys = ["hot"] * 8 + list("abcdef")
    epochs = [900.0 * step for step in range(100)] + [45_000.0] * 50
    return [
        (row_id, rng.choice(keys), rng.choice(epochs), rng.choice("xxxy"))
        for row_id in range(n_rows)
    ]


def make_distinct_lists_df(spark, lists):
    df = create_small_dataframe(
        spark, [(members,) for members in lists], "members array<string>"
    )
    return cooccurrence.deduplicate_lists(df, col("members"))


def generate_random_lists():
    rng = random.Random(5)
    names = [f"m{i:02d}" for i in range(40)]
    lists = [
        ["hot", *rng.sample(names, rng.choice([1, 2, 3, 9, 15]))] for _ in range(30)
    ]
    long_list = [f"crowd{i:02d}" for i in range(25)]
    return [
        *lists,
        *lists[:4],
        long_list + names[:3],
        long_list + names[:3],
        ["alone"],
        ["a", "a", None, "b"],
        [],
    ]


def count_cooccurrences(lists):
    member_sets = [set(members) - {None} for members in lists]
    return Counter(
        pair for members in member_sets for pair in itertools.product(members, repeat=2)
    )


def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, as_if_large):
    facts_df = create_small_dataframe(
        spark,
        [*generate_skewed_time_series(1, 400), (-1, None, 0.0, "x")],
        "id int, key string, epoch double, value string",
    )
    lookup_df = create_small_dataframe(
        spark, [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "key string, n int"
    )
    for how in ("inner", "left"):
        joined_df = joins.salted_join(facts_df, lookup_df, ["key"], how)
        assert Counter(joined_df.collect()) == Counter(
            facts_df.join(lookup_df, "key", how).collect()
        )

    salted_df = joins.assign_salt(
        joins.with_salt_counts(
            facts_df, joins.find_hot_keys(facts_df, ["key"]), ["key"]
        )
    )
    assert (
        salted_df.filter("key = 'hot'")
        .groupBy("salt")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 20
    )


def test_slices_are_bounded_and_ordered_under_timestamp_skew(spark):
    df = spark.range(600_000).selectExpr(
        "if(id % 2 = 0, 'hot', string(id)) AS key",
        "CASE id % 3 WHEN 0 THEN 1e6 WHEN 1 THEN 2e6 + id / 1e6 ELSE 10d * id END AS epoch",
        "id AS tiebreak",
    )
    sort_key = struct("epoch", "tiebreak")
    by_slice = (
        SliceBoundaries.of(df, "key").apply(df).filter("key = 'hot'").groupBy("slice")
    )
    slices = sorted(
        by_slice.agg(F.min(sort_key), F.max(sort_key), F.count("*")).collect()
    )
    assert max(size for *_, size in slices) < 30_000
    assert all(earlier[2] < later[1] for earlier, later in itertools.pairwise(slices))


@pytest.mark.parametrize("after", [False, True])
def test_as_of_join(spark, either_size, after):
    schema = "id int, key string, epoch double, value string"
    left_rows = [*generate_skewed_time_series(2, 200), (-1, None, 5.0, "x")]
    right_rows = [
        *generate_skewed_time_series(3, 120),
        (-1, None, 1.0, "x"),
        (-2, None, 9.0, "x"),
    ]

    def find_expected_match(key, epoch):
        candidates = [
            (row_epoch, row_id)
            for row_id, row_key, row_epoch, _ in right_rows
            if key and row_key == key
        ]
        if after:
            return min(
                (candidate for candidate in candidates if candidate[0] > epoch),
                default=None,
            )
        return max(
            (candidate for candidate in candidates if candidate[0] <= epoch),
            default=None,
        )

    right_df = create_small_dataframe(spark, right_rows, schema).withColumn(
        "value", col("id")
    )
    joined_rows = as_of_join(
        create_small_dataframe(spark, left_rows, schema), right_df, "key", after
    ).collect()
    assert len(joined_rows) == len(left_rows)
    assert all(
        row.reading == find_expected_match(row.key, row.epoch) for row in joined_rows
    )


def test_join_periods_handles_unbounded_periods_and_gaps(spark, either_size):
    periods = [
        ("early", None, 10.0),
        ("long", 10.0, 5.0 * DAY),
        ("late", 9.0 * DAY, None),
    ]
    expected = {
        -math.inf: "early",
        9.9: "early",
        10.0: "long",
        5.0 * DAY: None,
        1e15: "late",
        None: None,
    }
    joined_df = joins.join_periods(
        create_small_dataframe(spark, [(epoch,) for epoch in expected], "epoch double"),
        col("epoch"),
        create_small_dataframe(
            spark, periods, "name string, from_epoch double, until_epoch double"
        ),
        "left",
    )
    assert Counter(joined_df.select("epoch", "name").collect()) == Counter(
        expected.items()
    )


def test_collapses_consecutive_values_into_runs(spark, either_size):
    rows = generate_skewed_time_series(4, 300)
    expected = set()
    for key in {row[1] for row in rows}:
        key_rows = sorted(
            (epoch, row_id, value)
            for row_id, row_key, epoch, value in rows
            if row_key == key
        )
        runs = [
            list(run) for _, run in itertools.groupby(key_rows, key=lambda row: row[2])
        ]
        end_epochs = [run[0][0] for run in runs[1:]] + [None]
        expected |= {
            (key, i + 1, run[0][2], run[0][0], end_epochs[i], len(run))
            for i, run in enumerate(runs)
        }

    df = create_small_dataframe(
        spark, rows + rows[:50], "id int, key string, epoch double, level string"
    )
    assert Counter(
        collapse_value_runs(df, "key", "epoch", "id", "level").collect()
    ) == Counter(expected)


def test_time_ranges_cover_every_epoch_and_skip_wide_gaps(spark):
    covered_epochs = [-5.0, 100.5 * DAY, 102.5 * DAY, 900.0 * DAY, 1e13]
    ranges = TimeRanges.covering(
        create_small_dataframe(spark, zip(covered_epochs), "epoch double"),
        "epoch",
        max_ranges=4,
    )
    df = create_small_dataframe(
        spark, zip([*covered_epochs, 50.0 * DAY, 500.0 * DAY]), "epoch double"
    )
    assert [
        row.epoch for row in df.filter(ranges.contain(col("epoch"))).collect()
    ] == covered_epochs


def test_holdout_sizes_are_proportional():
    rng = random.Random(6)
    for _ in range(500):
        class_sizes = {
            label: rng.choice([2, 3, 7, 100, 10**12])
            for label in range(rng.randint(1, 3))
        }
        test_sizes = allocate_test_sizes(class_sizes, Fraction(1, 5))
        n_test = sum(test_sizes.values())
        assert n_test == -(-sum(class_sizes.values()) // 5)
        for label, size in class_sizes.items():
            assert (
                abs(
                    test_sizes[label]
                    - Fraction(n_test * size, sum(class_sizes.values()))
                )
                < 1
            )
            assert abs(test_sizes[label] - Fraction(size, 5)) <= 1


def test_split_is_exact_and_deterministic_with_many_duplicates(spark):
    unique_df = spark.range(3001).select(
        "id", (col("id") % 2).cast("int").alias("label")
    )
    df = unique_df.union(spark.range(250_000).select(lit(-1), lit(2)))
    splits = [
        stratified_split(input_df, "label", "id")
        for input_df in (df, df.repartition(7))
    ]
    counts = [
        Counter(
            {
                tuple(row[:3]): row[3]
                for row in split_df.groupBy(split_df.columns).count().collect()
            }
        )
        for split_df in splits
    ]
    assert counts[0] == counts[1]
    assert counts[0].total() == 253_001

    test_counts = Counter()
    for (_, label, split), count in counts[0].items():
        test_counts[label] += count * (split == "test")
    assert test_counts == allocate_test_sizes(
        {0: 1501, 1: 1500, 2: 250_000}, Fraction(1, 5)
    )


def test_fold_sizes_are_balanced_with_duplicate_rows(spark):
    df = spark.range(7_201).select(when(col("id") % 3 > 0, col("id")).alias("id"))
    assignments = assign_folds(df, "id", 3).collect()
    assert sorted(Counter(row.fold for row in assignments).values()) == [
        2_400,
        2_400,
        2_401,
    ]
    assert Counter(row.id for row in assignments) == Counter(
        row.id for row in df.collect()
    )


def test_split_rejects_label_with_single_row(spark):
    with pytest.raises(ValueError, match="Label 1 has only one row"):
        stratified_split(
            create_small_dataframe(
                spark, [(1, 0), (2, 0), (3, 1)], "id int, label int"
            ),
            "label",
            "id",
        )


@pytest.mark.parametrize("max_paired", [4, 64])
def test_cooccurrence_and_similarity_with_and_without_long_lists(
    spark, either_size, max_paired
):
    pair_counts = count_cooccurrences(generate_random_lists())
    lists_df = make_distinct_lists_df(spark, generate_random_lists())
    counts = Counter(member for member, _ in pair_counts)
    actual = cooccurrence.partner_counts(lists_df, max_paired).collect()
    assert dict(actual) == {member: count - 1 for member, count in counts.items()}

    expected = set()
    for member in counts:
        ranked = sorted(
            (-overlap / (pair_counts[a, a] + pair_counts[b, b] - overlap), -overlap, b)
            for (a, b), overlap in pair_counts.items()
            if a == member != b and overlap >= 2
        )
        expected |= {
            (member, rank, b, -overlap, -score)
            for rank, (score, overlap, b) in enumerate(ranked[:3], 1)
        }
    assert Counter(
        cooccurrence.find_most_similar_members(lists_df, 3, 2, max_paired).collect()
    ) == Counter(expected)


def test_long_list_avoids_pairwise_expansion(spark):
    members = [f"{i:06d}" for i in range(60_000)]
    lists_df = make_distinct_lists_df(spark, [members, members, ["000001", "other"]])
    counts_df = cooccurrence.partner_counts(lists_df).groupBy("partner_count").count()
    assert dict(counts_df.collect()) == {59_999: 59_999, 60_000: 1, 1: 1}
    assert cooccurrence.find_most_similar_members(lists_df, 2, 2).count() == 120_000


def test_near_duplicate_long_lists_avoid_pairwise_expansion(spark):
    members = [f"{i:06d}" for i in range(60_001)]
    lists_df = make_distinct_lists_df(spark, [members[1:], members[:-1]])
    counts_df = cooccurrence.partner_counts(lists_df).groupBy("partner_count").count()
    assert dict(counts_df.collect()) == {60_000: 59_999, 59_999: 2}
    similar_df = (
        cooccurrence.find_most_similar_members(lists_df, 2, 2)
        .groupBy("partner", "similarity")
        .count()
    )
    assert sorted(similar_df.collect()) == [
        ("000001", 1.0, 59_998),
        ("000002", 1.0, 59_998),
        ("000003", 1.0, 2),
    ]


def test_page_rank(spark, either_size):
    weights = {
        (a, b): count
        for (a, b), count in count_cooccurrences(generate_random_lists()).items()
        if a != b
    }
    weighted_degree = Counter()
    for (a, _), weight in weights.items():
        weighted_degree[a] += weight
    scores = dict.fromkeys(weighted_degree, 1 / len(weighted_degree))
    for _ in range(6):
        previous_scores = scores
        scores = dict.fromkeys(weighted_degree, 0.15 / len(weighted_degree))
        for (a, b), weight in weights.items():
            scores[b] += 0.85 * previous_scores[a] * weight / weighted_degree[a]

    ranks_df = graphs.compute_page_rank(
        make_distinct_lists_df(spark, generate_random_lists()), iterations=6
    )
    assert dict(ranks_df.collect()) == pytest.approx(scores, abs=1e-12)


def test_connected_components_span_long_chains(spark, either_size):
    chain = [f"c{i:03d}" for i in range(150)]
    random.Random(8).shuffle(chain)
    star_edges = [["hub", f"s{i}"] for i in range(30)]
    components_df = graphs.find_connected_components(
        make_distinct_lists_df(
            spark, [*map(list, zip(chain, chain[1:])), *star_edges, ["z"]]
        )
    )
    expected = {
        **dict.fromkeys(chain, "c000"),
        **dict.fromkeys(sum(star_edges, []), "hub"),
        "z": "z",
    }
    assert Counter(components_df.collect()) == Counter(expected.items())
