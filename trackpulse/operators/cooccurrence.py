"""Co-occurrence of members in lists, such as the tracks of a response or the artists of a track.

Identical lists are deduplicated and weighted by frequency, and only lists of up to
``MAX_PAIRWISE_LIST_SIZE`` members are exploded into pairs. Members that belong to the same set of
longer lists form a *cohort*, and those lists generate cohort pairs instead. A cohort's longest
list, its *home* list, is excluded from pair generation: its contribution is derived from its size
and from lookups. Results are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bit_xor,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from trackpulse.operators.joins import salted_join
from trackpulse.operators.ranking import first_per_key, top_n_per_group
from trackpulse.session import materialize

MAX_PAIRWISE_LIST_SIZE = 64

_NO_LIST_ID = -1


def deduplicate_lists(df: DataFrame, members: Column) -> DataFrame:
    """Return one row per distinct set of non-null ``members``, with ``list_id`` and ``weight``."""
    sets = df.select(
        sort_array(array_distinct(array_compact(members))).alias("members")
    )
    weighted = sets.groupBy("members").agg(count("*").alias("weight"))
    return materialize(weighted.withColumn("list_id", monotonically_increasing_id()))


def explode_members(lists: DataFrame) -> DataFrame:
    """Return one row per list and ``member``, with the list's ``weight`` and ``size``."""
    with_size = lists.withColumn("size", size("members"))
    return with_size.select(
        "list_id", "weight", "size", explode("members").alias("member")
    )


def partner_counts(
    lists: DataFrame, max_pairwise_size: int = MAX_PAIRWISE_LIST_SIZE
) -> DataFrame:
    """Count the distinct members that co-occur with each ``member``, as ``partner_count``."""
    short_lists, long_lists = _split_by_length(lists, max_pairwise_size)
    partial_counts = explode_members(lists).select("member", lit(0).alias("partners"))
    pairs = _count_short_list_pairs(short_lists)
    if not long_lists.isEmpty():
        cohorts = _Cohorts.of(long_lists, max_pairwise_size)
        pairs = cohorts.with_shared_long(pairs).filter("shared_long = 0")
        partial_counts = partial_counts.union(cohorts.partner_counts())
    partial_counts = partial_counts.union(pairs.select("member", lit(1)))
    return partial_counts.groupBy("member").agg(
        F.sum("partners").alias("partner_count")
    )


def find_most_similar_members(
    lists: DataFrame,
    n: int,
    min_shared: int,
    max_pairwise_size: int = MAX_PAIRWISE_LIST_SIZE,
) -> DataFrame:
    """Return each member's top ``n`` partners by Jaccard similarity of their list memberships.

    The output columns are ``member``, ``place``, ``partner``, ``shared`` and ``similarity``.
    """
    short_lists, long_lists = _split_by_length(lists, max_pairwise_size)
    totals = (
        explode_members(lists).groupBy("member").agg(F.sum("weight").alias("total"))
    )
    pairs = _count_short_list_pairs(short_lists)
    if not long_lists.isEmpty():
        cohorts = _Cohorts.of(long_lists, max_pairwise_size)
        pairs = (
            cohorts.with_shared_long(pairs)
            .selectExpr("member", "partner", "shared + shared_long as shared")
            .union(cohorts.closest(totals, n, min_shared))
            .groupBy("member", "partner")
            .agg(F.max("shared").alias("shared"))
        )

    candidates = materialize(pairs.filter(col("shared") >= min_shared))
    candidates = salted_join(candidates, totals, ["member"])
    candidates = salted_join(
        candidates, totals.toDF("partner", "partner_total"), ["partner"]
    )
    top_pairs = _top_pairs_by_similarity(candidates, ["member"], n)
    return top_pairs.select("member", "place", "partner", "shared", "similarity")


def _top_pairs_by_similarity(pairs: DataFrame, within: list[str], n: int) -> DataFrame:
    union_size = col("total") + col("partner_total") - col("shared")
    scored = pairs.withColumn("similarity", col("shared") / union_size)
    return top_n_per_group(
        scored, within, [desc("similarity"), desc("shared"), "partner"], n
    )


def _split_by_length(
    lists: DataFrame, max_pairwise_size: int
) -> tuple[DataFrame, DataFrame]:
    is_short = size("members") <= max_pairwise_size
    return lists.filter(is_short), lists.filter(~is_short)


def _count_short_list_pairs(short_lists: DataFrame) -> DataFrame:
    """Count ``shared`` lists per member and partner. Each pair is shuffled once, then mirrored."""
    pair_counts = (
        short_lists.select("weight", "members", explode("members").alias("low"))
        .select("weight", "low", explode("members").alias("high"))
        .filter("low < high")
        .groupBy("low", "high")
        .agg(F.sum("weight").alias("shared"))
    )
    symmetric_pairs = stack(lit(2), "low", "high", "high", "low").alias(
        "member", "partner"
    )
    return pair_counts.select(symmetric_pairs, "shared")


@dataclass(frozen=True)
class _Cohorts:
    """Members of long lists, grouped by the set of long lists they belong to.

    ``members`` holds each member's ``cohort`` and the ``list_id``, ``weight`` and ``size`` of its
    home list. ``seats`` holds cohort memberships, one row per cohort and list. ``met`` pairs each
    cohort with every ``other`` cohort in its non-home lists, including itself. ``shared_away`` is
    the pair's shared weight from those lists, and ``shared_home`` is that from the home list.
    """

    members: DataFrame
    seats: DataFrame
    met: DataFrame

    @classmethod
    def of(cls, long_lists: DataFrame, block_size: int) -> _Cohorts:
        """Build the cohorts, splitting each list into blocks to parallelize pair generation."""
        memberships = explode_members(long_lists)
        # A 128-bit hash of the set of list IDs avoids collecting each member's lists.
        cohort_id = struct(*[bit_xor(xxhash64("list_id", lit(seed))) for seed in "ab"])
        members = materialize(
            first_per_key(
                memberships,
                ["member"],
                [-col("size"), "list_id"],
                cohort_id.alias("cohort"),
            )
        )
        representatives = members.groupBy(
            "cohort", col("list_id").alias("home"), col("weight").alias("home_weight")
        ).agg(F.min("member").alias("member"), count("*").alias("cohort_size"))
        cohort_lists = materialize(
            salted_join(memberships, representatives, ["member"]).drop("member", "size")
        )

        block_counts = cohort_lists.groupBy("list_id").agg(
            ceil(count("*") / block_size).alias("blocks")
        )
        with_block_counts = salted_join(cohort_lists, block_counts, ["list_id"])
        other_cohorts = with_block_counts.selectExpr(
            "list_id",
            "pmod(xxhash64(cohort), blocks) as block",
            "cohort as other",
            "cohort_size as other_size",
        )
        non_home_pairs = materialize(
            with_block_counts.filter("list_id != home")
            .withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
            .join(other_cohorts.hint("merge"), ["list_id", "block"])
            .groupBy(
                "cohort",
                col("home").alias("list_id"),
                "home_weight",
                "other",
                "other_size",
            )
            .agg(F.sum("weight").alias("shared_away"))
            .withColumnRenamed("home_weight", "weight")
        )
        cohort_pairs = _with_shared_home_weight(non_home_pairs, cohort_lists).drop(
            "list_id", "weight"
        )
        return cls(members, cohort_lists, materialize(cohort_pairs))

    def with_shared_long(self, pairs: DataFrame) -> DataFrame:
        """Add ``shared_long``, the total weight of the long lists that contain both members."""
        partners = self.members.selectExpr("member as partner", "cohort as other")
        with_cohorts = salted_join(materialize(pairs), self.members, ["member"], "left")
        with_cohorts = materialize(
            salted_join(with_cohorts, partners, ["partner"], "left")
        )
        has_both_cohorts = col("cohort").isNotNull() & col("other").isNotNull()
        non_home_pairs = self.met.select("cohort", "other", "shared_away")
        with_weights = _with_shared_home_weight(
            salted_join(
                with_cohorts.filter(has_both_cohorts),
                non_home_pairs,
                ["cohort", "other"],
                "left",
            ),
            self.seats,
        )
        shared_long = (zeroifnull("shared_away") + col("shared_home")).alias(
            "shared_long"
        )
        return with_weights.select(*pairs.columns, shared_long).union(
            with_cohorts.filter(~has_both_cohorts).select(*pairs.columns, lit(0))
        )

    def partner_counts(self) -> DataFrame:
        """Count each member's partners in its home list plus those only in its other long lists."""
        non_home_groups = self.met.filter("shared_home = 0").groupBy("cohort")
        non_home_counts = non_home_groups.agg(F.sum("other_size").alias("strangers"))
        return salted_join(self.members, non_home_counts, ["cohort"], "left").select(
            "member", col("size") - 1 + zeroifnull("strangers")
        )

    def closest(self, totals: DataFrame, n: int, min_shared: int) -> DataFrame:
        """Return at least each member's top ``n`` partners, counting only long lists as ``shared``.

        For equal shared weight, the partners in the fewest lists are the most similar, so only the
        least frequent members of each cohort or home list are candidates. Members with the same
        cohort and total share one ranking, which has an extra row to allow for the self-match.
        """
        members = materialize(self.members.join(totals, "member"))
        cohort_candidates = top_n_per_group(
            members, ["cohort"], ["total", "member"], n + 1
        ).selectExpr("cohort as other", "member as partner", "total as partner_total")
        cohort_lists = self.seats.selectExpr("list_id", "cohort as other")
        list_candidates = salted_join(cohort_lists, cohort_candidates, ["other"])
        top_per_list = top_n_per_group(
            list_candidates, ["list_id"], ["partner_total", "partner"], n + 1
        )
        home_lists = members.selectExpr(
            "cohort", "list_id", "weight as shared"
        ).distinct()
        cohort_pairs = self.met.selectExpr(
            "cohort", "other", "shared_away + shared_home as shared"
        )
        candidates = (
            salted_join(home_lists, top_per_list, ["list_id"])
            .unionByName(
                salted_join(cohort_pairs, cohort_candidates, ["other"]),
                allowMissingColumns=True,
            )
            .groupBy("cohort", "partner", "partner_total")
            .agg(F.max("shared").alias("shared"))
            .filter(col("shared") >= min_shared)
        )
        ranking_key = ["cohort", "total"]
        rankings = _top_pairs_by_similarity(
            members.select(*ranking_key).distinct().join(candidates, "cohort"),
            ranking_key,
            n + 1,
        )
        ranked = salted_join(members, materialize(rankings), ranking_key)
        return ranked.filter("member != partner").select("member", "partner", "shared")


def _with_shared_home_weight(pairs: DataFrame, cohort_lists: DataFrame) -> DataFrame:
    """Add ``shared_home``: the home list's ``weight`` if it also contains ``other``, else 0."""
    memberships = cohort_lists.selectExpr(
        "list_id", "cohort as other", "true as at_home"
    )
    joined = salted_join(pairs, memberships, ["list_id", "other"], "left")
    shared_home = when(col("at_home"), col("weight")).otherwise(0)
    return joined.withColumn("shared_home", shared_home).drop("at_home")
