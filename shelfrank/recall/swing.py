"""Swing similarity: items are similar when user pairs with little other overlap share them.

    score(i, j) = sum over ordered pairs of distinct users (u, v) who both interacted with i and j
                  of w(u) * w(v) / (smoothing + number of items that u and v share)

A self-join on a popular item would be quadratic and mostly wasted, since a pair with only one
shared item contributes nothing. Instead, each user has a *profile*, their list of popular items:

* Users are paired on unpopular items, each of which has few users. Intersecting two profiles
  then gives the popular items that the pair also shares.
* Users who share only popular items contribute only through their profiles. Short profiles need
  no pairing: 1 / (smoothing + shared items) is an alternating sum over the subsets that two
  users share, so aggregating weights per subset gives the scores in linear time.
* Long profiles have too many subsets, so they use a tiled matrix multiplication per item.
* A *heavy* user, whose profile would be too long, has no profile and is paired on every item.

User pairs and subsets far outnumber the log's rows, so neither is shuffled. For scoring, a
user's item list is replicated to each task that scores one of its items, and that task generates
and aggregates all pairs of the item's users. Shuffle size is thus independent of item popularity.
The task has all of the item's scores, so a top-k query can prune them before the next shuffle.
When the user pairs themselves are needed, each user instead gets one partner list per item.

All steps are exact: no user or item is sampled or dropped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    reverse,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from shelfrank.functions import sql
from shelfrank.functions.draws import hash_bucket
from shelfrank.operators.rows import union_all
from shelfrank.operators.skew import skew_aware_join, many_to_many_join
from shelfrank.recall.meetings import pairs_of_visits
from shelfrank.recall.recommend import top_neighbours
from shelfrank.recall.swing_terms import item_terms, long_profile_terms, subset_terms
from shelfrank.session import core_count, get_shuffle_partitions
from shelfrank.storage import (
    SizedTable,
    checkpoint,
    checkpoint_partitioned,
    get_known_partition_count,
    materialize,
)

_PAIRED_ROWS_PER_TASK = 20_000
_SUBSETS_PER_TASK = 2_000_000
_CANDIDATE_PAIRS_PER_TASK = 500_000
_MAX_TASKS = 50_000
_TILE_PROFILES = 4_096
_PROFILE_PAIRS_PER_TASK = 20_000_000

# Each extra task needs another copy of the long item lists. Once the default task count is
# reached, work per task therefore grows from the minimum to the maximum before tasks are added.
_DEFAULT_ITEM_TASKS = 200
_MIN_ITEM_WORK_PER_TASK = 100_000
_MAX_ITEM_WORK_PER_TASK = 10_000_000

# A pair is assigned to the user who sorts first by these columns, so very active users get few.
_USER_ORDER_COLUMNS = ("is_heavy", "n_items", "user_id")
_USER_PROFILE_COLUMNS = ("n_items", "user_id", "profile")


@dataclass(frozen=True)
class Swing:
    """Swing similarity model. A user's weight is ``(items + size_offset) ** -size_exponent``.

    The thresholds affect only the execution plan, never the result: an item with more than
    ``max_paired_users`` users is popular, a profile with more than ``max_summed_items`` items is
    long, and a user with more than ``max_profile_items`` popular items is heavy. For scoring, such
    a user is heavy only if pairing them is cheaper than replicating their profile for each item.
    """

    size_offset: float = 5
    size_exponent: float = 0.35
    smoothing: float = 1
    max_paired_users: int = 500
    max_profile_items: int = 200
    max_summed_items: int = 12

    def similarity(self, log: DataFrame, k: int | None = None) -> DataFrame:
        """Return (item_id, other_item_id, score) for item pairs with at least two common users.

        If ``k`` is set, rows that cannot be in their item's top ``k`` may be pruned.
        """
        tables = self._holdings(log, heavy_if="n_popular * n_popular > 2 * n_partners")
        has_heavy_users = self._has_heavy_users(tables)
        # Heavy users' terms are added later, so tasks cannot prune to the top k if there are any.
        terms = [self._item_terms(tables, None if has_heavy_users else k)]
        if tables.n_popular >= 2:
            terms.append(self._profile_terms(tables))
        if has_heavy_users:
            terms.append(self._heavy_terms(tables))
        scores = (
            _explode_item_pairs(union_all(terms), "items")
            .groupBy(
                F.expr("if(is_one_way, low, least(low, high)) AS low"),
                F.expr("if(is_one_way, high, greatest(low, high)) AS high"),
                "is_one_way",
            )
            .agg(F.sum("term").alias("score"))
        )
        symmetrize_expr = "stack(2, low, high, true, high, low, NOT is_one_way)"
        directed = scores.selectExpr(
            f"{symmetrize_expr} AS (item_id, other_item_id, is_due)", "score"
        )
        return directed.filter("is_due").drop("is_due")

    def neighbours(self, log: DataFrame, k: int = 5) -> DataFrame:
        """Return each item's ``k`` most similar items as (item_id, rank, neighbour_id, score)."""
        return top_neighbours(
            self.similarity(log, k).toDF("item_id", "neighbour_id", "score"), k
        )

    def user_overlap(self, log: DataFrame) -> DataFrame:
        """Return user pairs that share at least two items, smaller id first, with those items."""
        tables = self._holdings(log)
        candidates = self._item_visits(tables)
        if tables.n_popular >= 2:
            candidates.append(self._profile_visits(tables))
        return _find_user_pairs(candidates).selectExpr(
            "least(user_id, other_user_id) AS user_id",
            "greatest(user_id, other_user_id) AS other_user_id",
            "size(items) AS n_shared",
            "sort_array(items) AS shared_items",
        )

    def _holdings(self, log: DataFrame, heavy_if: str = "true") -> _UserItemTables:
        interactions = log.select("user_id", "item_id")
        # Preserve the log's partitioning by user, if it has one, to avoid every shuffle by user.
        checkpoint_fn = (
            checkpoint_partitioned
            if get_known_partition_count(interactions)
            else checkpoint
        )
        user_items = checkpoint_fn(interactions.distinct())
        popular_counts = (
            user_items.groupBy("item_id")
            .count()
            .filter(f"count > {self.max_paired_users}")
        )
        popular = materialize(
            popular_counts.selectExpr("item_id", "count AS fame", "true AS is_popular")
        )
        flagged = skew_aware_join(user_items, popular, ["item_id"])

        agg_exprs = (
            "count(*) AS count",
            "count(fame) AS n_popular",
            "sum(fame) AS n_partners",
        )
        user_stats = checkpoint_fn(
            flagged.groupBy("user_id")
            .agg(*map(F.expr, agg_exprs))
            .filter("count >= 2")
            .withColumn(
                "is_heavy",
                F.expr(f"n_popular > {self.max_profile_items} AND {heavy_if}"),
            )
        )
        # Work is partitioned by a profile's leading items, so sort the most popular ones last.
        profiles = (
            flagged.filter("is_popular")
            .join(user_stats.filter("is_heavy").hint("merge"), "user_id", "left_anti")
            .groupBy("user_id")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(fame, item_id))).item_id AS listed"
                )
            )
        )
        users = user_stats.join(profiles.hint("merge"), "user_id", "left").selectExpr(
            "user_id",
            "int(count) AS n_items",
            f"{self._weight('count')} AS weight",
            "is_heavy",
            "nvl(listed, array()) AS profile",
        )
        return _UserItemTables(
            flagged.drop("fame"),
            materialize(users),
            popular.n_rows,
            get_known_partition_count(user_items),
        )

    def _has_heavy_users(self, tables: _UserItemTables) -> bool:
        is_possible = tables.n_popular > self.max_profile_items
        return is_possible and not tables.users.frame.filter("is_heavy").isEmpty()

    def _weight(self, n_items: str) -> str:
        offset = sql.double_literal(self.size_offset)
        exponent = sql.double_literal(self.size_exponent)
        return f"pow({n_items} + {offset}, -{exponent})"

    def _item_visits(self, tables: _UserItemTables) -> list[_PairCandidates]:
        """Generate one candidate pair per item that two users share outside their profiles."""
        item_users = skew_aware_join(tables.items, tables.users, ["user_id"], "inner")
        sorted_users_expr = f"sort_array(collect_list(struct({', '.join(_USER_ORDER_COLUMNS)}, profile)))"
        user_lists = checkpoint(
            item_users.filter("is_popular IS NULL")
            .groupBy("item_id")
            .agg(F.expr(f"{sorted_users_expr} AS holders"))
            .filter("size(holders) >= 2")
            .select("item_id", "holders.user_id", "holders.n_items", "holders.profile")
            .toDF("item_id", "users", "sizes", "profiles")
        )
        n_pairs = _sum_expr(user_lists, "size(users) * (size(users) - 1L) / 2")
        n_partitions = get_shuffle_partitions(
            user_lists.sparkSession, n_pairs / _CANDIDATE_PAIRS_PER_TASK
        )
        tail_expr = "slice({}, place + 2, size(users))".format
        partner_lists = (
            user_lists.repartition(n_partitions, "item_id")
            .selectExpr(
                "*", "posexplode(slice(users, 1, size(users) - 1)) AS (place, user_id)"
            )
            .selectExpr(
                "sizes[place] AS n_items",
                "user_id",
                "profiles[place] AS profile",
                "item_id",
                f"{tail_expr('users')} AS partners",
                f"{tail_expr('sizes')} AS sizes",
                f"if(size(profiles[place]) > 0, {tail_expr('profiles')}, array()) AS profiles",
            )
        )
        candidates = [_PairCandidates.of_partners(partner_lists, n_pairs)]
        if self._has_heavy_users(tables):
            candidates.append(self._heavy_visits(item_users.filter("is_popular")))
        return candidates

    def _heavy_visits(self, item_users: DataFrame) -> _PairCandidates:
        """Generate one candidate pair per item that a heavy user shares with another user."""
        heavy_users = _add_other_prefix(item_users.filter("is_heavy"), ["item_id"])
        pairs = many_to_many_join(
            item_users, heavy_users, ["item_id"], self.max_paired_users
        )
        pair_counts = item_users.groupBy("item_id").agg(
            F.expr("count(*) * count_if(is_heavy) AS n")
        )
        return _PairCandidates.of_partners(
            _to_pair_candidates(pairs), _sum_expr(pair_counts, "n")
        )

    def _profile_visits(self, tables: _UserItemTables) -> _PairCandidates:
        """Generate one null-item candidate per pair of users whose profiles share two items."""
        item_pairs = _explode_item_pairs(tables.users.frame)
        user_pairs = self._pairs(item_pairs, ["low", "high"])
        deduplicated = user_pairs.filter(
            "high = get(array_intersect(profile, other_profile), 1)"
        )
        candidates = _to_pair_candidates(
            deduplicated.selectExpr("*", "NULL AS item_id")
        )
        user_counts = item_pairs.groupBy("low", "high").count()
        return _PairCandidates.of_partners(
            candidates, _sum_expr(user_counts, "count * (count - 1) / 2")
        )

    def _pairs(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """Self-join on ``keys``, spreading hot keys over many tasks."""
        table = materialize(df)
        left = table.frame
        right = table.view(_add_other_prefix(table.frame, keys))
        if table.fits_broadcast:
            # Co-locate each user's pairs in one partition so they are grouped without a shuffle.
            n_partitions = get_shuffle_partitions(
                df.sparkSession, table.n_rows / _PAIRED_ROWS_PER_TASK
            )
            left = left.repartition(n_partitions, "user_id")
        return many_to_many_join(left, right, keys, self.max_paired_users)

    def _item_terms(self, tables: _UserItemTables, k: int | None) -> DataFrame:
        """Compute the score terms of non-heavy users that the profile terms do not cover."""
        spark = tables.items.sparkSession
        unpopular = tables.items.filter("is_popular IS NULL AND item_id IS NOT NULL")
        users = tables.users.frame.filter("NOT is_heavy")
        agg_exprs = (
            "nvl(sum(count * (count - 1) / 2), 0)",
            "min(item_id)",
            "max(item_id)",
        )
        [(n_pairs, *id_range)] = (
            unpopular.groupBy("item_id").count().selectExpr(*agg_exprs).collect()
        )
        # Downcast the ids, since these replicated lists make up most of Swing's shuffle.
        items_expr = f"CAST(listed.item_id AS array<{_get_downcast_type(unpopular, 'item_id', id_range)}>) AS items"
        n_replicated = _sum_expr(
            users, f"n_items * least(n_items - size(profile), {_DEFAULT_ITEM_TASKS}L)"
        )
        total_work = n_replicated + n_pairs
        n_tasks = max(
            min(total_work / _MIN_ITEM_WORK_PER_TASK, _DEFAULT_ITEM_TASKS),
            total_work / _MAX_ITEM_WORK_PER_TASK,
        )
        n_groups = max(core_count(spark), math.ceil(n_tasks))
        item_lists = (
            unpopular.repartition(
                max(get_shuffle_partitions(spark, n_tasks), tables.width), "user_id"
            )
            .withColumn("host", hash_bucket(n_groups, "item_id"))
            .groupBy("user_id")
            .agg(F.expr("sort_array(collect_list(struct(host, item_id))) AS listed"))
            .join(users.hint("merge"), "user_id")
            .selectExpr("weight", "profile", items_expr, "listed.host AS hosts")
            .withColumn("backwards", reverse("hosts"))
        )
        replicated = item_lists.selectExpr(
            "*", "explode(array_distinct(hosts)) AS host"
        ).selectExpr(
            "host",
            "weight",
            "profile",
            "items",
            "int(array_position(hosts, host) - 1) AS start",
            "int(size(hosts) - array_position(backwards, host) + 1) AS end",
        )
        candidates = _PairCandidates(replicated, n_pairs, col("host"), n_groups)
        return self._terms(
            _shared_items([candidates]), partial(item_terms, k=k), tables
        )

    def _heavy_terms(self, tables: _UserItemTables) -> DataFrame:
        """Compute all score terms of the user pairs that include a heavy user."""
        item_users = skew_aware_join(tables.items, tables.users, ["user_id"], "inner")
        candidates = self._heavy_visits(
            item_users.withColumn("profile", F.slice("profile", 1, 0))
        )
        weight_expr = f"2 * {self._weight('n_items')} * {self._weight('other_n_items')}"
        term_expr = f"{weight_expr} / ({sql.double_literal(self.smoothing)} + size(items)) AS term"
        return _find_user_pairs([candidates]).selectExpr(
            "items", term_expr, "false AS is_one_way"
        )

    def _profile_terms(self, tables: _UserItemTables) -> DataFrame:
        """Compute score terms for popular item pairs, as if users shared only profile items."""
        profiles = checkpoint(
            tables.users.frame.filter("size(profile) >= 2")
            .groupBy("profile")
            .agg(
                F.expr("sum(weight) AS weight"),
                F.expr("sum(weight * weight) AS self_pairs"),
                F.expr("count(*) AS n_users"),
                F.expr("min(user_id) AS first_user"),
            )
            .withColumn("is_long", size("profile") > self.max_summed_items)
        )
        subset_count_expr = "nvl(sum(if(is_long, 0, pow(2, size(profile)))), 0)"
        [(n_long, n_subsets)] = profiles.selectExpr(
            "count_if(is_long)", subset_count_expr
        ).collect()
        groups = _group_profiles_by_subset(profiles.filter("NOT is_long"), n_subsets)
        terms = self._terms(groups, subset_terms, tables)
        if n_long:
            terms = terms.union(
                self._terms(
                    _group_profiles_by_tile(profiles), long_profile_terms, tables
                )
            )
        return terms

    def _terms(
        self, groups: GroupedData, terms_fn: Callable, tables: _UserItemTables
    ) -> DataFrame:
        """Apply a ``swing_terms`` function to each group and return the resulting terms."""
        smoothing = self.smoothing

        def compute_terms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            [group] = pa.Table.from_batches(batches).combine_chunks().to_batches()
            yield from terms_fn(group, smoothing)

        item_type = tables.items.schema["item_id"].dataType.simpleString()
        return groups.applyInArrow(
            compute_terms, f"items array<{item_type}>, term double, is_one_way boolean"
        )


@dataclass(frozen=True)
class _UserItemTables:
    """Deduplicated interactions and the users who have at least two items.

    ``items`` has (user_id, item_id, is_popular) and ``users`` has (user_id, n_items, weight,
    is_heavy, profile). ``width`` is the :func:`get_known_partition_count` of the checkpointed items.
    """

    items: DataFrame
    users: SizedTable
    n_popular: int
    width: int


@dataclass(frozen=True)
class _PairCandidates:
    """``rows`` that expand to at most ``n_meetings`` candidate pairs and need ``n_tasks`` tasks.

    ``host`` is a numeric partition key: rows with the same value go to the same task.
    """

    rows: DataFrame
    n_meetings: float
    host: Column
    n_tasks: float

    @classmethod
    def of_partners(cls, partner_lists: DataFrame, n_pairs: float) -> _PairCandidates:
        """Wrap partner lists for :func:`pairs_of_visits`, using the user as the partition key."""
        return cls(
            partner_lists,
            n_pairs,
            xxhash64("user_id"),
            n_pairs / _CANDIDATE_PAIRS_PER_TASK,
        )


def _add_other_prefix(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.toDF(*(name if name in keys else f"other_{name}" for name in df.columns))


def _to_pair_candidates(pairs: DataFrame) -> DataFrame:
    """Keep one ordering of each user pair and format it as a single-element partner list."""
    sort_key = struct(*_USER_ORDER_COLUMNS)
    other_sort_key = struct(
        *(col(f"other_{name}").alias(name) for name in _USER_ORDER_COLUMNS)
    )
    return pairs.filter(sort_key < other_sort_key).selectExpr(
        *_USER_PROFILE_COLUMNS,
        "item_id",
        "array(other_user_id) AS partners",
        "array(other_n_items) AS sizes",
        "if(size(profile) > 0, array(other_profile), array()) AS profiles",
    )


def _shared_items(candidates: list[_PairCandidates]) -> GroupedData:
    """Shuffle candidates into groups that each contain all shared items of their user pairs."""
    combined = union_all(
        [part.rows.withColumn("host", part.host) for part in candidates]
    )
    return _group_by_partition_key(combined, sum(part.n_tasks for part in candidates))


def _group_by_partition_key(df: DataFrame, n_tasks: float) -> GroupedData:
    n_groups = max(core_count(df.sparkSession), math.ceil(n_tasks))
    return (
        df.withColumn("host", pmod("host", lit(n_groups)).cast("int"))
        .repartitionById(min(n_groups, _MAX_TASKS), col("host"))
        .groupBy("host")
    )


def _find_user_pairs(candidates: list[_PairCandidates]) -> DataFrame:
    """Aggregate partner lists into the user pairs that have at least two shared ``items``."""
    input_schema = candidates[0].rows.schema
    user_type, item_type = (
        input_schema[name].dataType.simpleString() for name in ("user_id", "item_id")
    )
    output_schema = (
        f"user_id {user_type}, other_user_id {user_type}, n_items int, other_n_items int,"
        f" n_met bigint, items array<{item_type}>"
    )
    return _shared_items(candidates).applyInArrow(pairs_of_visits, output_schema)


def _group_profiles_by_subset(profiles: DataFrame, n_subsets: float) -> GroupedData:
    """Group profiles for :func:`subset_terms`, keying each subset by its first two items."""
    n_tasks = n_subsets / _SUBSETS_PER_TASK
    aggregated = (
        _explode_item_pairs(profiles)
        .groupBy(
            F.expr("array(low, high) AS head"),
            F.expr(
                "slice(profile, array_position(profile, high) + 1, size(profile)) AS tail"
            ),
        )
        .agg(*(F.sum(name).alias(name) for name in ("n_users", "weight", "self_pairs")))
    )
    return _group_by_partition_key(
        aggregated.withColumn("host", xxhash64("head")), n_tasks
    )


def _group_profiles_by_tile(profiles: DataFrame) -> GroupedData:
    """Group profiles into tiles for :func:`long_profile_terms`.

    A tile pairs one block of an item's long profiles with one block of all its profiles.
    """
    item_profiles = profiles.selectExpr(
        "* EXCEPT (n_users, self_pairs)",
        "if(n_users > 1, weight * weight - self_pairs, 0) AS within",
        "posexplode(slice(profile, 1, size(profile) - 1)) AS (place, item_id)",
    )
    agg_exprs = ("count_if(is_long) AS n_own", "count(*) AS n_other")
    profile_counts = materialize(
        item_profiles.groupBy("item_id")
        .agg(*map(F.expr, agg_exprs))
        .filter("n_own > 0")
    )
    n_tile_rows, n_tile_cols = (
        ceil(col(name) / _TILE_PROFILES) for name in ("n_own", "n_other")
    )
    tile_row = hash_bucket(n_tile_rows, "first_user")
    tile_col = hash_bucket(n_tile_cols, "first_user")
    replica = col("copy")
    # Replicate each profile across its column of tiles, then, if long, across the rest of its row.
    n_replicas = n_tile_rows + when(col("is_long"), n_tile_cols - 1).otherwise(0)
    in_column = replica < n_tile_rows
    replicated = (
        skew_aware_join(item_profiles, profile_counts, ["item_id"], "inner")
        .withColumn("copy", explode(sequence(lit(0), n_replicas - 1)))
        .select(
            *item_profiles.drop("first_user").columns,
            when(in_column, replica).otherwise(tile_row).alias("own_part"),
            pmod(
                tile_col + greatest(replica - n_tile_rows + 1, lit(0)), n_tile_cols
            ).alias("other_part"),
            in_column.alias("is_other"),
            (col("is_long") & (~in_column | (replica == tile_row))).alias("is_own"),
        )
    )
    n_tasks = math.ceil(
        _sum_expr(profile_counts.frame, "n_own * n_other") / _PROFILE_PAIRS_PER_TASK
    )
    n_partitions = min(
        max(
            get_shuffle_partitions(replicated.sparkSession, profile_counts.n_rows),
            n_tasks,
        ),
        _MAX_TASKS,
    )
    tile_keys = ("item_id", "own_part", "other_part")
    return replicated.repartition(n_partitions, *tile_keys).groupBy(*tile_keys)


def _get_downcast_type(df: DataFrame, column: str, bounds: list) -> str:
    """Return the column's type, or ``int`` for a ``bigint`` whose ``bounds`` fit in 32 bits."""
    dtype = df.schema[column].dataType.simpleString()
    fits_int32 = dtype == "bigint" and all(
        -(2**31) <= (value or 0) < 2**31 for value in bounds
    )
    return "int" if fits_int32 else dtype


def _sum_expr(df: DataFrame, expr: str) -> float:
    return df.selectExpr(f"nvl(sum(double({expr})), 0)").first()[0]


def _explode_item_pairs(df: DataFrame, items: str = "profile") -> DataFrame:
    """Explode ``items`` into one row per (low, high) pair, where ``low`` precedes ``high``."""
    with_low = df.selectExpr("*", f"posexplode({items}) AS (place, low)")
    high_expr = f"explode(slice({items}, place + 2, size({items}))) AS high"
    return with_low.selectExpr("* EXCEPT (place)", high_expr)
