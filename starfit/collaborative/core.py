"""The k-core of the user-movie rating graph, in which every vertex has degree at least k (Seidman, 1983).

Peeling removes vertices (levels) with degree below k, which can push their neighbours below k in turn.
These cascades propagate through the *fringe*, the vertices with degree close to k. The fringe subgraph
is therefore extracted and peeled to convergence, one connected component within one task, assuming that
all other vertices remain. Their degrees are updated only afterwards. If any then fall below k, the
fringe's degree limit is doubled and the process repeats.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfit.collaborative.components import compute_merge_paths
from starfit.collaborative.matrix import PAIR_KEY
from starfit.operators.joins import Lookup
from starfit.operators.ranking import add_running_total
from starfit.operators.skew import NO_SKEW, SkewProfile
from starfit.runtime import (
    BLOCK_CELLS,
    materialize,
    materialize_with_aggregates,
    get_setting,
    union_all,
)

MIN_DEGREE = 5

LEVEL_KEY = ["level_id", "is_movie"]


@dataclass(frozen=True)
class BipartiteEdges:
    """Distinct user-movie pairs materialized to shared storage, with their row count and skew profile."""

    pairs: DataFrame
    n_pairs: int
    skew: SkewProfile

    @classmethod
    def of(cls, pairs: DataFrame) -> BipartiteEdges:
        """Materialize and count the pairs."""
        materialized, (n_pairs,) = materialize_with_aggregates(pairs, ["count(1)"])
        return cls(materialized, n_pairs, SkewProfile(materialized))

    def among(self, levels: Lookup) -> BipartiteEdges:
        """Return the edges whose user and movie are both in ``levels``."""
        return BipartiteEdges.of(_filter_by_levels(self.pairs, levels, self.skew))

    def count_partners(self, neighbours: Lookup | None = None) -> DataFrame:
        """Return each level's degree as ``level_id, is_movie, count``, only counting edges to ``neighbours`` if given."""
        endpoints = []
        for key, neighbour_key in (PAIR_KEY, PAIR_KEY[::-1]):
            pairs = (
                self.pairs
                if neighbours is None
                else _build_side_lookup(neighbours, neighbour_key).attach(
                    self.pairs, "left_semi", self.skew
                )
            )
            endpoints.append(
                pairs.selectExpr(
                    f"{key} AS level_id", f"{key == 'movie_id'} AS is_movie"
                )
            )
        return union_all(endpoints).groupBy(*LEVEL_KEY).count()


@dataclass(frozen=True)
class PeelingState:
    """The remaining levels with their current degree ``n``; ``n_weak`` counts those below ``min_partners``.

    ``links`` contains all edges between them. Edges of removed levels are pruned only when that would
    at least halve the edge count.
    """

    levels: Lookup
    links: BipartiteEdges
    min_partners: int
    n_weak: int

    @classmethod
    def of(
        cls, levels: DataFrame, edges: BipartiteEdges, min_degree: int
    ) -> PeelingState:
        """Materialize the levels and count those with degree below ``min_degree``."""
        agg_exprs = [f"count_if(n < {min_degree})", "coalesce(sum(n), 0)"]
        lookup, (n_weak, degree_sum) = Lookup.build_with_totals(
            levels, LEVEL_KEY, agg_exprs
        )
        return cls(
            lookup,
            edges.among(lookup) if n_weak and degree_sum <= edges.n_pairs else edges,
            min_degree,
            n_weak,
        )

    def fringe(self, degree_limit: int) -> PeelingState:
        """Return the subgraph of levels with degree below ``degree_limit``. ``n`` still counts neighbours outside it."""
        levels = Lookup.build(self.levels.rows.where(f"n < {degree_limit}"), *LEVEL_KEY)
        return replace(self, levels=levels, links=self.links.among(levels))

    def without(self, removed: Lookup) -> PeelingState:
        """Drop the ``removed`` levels and update the degrees of the remaining ones."""
        remaining = removed.attach(self.levels.rows, "left_anti", NO_SKEW)
        with_removed_counts = remaining.join(
            self.links.count_partners(removed), LEVEL_KEY, "left"
        )
        levels = with_removed_counts.withColumn(
            "n", F.expr("n - coalesce(count, 0)")
        ).drop("count")
        return PeelingState.of(levels, self.links, self.min_partners)


def compute_core_membership(
    ratings: DataFrame, min_degree: int = MIN_DEGREE
) -> DataFrame:
    """Return ``factor, level_id, n_partners, n_core_partners, in_core``, materialized, for every user and movie.

    The core is the maximal subgraph in which every vertex has at least ``min_degree`` distinct
    neighbours. The number of passes over all edges is logarithmic in the highest degree of any removed
    vertex, regardless of cascade length.
    """
    edges = BipartiteEdges.of(ratings.select(*PAIR_KEY).distinct())
    min_degree = int(min_degree)
    initial_state = state = PeelingState.of(
        edges.count_partners().withColumnRenamed("count", "n"), edges, min_degree
    )
    degree_limit = min_degree
    max_degree_limit = max(
        2 * min_degree, get_setting(ratings.sparkSession, BLOCK_CELLS)
    )
    while state.n_weak:
        degree_limit = min(2 * degree_limit, max_degree_limit)
        state = state.without(_find_removed_levels(state.fringe(degree_limit)))
    levels = initial_state.levels.rows.join(
        edges.count_partners(state.levels), LEVEL_KEY, "left"
    ).selectExpr(
        "IF(is_movie, 'movie', 'user') AS factor",
        "level_id",
        "n AS n_partners",
        "coalesce(count, 0) AS n_core_partners",
    )
    return materialize(
        levels.withColumn("in_core", F.col("n_core_partners") >= min_degree)
    )


def filter_core_ratings(ratings: DataFrame, membership: DataFrame) -> DataFrame:
    """Return the ratings whose user and movie are both in the core."""
    core_levels = membership.where("in_core").selectExpr(
        "level_id", "factor = 'movie' AS is_movie"
    )
    return _filter_by_levels(
        ratings, Lookup.measure(core_levels, *LEVEL_KEY), SkewProfile(ratings)
    )


def _find_removed_levels(fringe: PeelingState) -> Lookup:
    """Return the levels that are removed even if all levels outside the fringe remain.

    Only components that are split across partitions need more than one round.
    """
    max_cells = get_setting(fringe.levels.rows.sparkSession, BLOCK_CELLS)
    n_partitions = math.ceil((fringe.levels.n_rows + fringe.links.n_pairs) / max_cells)
    if n_partitions == 1:
        return _peel_partitions(
            replace(
                fringe, levels=fringe.levels.select("n", "0L AS part", extra_words=1)
            )
        )
    fringe = replace(fringe, levels=_partition_fringe(fringe, n_partitions, max_cells))
    removed_by_round = []
    while fringe.n_weak:
        removed_by_round.append(_peel_partitions(fringe))
        fringe = fringe.without(removed_by_round[-1])
    return Lookup.build(
        union_all(removed.rows for removed in removed_by_round), *LEVEL_KEY
    )


def _partition_fringe(
    fringe: PeelingState, n_partitions: int, max_cells: int
) -> Lookup:
    """Assign each level a partition id ``part``, co-locating each connected component of up to ``max_cells`` cells.

    Larger components are split into ranges of nearby vertices, so cascades rarely cross partitions.
    """
    # A hash collision is harmless: it only merges two components.
    edges = fringe.links.pairs.selectExpr(
        "xxhash64(user_id, false) AS a", "xxhash64(movie_id, true) AS b"
    )
    levels = fringe.levels.rows.withColumn("vertex", F.xxhash64(*LEVEL_KEY))
    levels = levels.join(compute_merge_paths(edges).hint("merge"), "vertex", "left")
    levels = materialize(
        levels.selectExpr(*LEVEL_KEY, "n", "path", "coalesce(path[0], vertex) AS label")
    )
    component_sizes = levels.groupBy("label").agg(F.sum("n").alias("n_ends"))
    oversized = Lookup.build(
        component_sizes.where(f"n_ends > {2 * max_cells}").select("label"), "label"
    )
    skew = SkewProfile(levels)
    assignments = [
        oversized.attach(levels, "left_anti", skew).withColumn(
            "part", F.expr(f"pmod(xxhash64(label), {n_partitions})")
        )
    ]
    if oversized.n_rows:
        cumulative = add_running_total(
            oversized.attach(levels, "left_semi", skew),
            ["path", *LEVEL_KEY],
            "n",
            "n_ends",
        )
        assignments.append(
            cumulative.withColumn(
                "part", F.expr(f"{n_partitions} + (n_ends - 1) DIV {2 * max_cells}")
            )
        )
    return Lookup.build(
        union_all(assignments).select(*LEVEL_KEY, "n", "part"), *LEVEL_KEY
    )


def _peel_partitions(fringe: PeelingState) -> Lookup:
    min_degree = fringe.min_partners
    levels = fringe.levels.rows
    pairs = _build_side_lookup(fringe.levels, "user_id", "part AS user_part").attach(
        fringe.links.pairs, "inner", NO_SKEW
    )
    cogrouped = levels.groupBy(F.col("part")).cogroup(pairs.groupBy(F.col("user_part")))
    removed = cogrouped.applyInArrow(
        lambda left, right: _peel_partition(left, right, min_degree),
        levels.select(*LEVEL_KEY).schema,
    )
    return Lookup.build(removed, *LEVEL_KEY)


def _peel_partition(levels: pa.Table, pairs: pa.Table, min_degree: int) -> pa.Table:
    """Return the levels removed from one partition, assuming that all neighbours in other partitions remain."""
    levels = levels.sort_by("is_movie")
    ids = levels["level_id"]
    n_users = levels.num_rows - np.count_nonzero(levels["is_movie"])
    user_idx = pc.index_in(pairs["user_id"], ids[:n_users])
    movie_idx = pc.index_in(pairs["movie_id"], ids[n_users:])
    user_idx = user_idx.filter(movie_idx.is_valid()).to_numpy()
    movie_idx = movie_idx.drop_null().to_numpy() + n_users
    sources = np.append(user_idx, movie_idx)
    adjacency = np.append(movie_idx, user_idx)[np.argsort(sources)]
    edge_counts = np.bincount(sources, minlength=levels.num_rows)
    end_offsets = np.cumsum(edge_counts)
    degrees = levels["n"].to_numpy().copy()

    is_removed = degrees < min_degree
    frontier = np.flatnonzero(is_removed)
    while len(frontier):
        neighbours = adjacency[
            np.repeat(
                end_offsets[frontier] - np.cumsum(edge_counts[frontier]),
                edge_counts[frontier],
            )
            + np.arange(edge_counts[frontier].sum())
        ]
        np.subtract.at(degrees, neighbours, 1)
        frontier = np.unique(
            neighbours[(degrees[neighbours] < min_degree) & ~is_removed[neighbours]]
        )
        is_removed[frontier] = True
    return levels.select(LEVEL_KEY).filter(is_removed)


def _build_side_lookup(levels: Lookup, key: str, *columns: str) -> Lookup:
    """Return a lookup of either the users or the movies in ``levels``, keyed by ``user_id`` or ``movie_id``.

    One side may be small enough to broadcast even when both together are not, so its size is then remeasured.
    """
    side_levels = levels.where(f"is_movie = {key == 'movie_id'}")
    lookup = replace(side_levels, keys=("level_id",)).select(*columns).keyed_as(key)
    return lookup if lookup.is_broadcast else Lookup.measure(lookup.rows, key)


def _filter_by_levels(df: DataFrame, levels: Lookup, skew: SkewProfile) -> DataFrame:
    for key in PAIR_KEY:
        df = _build_side_lookup(levels, key).attach(df, "left_semi", skew)
    return df
