"""Similarity join for dense clusters of sets, such as templated pages, using each set's difference from the centre.

For a threshold ``t = p / q``, a member that is missing ``m`` of the centre's ``c`` shingles and has ``e`` extra ones
has an *excess* of ``2 * (q * m + p * e) - (q - p) * c``. Two members that share ``o`` differences match if and only
if ``2 * (p + q) * o`` is at least the sum of their excesses, so the full sets are never shuffled:

- A pair whose excesses sum to 0 or less matches without comparison. Edges to the member with minimum excess, the
  *hub*, preserve the connectivity of all such pairs, and a region that the hub fully connects needs no more work.
- Any other match requires shared differences, so differences unique to one member are dropped.
- A matching pair shares one of its rarest differences (prefix filtering; Xiao et al., 2008), which is used to
  repartition large regions.

Remaining pairs are compared in tiles of bounded size. Members of the same *clique* need no comparison.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfit.llm import voronoi
from starfit.llm.arrays import release_memory
from starfit.operators.joins import Lookup
from starfit.runtime import materialize, union_all

# Approximate maximum number of members per block, no matter how few differences they have.
MEMBERS_PER_BLOCK = 2**12
PAIRS_PER_STEP = 2**20

# Shuffle cost of a member's other columns, expressed as an equivalent number of differences.
ROW_COST = 8

# A region's first split may increase its shuffle cost by up to this factor. Later splits must reduce it.
INITIAL_GROWTH_LIMIT = 32

TILE_KEY = ["region", "i", "j"]
LINK_SCHEMA = "key long, root long, n_links long"


def diff_from_centre(
    sets: voronoi.Sets, centre: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, pa.ListArray]:
    """Return each set's excess and its symmetric difference with the centre."""
    differences = [
        np.setxor1d(shingles, centre, assume_unique=True).view(np.int64)
        for shingles in sets
    ]
    sizes, n_different = (
        np.array(list(map(len, arrays))) for arrays in (sets, differences)
    )
    n_missing = (n_different + len(centre) - sizes) // 2
    p, q = threshold.as_integer_ratio()
    excess = 2 * (q * n_missing + p * (n_different - n_missing)) - (q - p) * len(centre)
    return excess, pa.array(differences, pa.list_(pa.int64()))


def connect_crowds(
    members: DataFrame, threshold: Fraction, task_shingles: int
) -> DataFrame:
    """Return ``key, root`` edges that preserve the connected components formed by the matches of ``home`` members.

    ``members`` must have the columns ``region, key, home, excess, differences`` and should be cheap to rescan.
    """
    overlap_coeff = sum(threshold.as_integer_ratio())
    # Non-home members are compared with each other in other regions, so they start in a single clique.
    clique_expr = "IF(home, array(key), array()) AS clique"
    members = members.selectExpr(
        "region", "key", "excess", "differences", "true AS leads", clique_expr
    )
    edges, tile_inputs = [], []
    for depth in count():
        members, hub_edges, n_unresolved = _link_to_hubs(members)
        edges.append(hub_edges)
        if not n_unresolved:
            break
        members = _keep_shared_differences(members) if depth == 0 else members
        members = materialize(
            members.where(
                f"{2 * overlap_coeff}L * size(differences) >= greatest(excess + least, 1)"
            )
        )
        weighted = _add_weight(
            members.withColumn("size", F.size("differences")), task_shingles
        )
        regions, (n_large,) = Lookup.build_with_totals(
            _plan_open_regions(weighted, task_shingles, "region"),
            ["region"],
            ["count_if(n_blocks > 1)"],
        )
        weighted = regions.attach(weighted, "left_semi")
        if not n_large:
            tile_inputs.append(weighted)
            break
        prefix_rows = _explode_prefix_differences(
            regions.where("n_blocks > 1").attach(members, "left_semi"), overlap_coeff
        )
        regions_to_split = _select_regions_to_split(
            regions, prefix_rows, task_shingles, 1 if depth else INITIAL_GROWTH_LIMIT
        )
        tile_inputs.append(regions_to_split.attach(weighted, "left_anti"))
        if not regions_to_split.n_rows:
            break
        members = regions_to_split.attach(prefix_rows, "left_semi").withColumn(
            "region", F.xxhash64("region", "difference")
        )
        members = materialize(members.drop("difference", "size"))
    return union_all(
        [*edges, _join_tiles(union_all(tile_inputs), overlap_coeff, task_shingles)]
        if tile_inputs
        else edges
    )


def count_in_crowds(
    members: DataFrame, threshold: Fraction, task_shingles: int
) -> DataFrame:
    """Like :func:`connect_crowds`, but each home member's ``n_links`` sum to the total ``copies`` of its matches.

    Pairs that share an entry in ``earlier`` are not counted. The core consists of the members with no positive
    excess and no earlier regions; every pair not entirely within the core is compared.
    """
    members = members.withColumn("core", F.expr("excess <= 0 AND size(earlier) = 0"))
    core_totals = (
        members.where("core")
        .groupBy("region")
        .agg(F.min("key").alias("root"), F.sum("copies").alias("n"))
    )
    core_members = Lookup.build(core_totals, "region").attach(
        members.where("core AND home").select("region", "key", "copies")
    )
    clique_expr = "IF(core OR size(earlier) > 0, slice(earlier, 1, 1), NULL) AS clique"
    columns = (
        "region",
        "key",
        "copies",
        "earlier",
        "core",
        "excess",
        "differences",
        "home AS leads",
        clique_expr,
    )
    members = materialize(_keep_shared_differences(members.selectExpr(*columns)))
    weighted = _add_weight(
        members.withColumn("size", F.size("differences")), task_shingles
    )
    tile_edges = _join_tiles(
        weighted,
        sum(threshold.as_integer_ratio()),
        task_shingles,
        "copies",
        "earlier",
        "core",
    )
    return tile_edges.union(core_members.selectExpr("key", "root", "n - copies"))


def _link_to_hubs(members: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Link members to their region's hub where no comparison is needed.

    Returns the members of unresolved (open) regions, the hub edges, and the number of unresolved regions.
    The added ``least`` column holds the minimum excess among the region's probe (``leads``) members.
    """
    hubs = members.groupBy("region").agg(
        F.expr(
            "min(struct(excess, key, IF(size(clique) = 0, array(key), clique) AS clique)) AS hub"
        ),
        F.expr("min(IF(leads, excess, NULL)) AS least"),
        F.expr(
            "any(leads) AND min(excess) + max(excess) > 0 AND min(clique) != max(clique) AS is_open"
        ),
    )
    hubs, (n_unresolved,) = Lookup.build_with_totals(
        hubs, ["region"], ["count_if(is_open)"]
    )
    members = hubs.attach(members, "inner")
    matches_hub = "excess + hub.excess <= 0"
    edges = members.where(f"{matches_hub} AND clique != hub.clique").selectExpr(
        "key", "hub.key AS root"
    )
    members = members.where("is_open").withColumn(
        "clique", F.expr(f"IF({matches_hub}, hub.clique, clique)")
    )
    return members.drop("hub", "is_open"), edges, n_unresolved


def _keep_shared_differences(members: DataFrame) -> DataFrame:
    """Keep only the differences shared with another member of the region, sorted from rarest to most frequent.

    Differences of similar frequency are ordered by hash, which spreads out the adjacent shingles of a single edit.
    """
    exploded = members.selectExpr("region", "key", "explode(differences) AS shingle")
    exploded = exploded.selectExpr(
        "region", "key", "xxhash64(region, shingle) AS difference"
    )
    shared = Lookup.build(
        exploded.groupBy("difference").count().where("count > 1"), "difference"
    ).attach(exploded, "inner")
    sorted_by_frequency = F.expr(
        "sort_array(collect_list(struct(floor(log(4, count)), difference))).difference AS shared"
    )
    shared_by_member = shared.groupBy("region", "key").agg(sorted_by_frequency)
    joined = members.drop("differences").join(
        shared_by_member.hint("merge"), ["region", "key"], "left"
    )
    return joined.withColumn("differences", F.expr("coalesce(shared, array())")).drop(
        "shared"
    )


def _add_weight(members: DataFrame, task_shingles: int) -> DataFrame:
    min_weight = task_shingles // MEMBERS_PER_BLOCK + 1
    return members.withColumn(
        "weight", F.expr(f"least(greatest(size, {min_weight}), {task_shingles})")
    )


def _plan_open_regions(members: DataFrame, task_shingles: int, *keys: str) -> DataFrame:
    """Estimate the block count, comparison ``work`` and tile shuffle ``cost`` of each region with pairs to compare."""
    n_blocks_expr = f"(sum(weight) DIV {task_shingles} + 1)"
    regions = members.groupBy(*keys).agg(
        F.expr(f"{n_blocks_expr} AS n_blocks"),
        F.expr("double(sum(weight)) * sum(IF(leads, weight, 0)) AS work"),
        F.expr(f"double(sum(size + {ROW_COST})) * {n_blocks_expr} AS cost"),
        F.expr("min(clique) != max(clique) AS is_open"),
    )
    return regions.where("is_open AND work > 0").drop("is_open")


def _explode_prefix_differences(members: DataFrame, overlap_coeff: int) -> DataFrame:
    """Emit one row per ``difference`` in a member's prefix, keeping only the differences that follow it.

    The prefix holds every difference that could be the first one shared with a match. In each pair, the member
    with lower excess is the probe (``leads``). Its own excess gives a tighter lower bound on the required overlap,
    so it probes in only some of the rows emitted for it.
    """
    min_overlap = f"greatest((excess + least + {2 * overlap_coeff - 1}) DIV {2 * overlap_coeff}, 1)"
    prefix_expr = f"posexplode(slice(differences, 1, int(size(differences) - {min_overlap} + 1))) AS (n_skipped, difference)"
    prefix_rows = members.selectExpr("*", prefix_expr).withColumn(
        "size", F.expr("size(differences) - n_skipped - 1")
    )
    return prefix_rows.selectExpr(
        "region",
        "key",
        f"excess - {overlap_coeff} AS excess",
        "slice(differences, n_skipped + 2, size) AS differences",
        f"leads AND {overlap_coeff}L * (size + 1) >= excess AS leads",
        "clique",
        "difference",
        "size",
    )


def _select_regions_to_split(
    regions: Lookup, prefix_rows: DataFrame, task_shingles: int, growth_limit: int
) -> Lookup:
    split_plan = _plan_open_regions(
        _add_weight(prefix_rows, task_shingles), task_shingles, "region", "difference"
    ).groupBy("region")
    split_plan = split_plan.agg(
        F.sum("work").alias("work_left"), F.sum("cost").alias("cost_after")
    )
    candidates = regions.rows.where("n_blocks > 1").join(split_plan, "region", "left")
    should_split = f"work_left IS NULL OR (work_left < work AND cost_after < {growth_limit} * cost)"
    return Lookup.build(candidates.where(should_split).select("region"), "region")


def _tiles(members: DataFrame, task_shingles: int) -> DataFrame:
    """Hash-partition members into blocks and replicate each member to the tiles ``i <= j`` that involve its ``block``.

    In a multi-block region, the clique with the largest weight gets dedicated blocks, paired only with the other blocks.
    """
    clique_weights = members.groupBy("region", "clique").agg(
        F.sum("weight").alias("load")
    )
    clique_load_expr = "IF(clique IS NULL, 0, load)"
    layout = clique_weights.groupBy("region").agg(
        F.expr(f"max(struct({clique_load_expr}, clique)).clique AS bulk"),
        F.expr(f"ceil(max({clique_load_expr}) / {task_shingles}) AS n_bulk"),
        F.expr(
            f"ceil((sum(load) - max({clique_load_expr})) / {task_shingles}) AS n_rest"
        ),
        F.expr(f"sum(load) > {task_shingles} AS is_large"),
    )
    block_expr = "IF(clique = bulk, n_rest + pmod(xxhash64(key), n_bulk), pmod(xxhash64(key), n_rest)) AS block"
    return (
        Lookup.build(layout.where("is_large"), "region")
        .attach(members)
        .fillna({"n_bulk": 0, "n_rest": 1})
        .where("n_rest > 0")
        .selectExpr(
            "*",
            block_expr,
            "explode(sequence(0L, n_rest + IF(clique = bulk, 0, n_bulk) - 1)) AS other",
        )
        .selectExpr(
            *members.columns,
            "block",
            "least(block, other) AS i",
            "greatest(block, other) AS j",
        )
    )


def _join_tiles(
    members: DataFrame, overlap_coeff: int, task_shingles: int, *count_columns: str
) -> DataFrame:
    tiles = _tiles(members, task_shingles).select(
        *TILE_KEY, "block", "key", "leads", "excess", "differences", *count_columns
    )
    return tiles.groupBy(*TILE_KEY).applyInArrow(
        lambda tile: _join_tile(tile, overlap_coeff, bool(count_columns)), LINK_SCHEMA
    )


def _join_tile(tile: pa.Table, overlap_coeff: int, with_counts: bool) -> pa.Table:
    tile = tile.sort_by("key")
    keys, blocks, is_probe, excess, differences = (
        tile[name].to_numpy()
        for name in ("key", "block", "leads", "excess", "differences")
    )
    i, j = tile["i"][0].as_py(), tile["j"][0].as_py()
    roots = np.arange(len(keys))
    n_links = np.zeros(len(keys), np.int64)
    for probe_block, target_block in {(i, j), (j, i)}:
        probes, targets = np.flatnonzero(
            is_probe & (blocks == probe_block)
        ), np.flatnonzero(blocks == target_block)
        n_steps = min(len(probes), -(-len(probes) * len(targets) // PAIRS_PER_STEP))
        for batch in (probes[step::n_steps] for step in range(n_steps)):
            is_match = (
                2
                * overlap_coeff
                * voronoi.compute_overlap_sizes(differences, batch, targets)[0]
                >= excess[batch, None] + excess[targets]
            )
            if with_counts:
                copies, earlier_regions, is_core = (
                    tile[name].to_numpy() for name in ("copies", "earlier", "core")
                )
                is_match &= (batch[:, None] != targets) & ~(
                    is_core[batch, None] & is_core[targets]
                )
                n_links[batch] += (
                    is_match
                    & (
                        voronoi.compute_overlap_sizes(earlier_regions, batch, targets)[
                            0
                        ]
                        == 0
                    )
                ) @ copies[targets]
            rows, columns = np.nonzero(
                is_match & (roots[batch, None] != roots[targets])
            )
            roots = voronoi.connected_components(
                len(keys), roots[batch[rows]], roots[targets[columns]]
            )[roots]
    if len(keys) > MEMBERS_PER_BLOCK // 16:
        release_memory()
    edges = pa.table({"key": keys, "root": keys[roots], "n_links": n_links})
    return edges.filter((n_links > 0) | (keys[roots] != keys))
