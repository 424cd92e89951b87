"""Connected components of the bipartite user-movie rating graph."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfit.operators.joins import Lookup
from starfit.operators.skew import SkewProfile
from starfit.runtime import materialize, union_all

# Low ids are the hubs of the movie graph, so the first steps merge towards them. Later steps use a
# random order, which shrinks any graph, long chains included, by a constant factor on average.
ID_ORDERED_STEPS = 3


def summarize_rating_components(ratings: DataFrame) -> DataFrame:
    """Return ``component_id, n_movies, n_users, n_ratings`` for each connected component.

    The component id is its lowest movie id. Each user is first contracted into their lowest movie id,
    so the component search runs on a movie-only graph.
    """
    anchors = Lookup.build(
        ratings.groupBy("user_id").agg(F.min("movie_id").alias("anchor")), "user_id"
    )
    edges = (
        anchors.attach(ratings, "inner")
        .groupBy("anchor", "movie_id")
        .agg(F.count("*").alias("n_ratings"))
    )
    edges = materialize(edges)
    labels = connected_components(edges.selectExpr("anchor AS a", "movie_id AS b"))

    partial_counts = union_all(
        [
            edges.drop("anchor"),
            anchors.rows.selectExpr("anchor AS movie_id", "1L AS n_users"),
        ]
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("n_users", "n_ratings")]
    movie_counts = partial_counts.groupBy(F.col("movie_id").alias("vertex")).agg(
        *agg_exprs
    )
    return (
        movie_counts.join(labels, "vertex", "left")
        .groupBy(F.coalesce("label", "vertex").alias("label"))
        .agg(
            F.min("vertex").alias("component_id"),
            F.count("*").alias("n_movies"),
            *agg_exprs,
        )
        .drop("label")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``vertex, label`` for the endpoints of edges ``a, b``, labelling each component by one of its vertices.

    Each step contracts every vertex into the first-ranked vertex of its closed neighbourhood, until no
    edges remain (Boegeholz, Brand and Todor, "In-Database Connected Component Analysis", 2020). The
    number of steps is logarithmic in the graph size. Vertices with only self-loops are omitted.
    """
    *earlier_steps, labels = _compute_merge_steps(edges)
    for mapping in reversed(earlier_steps):
        final_labels = labels.select("label AS final").keyed_as("label")
        composed = final_labels.attach(mapping.rows).selectExpr(
            "vertex", "coalesce(final, label) AS label"
        )
        labels = Lookup.build(composed, "vertex")
    return labels.rows


def compute_merge_paths(edges: DataFrame) -> DataFrame:
    """Return ``vertex, path``: the labels that :func:`connected_components` merges a vertex into, in reverse order.

    Vertices that merge early are close in the graph, so sorting by ``path`` preserves locality.
    """
    *earlier_steps, last_step = _compute_merge_steps(edges)
    paths = Lookup.build(
        last_step.rows.selectExpr("vertex", "array(label) AS path"), "vertex"
    )
    for mapping in reversed(earlier_steps):
        path_sql = "concat(coalesce(path, array()), array(label)) AS path"
        paths = Lookup.build(
            paths.keyed_as("label").attach(mapping.rows).selectExpr("vertex", path_sql),
            "vertex",
        )
    return paths.rows


def _compute_merge_steps(edges: DataFrame) -> list[Lookup]:
    """Return the ``vertex, label`` mapping of each contraction step, or one empty mapping if there are no edges."""
    edges = edges.where("a != b")
    mappings = []
    for step in count():
        priority = "other" if step < ID_ORDERED_STEPS else f"xxhash64(other, {step})"
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (vertex, other)"
        )
        mapping = Lookup.build(
            neighbours.groupBy("vertex").agg(
                F.expr(f"min_by(other, {priority}) AS label")
            ),
            "vertex",
        )
        if mapping.n_rows == 0:
            return mappings or [mapping]
        mappings.append(mapping)
        skew = SkewProfile(edges)
        for endpoint in ("a", "b"):
            edges = (
                mapping.keyed_as(endpoint)
                .attach(edges, "inner", skew)
                .drop(endpoint)
                .withColumnRenamed("label", endpoint)
            )
        edges = materialize(
            edges.where("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
