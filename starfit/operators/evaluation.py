"""Model evaluation metrics, computed over DataFrames that hold both the rating and its prediction."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfit.functions.ratings import clip_prediction
from starfit.functions.seeded import seeded_bucket
from starfit.functions.sql_text import array_sql
from starfit.functions.statistics import round_for_report, rmse, standard_error
from starfit.operators.joins import Lookup
from starfit.operators.ranking import top_k_per_group
from starfit.operators.splits import number_duplicates
from starfit.runtime import materialize, union_all

# Critical z-value for a two-sided test at the 5% significance level.
SIGNIFICANCE_Z = 1.96

BOOTSTRAP_RESAMPLES = 500
BOOTSTRAP_BUCKETS = 4096
BOOTSTRAP_INTERVAL = (0.025, 0.975)


def error(prediction: Column | str = "pred", label_col: str = "rating") -> Column:
    """Return the residual: the label minus the prediction."""
    return F.col(label_col) - (
        F.col(prediction) if isinstance(prediction, str) else prediction
    )


def union_train_and_holdout(train_df: DataFrame, holdout_df: DataFrame) -> DataFrame:
    """Union both sets with an ``is_held`` flag, so that they can be processed in a single pass."""
    return train_df.selectExpr("*", "false AS is_held").unionByName(
        holdout_df.selectExpr("*", "true AS is_held")
    )


def aggregate_metrics_by_model(
    df: DataFrame, metrics_by_model: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Return one row per ``model`` with its named metrics, all computed in a single pass."""
    metric_structs = (
        F.struct(
            F.lit(model).alias("model"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        for model, metrics in metrics_by_model.items()
    )
    return df.agg(F.array(*metric_structs).alias("records")).select(F.inline("records"))


def rmse_by_model(
    df: DataFrame,
    prediction_cols: Mapping[str, str],
    label_col: str = "rating",
    strict: bool = False,
) -> DataFrame:
    """Return ``model, n_scored, n_unscored, rmse`` for each model's prediction column.

    The RMSE covers the rows that have a prediction. If ``strict``, any missing prediction makes it
    null instead, so that a model cannot look better by skipping the hard cases.
    """

    def build_metrics(prediction_col: str) -> dict[str, Column]:
        residual = error(prediction_col, label_col)
        n_unscored = F.count_if(residual.isNull())
        rmse_expr = (
            F.when(n_unscored == 0, rmse(residual)) if strict else rmse(residual)
        )
        return {
            "n_scored": F.count(residual),
            "n_unscored": n_unscored,
            "rmse": rmse_expr,
        }

    return aggregate_metrics_by_model(
        df,
        {
            model: build_metrics(prediction_col)
            for model, prediction_col in prediction_cols.items()
        },
    )


def support_band(factor: str) -> str:
    """Return SQL that rounds ``n_<factor>`` down to a power of two."""
    return f"shiftleft(1L, length(bin(n_{factor})) - 1)"


def error_by_support(
    scored_df: DataFrame, factors: Sequence[str], prediction_cols: Mapping[str, str]
) -> DataFrame:
    """Return ``factor, band, n_scored`` and one named RMSE per prediction; ``band`` is the :func:`support_band`."""
    band_structs = (
        f"struct('{name}' AS factor, {support_band(name)} AS band)" for name in factors
    )
    rmse_exprs = (
        rmse(error(prediction_col)).alias(name)
        for name, prediction_col in prediction_cols.items()
    )
    banded_df = scored_df.selectExpr("*", f"inline({array_sql(band_structs)})")
    return banded_df.groupBy("factor", "band").agg(
        F.count("*").alias("n_scored"), *rmse_exprs
    )


def error_by_novelty(predictions_df: DataFrame, mean: float | None) -> DataFrame:
    """Return ``segment, n_scored, rmse, rmse_mean_only`` per cold-start segment (unseen user, movie, both or neither)."""
    segment = F.expr("""CASE WHEN n_user IS NULL AND n_movie IS NULL THEN 'both_new'
                WHEN n_user IS NULL THEN 'new_user'
                WHEN n_movie IS NULL THEN 'new_movie'
                ELSE 'known' END AS segment""")
    return predictions_df.groupBy(segment).agg(
        F.count("*").alias("n_scored"),
        rmse(error()).alias("rmse"),
        rmse(error(F.lit(mean).cast("double"))).alias("rmse_mean_only"),
    )


def calibration(scored_df: DataFrame) -> DataFrame:
    """Compare predicted and actual ratings per half-star ``band`` of ``pred``, with clipped and unclipped RMSE."""
    return scored_df.groupBy(
        (F.floor(round_for_report("pred") * 2) / 2).alias("band")
    ).agg(
        F.count("*").alias("n_scored"),
        F.avg("pred").alias("avg_pred"),
        F.avg("rating").alias("avg_rating"),
        rmse(error()).alias("rmse"),
        rmse(error(clip_prediction(F.col("pred")))).alias("rmse_clipped"),
    )


def paired_significance_test(
    scored_df: DataFrame, baseline_col: str, prediction_cols: Mapping[str, str]
) -> DataFrame:
    """Run a paired z-test per model on the mean reduction in squared error relative to ``baseline_col``."""

    def build_metrics(prediction_col: str) -> dict[str, Column]:
        gain = error(baseline_col) ** 2 - error(prediction_col) ** 2
        return {
            "n_scored": F.count(gain),
            "avg_gain": F.avg(gain),
            "se_gain": standard_error(gain),
        }

    gains_df = aggregate_metrics_by_model(
        scored_df,
        {
            model: build_metrics(prediction_col)
            for model, prediction_col in prediction_cols.items()
        },
    )
    return gains_df.selectExpr(
        "*",
        f"coalesce(avg_gain > {SIGNIFICANCE_Z}D * se_gain, false) AS is_significant",
    )


def bootstrap_rmse(
    scored_df: DataFrame, seed: int, n_resamples: int = BOOTSTRAP_RESAMPLES
) -> DataFrame:
    """Return one row: ``n_scored``, the exact ``rmse`` and its 95% confidence interval ``rmse_low`` to ``rmse_high``.

    Rows are randomly assigned to a fixed number of buckets, and whole buckets are resampled with
    replacement (Chamandy et al., "Estimating Uncertainty for Massive Data Streams", 2012). This has the
    same variance as resampling individual rows, but reads each row once instead of once per resample.
    """
    numbered_df = number_duplicates(
        scored_df.select("user_id", "movie_id", "rating", "pred")
    )
    bucket = seeded_bucket(
        [name for name in numbered_df.columns if name != "pred"],
        BOOTSTRAP_BUCKETS,
        seed,
    )
    totals_df = numbered_df.groupBy(bucket.alias("bucket")).agg(
        F.count("*").alias("n"), F.sum(error() ** 2).alias("squares")
    )
    bucket_lookup = Lookup.build(totals_df, "bucket")

    draws_df = scored_df.sparkSession.range(n_resamples * BOOTSTRAP_BUCKETS).select(
        F.expr(f"id DIV {BOOTSTRAP_BUCKETS} AS resample"),
        seeded_bucket(["id"], BOOTSTRAP_BUCKETS, seed).alias("bucket"),
    )
    # Include the original buckets under a null resample ID to get the exact count and RMSE.
    resamples_df = (
        union_all([bucket_lookup.attach(draws_df, "inner"), bucket_lookup.rows])
        .groupBy("resample")
        .agg(F.expr("sum(n) AS n"), F.expr("sqrt(sum(squares) / sum(n)) AS value"))
    )
    lower_quantile, upper_quantile = BOOTSTRAP_INTERVAL
    return resamples_df.selectExpr(
        "coalesce(max(n) FILTER (WHERE resample IS NULL), 0) AS n_scored",
        "max(value) FILTER (WHERE resample IS NULL) AS rmse",
        f"percentile(value, {lower_quantile}) FILTER (WHERE resample IS NOT NULL) AS rmse_low",
        f"percentile(value, {upper_quantile}) FILTER (WHERE resample IS NOT NULL) AS rmse_high",
    )


def ranking_quality(scored_df: DataFrame, k: int) -> DataFrame:
    """Return ``user_id, n_movies, dcg, ndcg`` at cutoff ``k`` for users with at least two scored movies."""
    items_df = materialize(
        scored_df.groupBy("user_id", "movie_id").agg(
            F.avg("rating").alias("gain"), round_for_report(F.max("pred")).alias("pred")
        )
    )

    def compute_discounted_gains(order_col: str, output_col: str) -> DataFrame:
        top_k_df = top_k_per_group(
            items_df, ["user_id"], [F.desc(order_col), "movie_id"], k
        )
        return top_k_df.selectExpr("user_id", f"gain / log2(place + 1) AS {output_col}")

    counts_df = items_df.selectExpr("user_id", "1L AS n_movies")
    terms_df = union_all(
        [
            counts_df,
            compute_discounted_gains("pred", "dcg"),
            compute_discounted_gains("gain", "ideal"),
        ]
    )
    user_totals_df = terms_df.groupBy("user_id").agg(
        *(F.sum(name).alias(name) for name in ("n_movies", "dcg", "ideal"))
    )
    return user_totals_df.where("n_movies >= 2").selectExpr(
        "user_id", "n_movies", "dcg", "least(dcg / ideal, 1D) AS ndcg"
    )


def hit_rates(
    recommendations_df: DataFrame, liked_df: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """Return ``k, n_users, avg_precision, avg_recall, hit_rate`` for ranked recommendations at each cutoff.

    ``liked_df`` must hold distinct user-movie pairs. Only users with both recommendations and a liked movie count.
    """
    recommended_users_df = recommendations_df.where("place = 1").select("user_id")
    user_hits_df = (
        liked_df.join(
            recommendations_df.select("user_id", "movie_id", "place"),
            ["user_id", "movie_id"],
            "left",
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_liked"),
            *(F.expr(f"count_if(place <= {k}) AS hits_{k}") for k in cutoffs),
        )
        .join(recommended_users_df, "user_id", "left_semi")
    )
    metrics_sql = array_sql(
        f"""struct({k} AS k, count(*) AS n_users, avg(hits_{k} / {k}) AS avg_precision,
                   avg(hits_{k} / n_liked) AS avg_recall, avg(double(hits_{k} > 0)) AS hit_rate)"""
        for k in cutoffs
    )
    return user_hits_df.selectExpr(f"{metrics_sql} AS records").select(
        F.inline("records")
    )
