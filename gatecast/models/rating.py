"""Rate providers that forecast different groups by separating skill from group difficulty.

A provider's score in a group is modelled as the global mean plus a group effect and a provider
effect. A ridge penalty of 1 shrinks effects with few observations towards zero.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.domain import GROUP_PROVIDER
from gatecast.operators.joins import skew_join, join_copartitioned
from gatecast.operators.linear import solve_conjugate_gradient
from gatecast.sources.workspace import materialize


def score_group_providers(forecast_pairs: DataFrame) -> DataFrame:
    """Compute absolute error as a fraction of production per group and provider, capped at 1."""
    return (
        forecast_pairs.groupBy(*GROUP_PROVIDER)
        .agg(
            F.sum(F.abs("error_kwh")).alias("error"),
            F.sum(F.abs("v_metered")).alias("volume"),
        )
        .where("volume > 0")
        .selectExpr(*GROUP_PROVIDER, "least(error / volume, 1) AS score")
    )


def fit_adjusted_ratings(scores: DataFrame) -> DataFrame:
    """Rate each group and provider as the global mean score plus its effect. Lower is better.

    Given the provider effects, a group effect is the regularized mean of the residuals.
    Substituting it gives a linear system in the provider effects alone, which is solved over the
    group-provider edges without a self-join on the providers of a group.
    """
    scores = materialize(scores, "scores")
    global_mean = scores.agg(F.avg("score")).first()[0] or 0.0
    edges = scores.withColumn("score", F.col("score") - global_mean)

    def sum_group_effects(edge_values: DataFrame, value_sql: str) -> DataFrame:
        """Fit group effects to a per-edge value and sum them over each provider's groups."""
        effects = _group_effects(edge_values, value_sql).select("id_fg", "effect")
        return (
            skew_join(edges, effects, ["id_fg"])
            .groupBy("id_pr")
            .agg(
                F.count("*").alias("n_links"),
                F.sum("score").alias("total"),
                F.sum("effect").alias("absorbed"),
            )
        )

    def apply_matrix(providers: DataFrame) -> DataFrame:
        effect_sums = sum_group_effects(
            skew_join(edges, providers, ["id_pr"]), "direction"
        )
        joined = join_copartitioned(
            [providers, effect_sums.select("id_pr", "absorbed")], ["id_pr"], "inner"
        )
        return joined.selectExpr(
            *providers.columns, "scale * direction - absorbed AS image"
        )

    equations = sum_group_effects(edges, "score").selectExpr(
        "id_pr", "n_links", "n_links + 1 AS scale", "total - absorbed AS target"
    )
    providers = solve_conjugate_gradient(
        materialize(equations, "equations"), apply_matrix
    )
    groups = _group_effects(skew_join(edges, providers, ["id_pr"]), "score - solution")

    members = groups.selectExpr(
        "'group' AS side", "id_fg AS member_id", "n_links", "effect"
    ).union(providers.selectExpr("'provider'", "id_pr", "n_links", "solution"))
    return members.withColumn("rating", F.col("effect") + global_mean).drop("effect")


def _group_effects(edges: DataFrame, value_sql: str) -> DataFrame:
    return edges.groupBy("id_fg").agg(
        F.count("*").alias("n_links"),
        F.expr(f"sum({value_sql}) / (count(*) + 1) AS effect"),
    )
