"""Solve a large sparse linear system whose unknowns are the rows of a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.functions.measures import sum_or_zero
from gatecast.sources.workspace import materialize

_DOT_PRODUCTS = {
    "squared_residual": "residual * residual",
    "curvature": "direction * image",
    "residuals": "residual * residual / scale",
    "mixed": "residual * image / scale",
    "images": "image * image / scale",
}


def solve_conjugate_gradient(
    equations: DataFrame,
    apply_matrix: Callable[[DataFrame], DataFrame],
    tolerance: float = 1e-9,
    max_passes: int = 1000,
) -> DataFrame:
    """Solve a symmetric positive definite system, adding a `solution` column to `equations`.

    Each equation has a right-hand side `target` and a positive preconditioner `scale` that
    approximates its diagonal entry. `apply_matrix` multiplies the `direction` column by the matrix
    and adds the result as `image`. Each iteration materializes its vectors and collects five dot
    products. The solver stops when the residual's L2 norm is at most `tolerance`.
    """
    aggs = [
        sum_or_zero(F.expr(product)).alias(name)
        for name, product in _DOT_PRODUCTS.items()
    ]
    state = equations.selectExpr(
        "*", "0D AS solution", "target AS residual", "target / scale AS direction"
    )
    for _ in range(max_passes):
        state = materialize(apply_matrix(state), "gradients")
        sums = state.agg(*aggs).first()
        if sums.squared_residual <= tolerance**2:
            return state.select(*equations.columns, "solution")

        step_size = sums.residuals / sums.curvature
        # Derive the next residual dot product from the current sums to save a job per iteration.
        next_residuals = (
            sums.residuals - 2 * step_size * sums.mixed + step_size**2 * sums.images
        )
        momentum = max(next_residuals, 0.0) / sums.residuals
        residual = F.col("residual") - step_size * F.col("image")
        state = state.select(
            *equations.columns,
            (F.col("solution") + step_size * F.col("direction")).alias("solution"),
            residual.alias("residual"),
            (residual / F.col("scale") + momentum * F.col("direction")).alias(
                "direction"
            ),
        )
    raise ArithmeticError(f"no solution within {tolerance} after {max_passes} passes")
