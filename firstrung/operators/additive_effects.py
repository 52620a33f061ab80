"""Ridge regression on high-cardinality categorical factors, using the conjugate gradient method.

MLlib keeps all coefficients on the driver and broadcasts them to every task, which rules out
factors whose cardinality grows with the data. Here they stay in a DataFrame with one row per
*level* (distinct factor value). The input is scanned once to count pairwise level co-occurrences.
Each iteration joins the levels to these counts by numeric id and collects only four aggregates per
factor. Broadcast joins must be avoided, as they would collect the levels on every iteration.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    create_map,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
)

from firstrung.operators.joins import lookup_join
from firstrung.sinks.scratch import materialize, workspace

INTERCEPT = "intercept"
MAX_STEPS = 1_000
# The solver identifies factors by their 1-based position.
_INTERCEPT_FACTOR = 1


class ConvergenceError(ArithmeticError):
    """Raised when the effects do not converge to the tolerance within the iteration limit."""


def additive_effects(
    df: DataFrame,
    factors: Mapping[str, Column],
    target: Column,
    tolerance: float = 0.01,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Model `target` as an intercept plus one effect from each of the named factors.

    Minimises the squared error with an L2 penalty on all effects except the intercept. Iterates
    until the residual guarantees that every effect is within `tolerance` of the exact solution.

    Returns `factor`, `factor_value`, `rows`, `raw_mean` and `effect` for each observed value,
    including null, and for the factor 'intercept'. Rows with a null target are ignored, and empty
    input produces empty output.
    """
    if INTERCEPT in factors:
        raise ValueError(f"a factor cannot be named {INTERCEPT}")
    with workspace(df.sparkSession) as store:
        cooccurrences = store(
            _aggregate_cooccurrences(df, {INTERCEPT: lit(None), **factors}, target)
        )
        levels = cooccurrences.filter(col("level") == col("other")).drop("other")
        levels = store(levels.withColumn("number", monotonically_increasing_id()))
        factor_index = array_position(lit([INTERCEPT, *factors]), col("level.factor"))
        indexed_levels = levels.withColumns(
            {"level": col("number"), "factor": factor_index}
        ).drop("number")
        # The penalty bounds each effect's error by the residual norm times this divisor.
        max_residual = tolerance / (len(factors) + 2)
        solution = _solve(
            indexed_levels,
            store(_index_cooccurrences(cooccurrences, levels)),
            max_residual,
            max_steps,
            store,
        )
        effects = solution.select(col("level").alias("number"), "effect").hint(
            "shuffle_hash"
        )
        level_effects = levels.join(effects, "number")
        raw_mean = (col("total") / col("rows")).alias("raw_mean")
        return materialize(level_effects.select("level.*", "rows", raw_mean, "effect"))


def _aggregate_cooccurrences(
    df: DataFrame, factors: Mapping[str, Column], target: Column
) -> DataFrame:
    """Compute the row count (`rows`) and target sum (`total`) per (`level`, `other`) pair."""
    levels = (
        struct(lit(name).alias("factor"), value.cast("string").alias("factor_value"))
        for name, value in factors.items()
    )
    return (
        df.filter(target.isNotNull())
        .groupBy(array(*levels).alias("levels"))
        .agg(count("*").alias("rows"), F.sum(target.cast("double")).alias("total"))
        .withColumn("level", explode("levels"))
        .withColumn("other", explode("levels"))
        .groupBy("level", "other")
        .agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))
    )


def _index_cooccurrences(cooccurrences: DataFrame, levels: DataFrame) -> DataFrame:
    """Replace the level names in each pair with numeric ids, which are cheaper to shuffle."""
    for join_key in ("level", "other"):
        level_ids = levels.select(col("level").alias(join_key), "number").hint(
            "shuffle_hash"
        )
        cooccurrences = lookup_join(cooccurrences, level_ids, join_key, "inner")
        cooccurrences = cooccurrences.drop(join_key).withColumnRenamed(
            "number", join_key
        )
    return cooccurrences.select("level", "other", "rows")


def _solve(
    levels: DataFrame,
    cooccurrences: DataFrame,
    max_residual: float,
    max_steps: int,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    residual, direction, response = map(col, ("residual", "direction", "response"))
    jacobi_step = residual / (col("rows") + _penalty())
    state = levels.withColumns(
        {"effect": lit(0.0), "direction": lit(0.0), "residual": col("total")}
    )
    prev_gain = float("inf")
    for _ in range(max_steps):
        sums = _sums_by_factor(state, jacobi_step)
        if sum(factor.squares for factor in sums) <= max_residual**2:
            return state
        shifts = _compute_factor_shifts(sums)
        gain = sum(
            factor.gain + shifts[factor.position] * factor.residual for factor in sums
        )
        shift_map = create_map(
            *(lit(part) for entry in shifts.items() for part in entry)
        )
        next_direction = (
            jacobi_step + shift_map[col("factor")] + gain / prev_gain * direction
        )
        state = store(
            _add_response(state.withColumn("direction", next_direction), cooccurrences)
        )

        (curvature,) = state.agg(F.sum(direction * response)).first()
        step_size, prev_gain = gain / curvature, gain
        effect = col("effect") + step_size * direction
        state = state.withColumns(
            {"effect": effect, "residual": residual - step_size * response}
        )
    raise ConvergenceError(f"the effects need more than {max_steps} steps")


def _sums_by_factor(state: DataFrame, jacobi_step: Column) -> list[Row]:
    residual = col("residual")
    sums = state.groupBy(col("factor").alias("position")).agg(
        count("*").alias("levels"),
        F.sum(residual).alias("residual"),
        F.sum(residual * residual).alias("squares"),
        F.sum(residual * jacobi_step).alias("gain"),
    )
    return sums.collect()


def _compute_factor_shifts(sums: Sequence[Row]) -> dict[int, float]:
    """Compute a uniform shift for each factor's levels, offset by an opposite intercept shift.

    These shifts change only the penalty, so per-level updates alone would converge very slowly.
    """
    (intercept_residual,) = (
        factor.residual for factor in sums if factor.position == _INTERCEPT_FACTOR
    )
    shifts = {
        factor.position: (factor.residual - intercept_residual) / factor.levels
        for factor in sums
    }
    return shifts | {_INTERCEPT_FACTOR: -sum(shifts.values())}


def _add_response(state: DataFrame, cooccurrences: DataFrame) -> DataFrame:
    """Add `response`: each level's residual decrease per unit step along the search direction."""
    directions = state.select(col("level").alias("other"), "direction").hint(
        "shuffle_hash"
    )
    data_terms = lookup_join(cooccurrences, directions, "other", "inner").select(
        "level", (col("rows") * col("direction")).alias("response")
    )
    penalty_terms = state.withColumn("response", _penalty() * col("direction"))
    sums = (F.sum(name).alias(name) for name in penalty_terms.drop("level").columns)
    return (
        penalty_terms.unionByName(data_terms, allowMissingColumns=True)
        .groupBy("level")
        .agg(*sums)
    )


def _penalty() -> Column:
    return (col("factor") != _INTERCEPT_FACTOR).cast("int")
