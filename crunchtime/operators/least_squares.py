"""Ridge regression over sparse tables, solved by conjugate gradients.

The normal equations are a table of matrix entries. Each step multiplies it by
a vector: a join on the term and a grouped sum. Spark broadcasts the vector
while it is small and shuffles both sides beyond. Only three sums per step
reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crunchtime.sources.workspace import written

MAX_STEPS = 1_000


def solve_normal_equations(matrix: DataFrame, right: DataFrame, tolerance: float, max_steps: int = MAX_STEPS) -> DataFrame:
    """(TERM, VALUE): the vector v with (W + diag(PENALTY)) v = B.

    `matrix` holds the entries (TERM, OTHER, W) of a symmetric matrix without
    negative eigenvalues, the diagonal included; `right` holds TERM, B and
    PENALTY, one row per term. Steps end once the norm of what is left of B is
    at most `tolerance`; a system that takes more than `max_steps` is an error.
    Every step writes its vector, so a lost executor repeats one step at most."""
    diagonal = matrix.where("TERM = OTHER").select("TERM", F.col("W").cast("double").alias("D"))
    start = right.join(diagonal, "TERM", "left").select("TERM", "PENALTY", F.col("B").cast("double").alias("REST"), (F.coalesce("D", F.lit(0.0)) + F.col("PENALTY")).alias("SCALE"))
    # A term that neither the data nor a penalty hold down stays 0.
    state = start.withColumns({"SCALE": F.when(F.col("SCALE") > 0, F.col("SCALE")).otherwise(1.0), "VALUE": F.lit(0.0)})
    state = state.withColumn("WAY", F.col("REST") / F.col("SCALE"))
    for _ in range(max_steps):
        ahead = matrix.join(state.select(F.col("TERM").alias("OTHER"), "WAY"), "OTHER").groupBy("TERM").agg(F.sum(F.col("W") * F.col("WAY")).alias("PUSH"))
        pushed = state.join(ahead, "TERM", "left").withColumn("PUSH", F.coalesce("PUSH", F.lit(0.0)) + F.col("PENALTY") * F.col("WAY"))
        state = written(pushed, "solver-step")
        rest, push, scale = F.col("REST"), F.col("PUSH"), F.col("SCALE")
        sums = state.agg(
            F.sum(rest * rest), F.sum(rest * rest / scale), F.sum(F.col("WAY") * push), F.sum(rest * push / scale), F.sum(push * push / scale)
        ).first()
        norm, weight, bend, cross, square = (x or 0.0 for x in sums)
        if math.sqrt(norm) <= tolerance:
            return state.select("TERM", "VALUE")
        length = weight / bend
        turn = (weight - 2 * length * cross + length * length * square) / weight
        state = state.select(
            "TERM", "PENALTY", "SCALE", (F.col("VALUE") + length * F.col("WAY")).alias("VALUE"), (rest - length * push).alias("REST"), "WAY"
        ).withColumn("WAY", F.col("REST") / F.col("SCALE") + turn * F.col("WAY"))
    raise RuntimeError(f"no solution within {max_steps} steps; the norm left is {math.sqrt(norm)}")
