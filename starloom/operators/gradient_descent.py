"""Matrix factorisation by stratified stochastic gradient descent (DSGD; Gemulla et al. 2011).

Users and items are partitioned into the same number of blocks, dividing the ratings into a square grid of cells. The
cells on a diagonal, a *stratum*, share no users or items, so processing them in parallel is equivalent to sequential
SGD. Each pass randomises the order of the strata and of the ratings within each cell.

Ratings are packed once and written partitioned by stratum. Vectors are shuffled as one row per block and never
replicated, so no parameter averaging is needed and task retries are deterministic. A hot item is spread over a whole
column of cells, each holding at most one of its ratings per user in the block.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.defaults import SEED, LEARNING_RATE
from starloom.kernels.descent import (
    CELL_SCHEMA,
    SIDES,
    STATE_SCHEMA,
    VECTORS_SCHEMA,
    SgdTasks,
    pack_cell,
)
from starloom.kernels.least_squares import Objective
from starloom.operators.blocks import by_block, task_capacity
from starloom.operators.factorisation import FactorSpec
from starloom.operators.matrix import MatrixShape, RatingMatrix
from starloom.operators.relational import with_row_index
from starloom.sources.scratch import RollingScratch, materialize

# Below this many ratings per cell, a finer grid is not worth the extra stages.
_MIN_RATINGS_PER_CELL = 250_000
_STRATA_PER_CHECKPOINT = 20


def count_grid_blocks(spark: SparkSession, shape: MatrixShape, width: int) -> int:
    """Return a block count that fits each cell's vectors and ratings in a task, raised to use idle cores."""
    capacity = task_capacity(spark)
    min_blocks = max(
        (shape.n_users + shape.n_items) * width / capacity,
        math.sqrt(4 * shape.n_ratings / capacity),
    )
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.isqrt(shape.n_ratings // _MIN_RATINGS_PER_CELL),
    )
    return max(2, math.ceil(min_blocks), parallelism)


class StratifiedDescent:
    """A DSGD training run. ``ids`` maps each ``side, id`` to its block (``home``) and index within it (``slot``)."""

    def __init__(
        self,
        matrix: RatingMatrix,
        specs: Sequence[FactorSpec],
        step: float = LEARNING_RATE,
        seed: int = SEED,
    ):
        if not step > 0:
            raise ValueError(f"the step must be positive, not {step}")
        objectives = tuple(
            Objective(spec.n_factors, spec.biased, spec.penalty) for spec in specs
        )
        self.specs = list(specs)
        self.mean_rating = float(matrix.shape.mean_rating)
        self.passes_done = 0
        self.descent = SgdTasks(objectives, float(step), self.mean_rating, seed)
        spark = matrix.lists.sparkSession
        width = len(specs) * (self.descent.n_factors + 2)
        self.n_blocks = count_grid_blocks(spark, matrix.shape, width)
        self.ids = _dealt(matrix, self.n_blocks)
        self._cells = _cells(matrix, self.ids, self.n_blocks)
        blocks = self.ids.groupBy("side", "home").agg(count("*").alias("n_ids"))
        self._state = blocks.withColumn("vectors", lit(None).cast("binary"))

    def strata(self, epochs: range) -> Iterator[tuple[int, int]]:
        """Yield ``(epoch, stratum)`` in training order. User block ``b`` is paired with item block ``b + stratum``."""
        for epoch in epochs:
            yield from (
                (epoch, stratum)
                for stratum in self.descent.shuffled(self.n_blocks, epoch).tolist()
            )

    def run_to(self, last_pass: int) -> "StratifiedDescent":
        """Train up to ``last_pass``, checkpointing the vectors every few strata to truncate the lineage."""
        state = self._state
        with RollingScratch(state.sparkSession) as scratch:
            for strata_batch in batched(
                self.strata(range(self.passes_done, last_pass)), _STRATA_PER_CHECKPOINT
            ):
                for epoch, stratum in strata_batch:
                    state = self._after_stratum(state, epoch, stratum)
                with scratch.step():
                    state = materialize(state, "vectors")
            self._state, self.passes_done = materialize(state, "vectors"), max(
                last_pass, self.passes_done
            )
        return self

    def vectors(self, side: str) -> DataFrame:
        """Return ``<side>_id, model_name, bias, features, n_ratings`` as of the last completed pass."""
        if not self.passes_done:
            raise ValueError("a fit needs at least one pass")
        tasks, model_structs = self.descent, []
        for model_index, spec in enumerate(self.specs):
            offset = model_index * (tasks.n_factors + 2)
            bias = when(
                lit(spec.biased),
                col("vector")[offset + tasks.n_factors + SIDES.index(side)],
            )
            features = (
                F.slice("vector", offset + 1, spec.n_factors)
                .cast("array<float>")
                .alias("features")
            )
            model_structs.append(
                struct(lit(spec.name).alias("model_name"), bias.alias("bias"), features)
            )
        side_state = self._state.where(col("side") == side)
        unpacked = side_state.mapInArrow(
            lambda batches: tasks.unpack(batches), from_arrow_schema(VECTORS_SCHEMA)
        )
        vectors_with_ids = unpacked.join(self.ids, ["side", "home", "slot"])
        return vectors_with_ids.select(
            col("id").alias(f"{side}_id"), inline(array(model_structs)), "n_ratings"
        )

    def _after_stratum(self, state: DataFrame, epoch: int, stratum: int) -> DataFrame:
        tasks, n_blocks = self.descent, self.n_blocks
        routed_state = state.withColumn(
            "block", expr(f"pmod(home - if(side = 'item', {stratum}, 0), {n_blocks})")
        )
        cogrouped = by_block(
            self._cells.where(col("stratum") == stratum), n_blocks
        ).cogroup(by_block(routed_state, n_blocks))
        return cogrouped.applyInArrow(
            lambda cell, blocks: tasks.apply(epoch, cell, blocks),
            from_arrow_schema(STATE_SCHEMA),
        )


def _dealt(matrix: RatingMatrix, n_blocks: int) -> DataFrame:
    """Assign ids to blocks round-robin by descending rating count, to balance both ratings and ids."""
    ranked_ids = with_row_index(matrix.ids(), [desc("n_ratings"), "id"], ["side"])
    assignment_exprs = (
        f"int(position % {n_blocks}) AS home",
        f"int(position DIV {n_blocks}) AS slot",
    )
    return materialize(
        ranked_ids.selectExpr("side", "id", "n_ratings", *assignment_exprs), "ids"
    )


def _cells(matrix: RatingMatrix, ids: DataFrame, n_blocks: int) -> DataFrame:
    ratings = matrix.ratings()
    for side in SIDES:
        side_ids = ids.where(col("side") == side).selectExpr(
            f"id AS {side}_id", f"home AS {side}_home", f"slot AS {side}"
        )
        ratings = ratings.join(side_ids, f"{side}_id")
    cell_exprs = (
        "user_home AS block",
        f"pmod(item_home - user_home, {n_blocks}) AS stratum",
    )
    by_cell = ratings.selectExpr(*cell_exprs, *SIDES, "rating").groupBy(
        "block", "stratum"
    )
    return materialize(
        by_cell.applyInArrow(pack_cell, from_arrow_schema(CELL_SCHEMA)),
        "cells",
        partition_by=["stratum"],
    )
