"""Matrix factorisation by alternating least squares (Zhou et al. 2008), with biases and resumable checkpoints.

``pyspark.ml``'s ALS does not fit biases, cannot resume from saved vectors and sends all ratings of an item
to a single task, so the passes are implemented here as grouped DataFrame operations.

Ratings are partitioned once into user blocks and item blocks. After that only vectors are shuffled, once to each
block that needs them. An id with more ratings than fit in a block is split across several, and its partial
normal equations are summed in the id's home block. Models trained together share every shuffle.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.defaults import (
    N_FACTORS,
    REG_PARAM,
    SEED,
    DEFAULT_RATING_SCALE,
    RatingScale,
)
from starloom.functions.metrics import rmse
from starloom.kernels import least_squares
from starloom.kernels.least_squares import AlsTasks, Objective
from starloom.operators.blocks import (
    by_block,
    run_concurrently_if_small,
    count_blocks,
    task_capacity,
)
from starloom.operators.matrix import MatrixShape, RatingMatrix
from starloom.operators.relational import build_label_grid
from starloom.sources.scratch import RollingScratch, materialize, new_scratch_path
from starloom.sources.versions import Version

_LAYOUT, _MESSAGE, _STATE = map(
    from_arrow_schema,
    (
        least_squares.LAYOUT_SCHEMA,
        least_squares.MESSAGE_SCHEMA,
        least_squares.STATE_SCHEMA,
    ),
)
_OTHER_SIDE = {"user": "item", "item": "user"}
# Minimum block size (ratings times vector width) that justifies the overhead of a task.
_MIN_VALUES_PER_BLOCK = 4_000_000
# Factors are initialised uniformly within this distance of their centre.
_INIT_SCALE = 0.5
PASSES_PER_CHECKPOINT = 10
# Shuffle files are retained until a job ends, so cap each job's shuffle volume at this multiple of task capacity.
# Once the ratings exceed task capacity, each pass is large enough to run as its own job.
_CAPACITIES_PER_JOB = 32


@dataclass(frozen=True)
class FactorSpec:
    """Configuration of a matrix factorisation model.

    Training minimises the sum, over ratings, of the squared error plus ``penalty`` times the squared
    vector norms and biases of the rating's user and item. A biased model also adds the mean rating. The ``scale``
    is only used to clip predictions.
    """

    name: str
    biased: bool
    n_factors: int = N_FACTORS
    penalty: float = REG_PARAM
    scale: RatingScale = DEFAULT_RATING_SCALE

    def __post_init__(self):
        if self.penalty <= 0 or self.n_factors < (0 if self.biased else 1):
            raise ValueError(
                f"a model needs a positive penalty, and factors or biases: {self}"
            )


class Training:
    """An ALS training run. Its directory stores everything needed to resume, including the packed ratings."""

    def __init__(self, version: Version):
        self._version = version
        self.specs = [
            FactorSpec(**RatingScale.restored(spec)) for spec in version.facts["specs"]
        ]
        self.mean_rating = version.facts["mean_rating"]
        objectives = [
            Objective(spec.n_factors, spec.biased, spec.penalty) for spec in self.specs
        ]
        self._steps = AlsTasks(
            tuple(objectives), version.facts["n_blocks"], version.facts["dtype"]
        )
        self._layouts = {
            side: self._grouped(version.table(f"{side}_layout")) for side in _OTHER_SIDE
        }

    @classmethod
    def start(
        cls,
        matrix: RatingMatrix,
        specs: Sequence[FactorSpec],
        checkpoint_dir: str | None = None,
        seed: int = SEED,
        double_precision: bool = False,
        mean_rating_fn: Callable[[str], Column] | None = None,
    ) -> "Training":
        """Pack the ratings into blocks for a new run. Vectors are float32 unless ``double_precision`` is set.

        If the matrix is a union of training sets with disjoint ids, ``mean_rating_fn`` maps an id column name to the
        mean rating of each id's set. This prevents leakage between the sets, even through the initial vectors.
        """
        spark = matrix.lists.sparkSession
        shape = matrix.shape
        n_blocks, split_size = _block_sizes(spark, shape, specs, double_precision)
        max_ratings = {"user": shape.longest_user, "item": shape.longest_item}
        split_sides = [side for side in max_ratings if max_ratings[side] > split_size]

        users = materialize(
            matrix.users().selectExpr("*", "monotonically_increasing_id() AS user"),
            "users",
        )
        ids = {"user": users, "item": matrix.items}
        mean_rating_fn = mean_rating_fn or (lambda _: lit(float(shape.mean_rating)))
        ratings = matrix.lists.join(users.select("user_id", "user"), "user_id").select(
            "user",
            mean_rating_fn("user_id").alias("mean"),
            expr("inline(arrays_zip(items, ratings)) AS (item, rating)"),
        )
        blocked_ratings = _assign_blocks(
            ratings, {side: ids[side] for side in split_sides}, n_blocks, split_size
        )
        tables = {
            f"{side}_layout": _layout(blocked_ratings, side, n_blocks) for side in ids
        }
        tables |= {
            f"{side}_ids": ids[side].selectExpr(
                f"{side}_id", f"{side} AS code", "n_ratings"
            )
            for side in ids
        }
        tables["item_ids"] = tables["item_ids"].withColumn(
            "mean", mean_rating_fn("item_id")
        )
        metadata = {
            "specs": [asdict(spec) for spec in specs],
            "seed": seed,
            "dtype": "float64" if double_precision else "float32",
            "n_ratings": shape.n_ratings,
            "mean_rating": float(shape.mean_rating),
            "n_blocks": n_blocks,
            "vectors_per_pass": sum(
                min(shape.n_ratings, n * n_blocks)
                for n in (shape.n_users, shape.n_items)
            ),
            "split_sides": split_sides,
            "saved_passes": [],
            "resumed_after": None,
        }
        base = Version.latest(
            spark, checkpoint_dir or new_scratch_path(spark, "training")
        ).emptied()
        writes = (partial(base.stage, name, table) for name, table in tables.items())
        parts = dict(
            zip(tables, run_concurrently_if_small(spark, shape.n_ratings, *writes))
        )
        return cls(base.publish("start", replace=parts, facts=metadata))

    @classmethod
    def resume(cls, spark: SparkSession, checkpoint_dir: str) -> "Training | None":
        """Load the run from its latest checkpoint, or return None if there is no checkpoint."""
        version = Version.latest(spark, checkpoint_dir)
        if not version.number:
            return None
        if version.facts["resumed_after"] is None:
            version = replace(
                version,
                facts={**version.facts, "resumed_after": cls(version).passes_done},
            )
        return cls(version)

    @property
    def passes_done(self) -> int:
        """The number of the last checkpointed pass."""
        return max(self._version.facts["saved_passes"], default=0)

    def run_to(
        self, last_pass: int, save_every: int = PASSES_PER_CHECKPOINT
    ) -> "Training":
        """Train up to ``last_pass``. Each pass solves all users, then all items; checkpoints truncate the lineage."""
        while self.passes_done < last_pass:
            checkpoint_pass = min(self.passes_done + save_every, last_pass)
            with RollingScratch(self._version.spark) as scratch:
                messages = self._users_inbox_after(
                    checkpoint_pass - self.passes_done - 1, scratch
                )
                if checkpoint_pass < last_pass:
                    messages = self._solve_and_send("user", messages)
                else:
                    user_tables = {"user_state": self._solve("user", messages)}
                    self._version = self._version.publish(
                        "users",
                        replace=user_tables,
                        facts={"users_pass": checkpoint_pass},
                    )
                    messages = self._send("user", self._version.table("user_state"))
                item_state = self._solve("item", messages).withColumn(
                    "epoch", lit(checkpoint_pass)
                )
                metadata = {
                    "saved_passes": [
                        *self._version.facts["saved_passes"],
                        checkpoint_pass,
                    ]
                }
                self._version = self._version.publish(
                    "pass", append={"item_state": item_state}, facts=metadata
                )
        return self

    def vectors(self, side: str) -> DataFrame:
        """Return ``<side>_id, model_name, bias, features, n_ratings`` as of the last checkpointed pass."""
        if not self.passes_done:
            raise ValueError("a fit needs at least one pass")
        if side == "item":
            return self._as_rows(side, self._item_state())
        if self._version.facts.get("users_pass") == self.passes_done:
            return self._as_rows(side, self._version.table("user_state"))
        # User vectors are only saved on the final pass of a run, so recompute them for other checkpoints.
        return self._users_for(self._item_state())

    def users_given(self, item_vectors: DataFrame) -> DataFrame:
        """Solve for user vectors, as in :meth:`vectors`, given fixed ``item_id, vector`` (factors, then bias)."""
        return self._users_for(
            self._as_state(
                self._version.table("item_ids").join(item_vectors, "item_id")
            )
        )

    def progress(self) -> DataFrame:
        """Return ``model_name, epoch, resumed, n_ratings, train_rmse, loss`` for each checkpointed pass."""
        metadata = self._version.facts
        key_cols = ["model_name", "epoch"]
        model_names = [spec.name for spec in self.specs]
        model_losses = inline(
            arrays_zip(lit(model_names).alias("model_name"), "squared_error", "penalty")
        )
        losses = (
            self._version.table("item_state")
            .select("epoch", model_losses)
            .groupBy(key_cols)
        )
        losses = losses.agg(
            expr("sum(squared_error) AS squared_error"), expr("sum(penalty) AS penalty")
        )
        passes = build_label_grid(
            self._version.spark, model_name=model_names, epoch=metadata["saved_passes"]
        )
        n_ratings = lit(metadata["n_ratings"]).cast("bigint")
        return passes.join(losses, key_cols, "left").select(
            *key_cols,
            coalesce(col("epoch") > metadata["resumed_after"], lit(False)).alias(
                "resumed"
            ),
            n_ratings.alias("n_ratings"),
            rmse("squared_error", n_ratings).alias("train_rmse"),
            try_divide(expr("squared_error + penalty"), n_ratings).alias("loss"),
        )

    def _users_inbox_after(self, n_passes: int, scratch: RollingScratch) -> DataFrame:
        """Run ``n_passes`` without checkpointing and return the messages for the next user solve.

        Periodically materialising the item vectors ends the current job, which frees its shuffle files.
        """
        values_per_pass = max(
            1, self._version.facts.get("vectors_per_pass", 0) * self._steps.width
        )
        capacity = task_capacity(self._version.spark)
        exceeds_capacity = self._version.facts["n_ratings"] > capacity
        passes_per_job = (
            1
            if exceeds_capacity
            else max(1, _CAPACITIES_PER_JOB * capacity // values_per_pass)
        )
        messages = self._send("item", self._item_state())
        for pass_number in range(1, n_passes + 1):
            messages = self._solve_and_send("user", messages)
            if pass_number % passes_per_job:
                messages = self._solve_and_send("item", messages)
            else:
                with scratch.step():
                    messages = self._send(
                        "item", materialize(self._solve("item", messages), "item_state")
                    )
        return messages

    def _users_for(self, item_state: DataFrame) -> DataFrame:
        return self._as_rows(
            "user", self._solve("user", self._send("item", item_state))
        )

    def _item_state(self) -> DataFrame:
        if self.passes_done:
            return self._version.table("item_state", start=-1).drop("epoch")
        init_exprs = [
            _initial_vector_sql(spec, self._version.facts["seed"])
            for spec in self.specs
        ]
        return self._as_state(
            self._version.table("item_ids").selectExpr(
                "code", f"concat({', '.join(init_exprs)}) vector"
            )
        )

    def _grouped(self, rows: DataFrame) -> GroupedData:
        return by_block(rows, self._steps.n_blocks)

    def _as_state(self, vectors: DataFrame) -> DataFrame:
        tasks = self._steps
        blocked_vectors = vectors.selectExpr(
            f"int(code % {tasks.n_blocks}) AS block", "code", "vector"
        )
        return self._grouped(blocked_vectors).applyInArrow(
            lambda rows: tasks.pack(rows), _STATE
        )

    def _as_rows(self, side: str, state: DataFrame) -> DataFrame:
        tasks, model_structs, offset = self._steps, [], 0
        element_type = "double" if tasks.dtype == "float64" else "float"
        for spec in self.specs:
            bias = when(lit(spec.biased), col("vector")[offset + spec.n_factors]).alias(
                "bias"
            )
            features = (
                F.slice("vector", offset + 1, spec.n_factors)
                .cast(f"array<{element_type}>")
                .alias("features")
            )
            model_structs.append(
                struct(lit(spec.name).alias("model_name"), bias, features)
            )
            offset += spec.n_factors + 1
        unpacked = state.select("codes", "vectors").mapInArrow(
            lambda batches: tasks.unpack(batches), "code bigint, vector array<double>"
        )
        vectors_with_ids = unpacked.join(self._version.table(f"{side}_ids"), "code")
        return vectors_with_ids.select(
            f"{side}_id", inline(array(model_structs)), "n_ratings"
        )

    def _send(self, side: str, state: DataFrame) -> DataFrame:
        """Build the messages that route one side's vectors to the other side's blocks."""
        tasks = self._steps
        blocks = self._layouts[side].cogroup(self._grouped(state))
        return blocks.applyInArrow(
            lambda layout, rows: tasks.send(layout, rows), _MESSAGE
        )

    def _solve(self, side: str, messages: DataFrame, settle: bool = True) -> DataFrame:
        """Solve a side's state from its incoming messages. With ``settle``, merge the partial results of split ids."""
        tasks = self._steps
        blocks = self._layouts[side].cogroup(self._grouped(messages))
        state = blocks.applyInArrow(
            lambda layout, rows: tasks.solve(layout, rows), _STATE
        )
        if settle and side in self._version.facts["split_sides"]:
            return self._grouped(state).applyInArrow(
                lambda rows: tasks.settle(rows), _STATE
            )
        return state

    def _solve_and_send(self, side: str, messages: DataFrame) -> DataFrame:
        """Run half a pass. This takes one shuffle, or two if partial results of split ids must be merged first."""
        if side in self._version.facts["split_sides"]:
            return self._send(side, self._solve(side, messages, settle=False))
        tasks = self._steps
        blocks = self._layouts[side].cogroup(self._grouped(messages))
        return blocks.applyInArrow(
            lambda layout, rows: tasks.send(layout, tasks.solve(layout, rows)), _MESSAGE
        )


def _block_sizes(
    spark: SparkSession,
    shape: MatrixShape,
    specs: Sequence[FactorSpec],
    double_precision: bool = False,
) -> tuple[int, int]:
    """Return the number of blocks per side and the maximum ratings an id can have without being split.

    A task holds one vector per distinct partner (id on the other side), and floats use half the memory of doubles.
    """
    capacity = task_capacity(spark)
    width = sum(spec.n_factors + 3 for spec in specs)
    split_size = max(1, capacity // width)
    n_blocks = count_blocks(
        spark, shape.n_ratings, capacity // 4, _MIN_VALUES_PER_BLOCK / width
    )
    n_partners = max(shape.n_users, shape.n_items)
    max_vectors = split_size * (1 if double_precision else 2)
    if n_partners > max_vectors:
        # A partner with r ratings is absent from a block holding a fraction s of all ratings with probability
        # (1 - s) ** r. The worst case, with the fewest absent, is when all partners have the same rating count.
        block_fraction = 1 - (1 - max_vectors / n_partners) ** (
            n_partners / max(shape.n_ratings, 1)
        )
        n_blocks = max(n_blocks, math.ceil(1 / block_fraction))
    return n_blocks, split_size


def _assign_blocks(
    ratings: DataFrame, split_ids: dict[str, DataFrame], n_blocks: int, split_size: int
) -> DataFrame:
    """Add ``user_block``, ``item_block`` and both ids' split counts to each rating, salting hot ids across blocks."""
    blocked_ratings = ratings
    for side, other_side in _OTHER_SIDE.items():
        n_splits_col = f"{side}_pieces"
        if side in split_ids:
            hot_ids = split_ids[side].where(f"n_ratings > {split_size}")
            hot_ids = hot_ids.selectExpr(
                side, f"ceil(n_ratings / {split_size}) AS {n_splits_col}"
            )
            blocked_ratings = blocked_ratings.join(hot_ids, side, "left").fillna(
                {n_splits_col: 1}
            )
        else:
            blocked_ratings = blocked_ratings.withColumn(n_splits_col, lit(1))
        block_expr = f"int(({side} + pmod(hash({other_side}), {n_splits_col})) % {n_blocks}) AS {side}_block"
        blocked_ratings = blocked_ratings.selectExpr("*", block_expr)
    return blocked_ratings


def _layout(blocked_ratings: DataFrame, side: str, n_blocks: int) -> DataFrame:
    """Build one layout row per block of a side. A split id's home block also gets routes to all its partner blocks."""
    other_side = _OTHER_SIDE[side]
    ratings = blocked_ratings.selectExpr(
        f"{side}_block AS block",
        f"{side} AS code",
        f"{side}_pieces > 1 AS is_split",
        f"{other_side}_block AS partner_block",
        f"{other_side} AS partner",
        "rating",
        "mean",
    )
    routes = ratings.where("is_split").selectExpr(
        f"int(code % {n_blocks}) AS block", "partner_block", "code"
    )
    rows = ratings.unionByName(routes.distinct(), allowMissingColumns=True)
    return by_block(rows, n_blocks).applyInArrow(least_squares.lay_out, _LAYOUT)


def _initial_vector_sql(spec: FactorSpec, seed: int) -> str:
    """Return SQL for an item's initial vector: hash-based noise, offset to fit the mean in models without biases."""
    if not spec.n_factors:
        return "array(0D)"
    centre = "0D" if spec.biased else f"sqrt(abs(mean) / {spec.n_factors})"
    noise = f"{_INIT_SCALE}D * xxhash64({seed}, item_id, factor) / pow(2, 63)"
    return f"array_append(transform(sequence(1, {spec.n_factors}), factor -> {centre} + {noise}), 0D)"
