"""Score feature rows with per-machine models."""

from collections.abc import Callable, Iterator, Sequence
from copy import copy
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.functions.arrays import (
    get_feature_columns,
    to_feature_matrix,
    append_matrix,
)
from wearwatch.models.forest import Forest
from wearwatch.operators.features import select_history
from wearwatch.operators.frames import (
    aggregate,
    map_batches,
    build_output_schema,
    union_all,
    explode_variants,
    with_columns,
)
from wearwatch.operators.rolling import compute_rolling_vectors
from wearwatch.operators.skew import build_key_lookup, salt_hot_keys
from wearwatch.operators.timeline import Timeline
from wearwatch.schema import MACHINE_NAME, MACHINE_PREFIX
from wearwatch.session import get_max_broadcast_rows, broadcast_with_code
from wearwatch.sources.scratch import materialize, new_scratch_path

# Maps (forest, model ID of each row, input batch) to an output batch.
BatchFunction = Callable[[Forest, np.ndarray, pa.RecordBatch], pa.RecordBatch]


class Scorer:
    """Scores rows with ``machine`` and the 36 features against a fixed snapshot of a model table (machine, nodes).

    The nodes are counted up front. If they fit the broadcast limit, the models are broadcast and rows are
    scored without a shuffle. Otherwise the models are either co-partitioned with the rows in a shuffle, or
    embedded in the rows' ``model_columns`` (see ``prepare_scoring_inputs``).
    """

    def __init__(self, models: DataFrame):
        spark = models.sparkSession
        self.models = models.select("machine", "nodes")
        self._forest = None
        self.model_columns = ()
        if _can_broadcast(models):
            self._forest = broadcast_with_code(spark, Forest(self.models.toArrow()))
        else:
            self.models = materialize(
                self.models, new_scratch_path(spark, "models", scoped=False)
            )

    def along(
        self, history: Timeline, predicate: str, column: str
    ) -> tuple[Self, Timeline]:
        """Embed each non-broadcast model in its machine's first row that matches ``predicate``.

        Return a scorer that reads the embedded models, and the updated history. Hot machines span many tasks, so their
        models are still broadcast. If those alone exceed the broadcast limit, return the scorer and history unchanged.
        """
        if self._forest is not None:
            return self, history
        hot_df = history.hot_rows
        hot_models = (
            self.models.limit(0)
            if hot_df is None
            else materialize(_filter_models_for_rows(hot_df, self.models))
        )
        if not _can_broadcast(hot_models):
            return self, history
        scorer = copy(self)
        scorer._forest, scorer.model_columns = broadcast_with_code(
            hot_models.sparkSession, Forest(hot_models.toArrow())
        ), (column,)
        machine_id_expr = (
            f"try_cast(substring(machine, {len(MACHINE_PREFIX) + 1}) AS bigint)"
        )
        keyed = with_columns(self.models, {"machineid": machine_id_expr}).where(
            f"machine = {MACHINE_NAME}"
        )
        merged = aggregate(
            keyed.repartition("machineid"),
            ["machineid"],
            {column: "flatten(collect_list(nodes))"},
        )
        return scorer, history.join_once(merged, predicate)

    def score(
        self,
        df: DataFrame,
        keep_cols: Sequence[str],
        keys_df: DataFrame | None = None,
        name: str = "prediction",
    ) -> DataFrame:
        """Return ``keep_cols`` plus a ``name`` column with the failure probability, or null if the row has no model.

        When skew detection is needed, rows per machine are counted in ``keys_df``. This can be any DataFrame
        that is cheaper to compute than ``df`` and has at least as many rows for each machine.
        """
        return self._predict(df, keep_cols, {name: np.inf}, keys_df)

    def score_in_stages(
        self, df: DataFrame, keep_cols: Sequence[str], max_trees: int
    ) -> DataFrame:
        """Like ``score``, but return staged predictions from the first ``n_trees`` trees, for 1 to ``max_trees``."""
        tree_limits = {
            f"after_{n_trees}": n_trees for n_trees in range(1, max_trees + 1)
        }
        stages = [
            {"n_trees": n_trees, "prediction": column}
            for column, n_trees in tree_limits.items()
        ]
        return explode_variants(
            self._predict(df, keep_cols, tree_limits), keep_cols, stages
        )

    def apply(
        self,
        df: DataFrame,
        keep_cols: Sequence[str],
        batch_fn: BatchFunction,
        schema: str,
        keys_df: DataFrame | None,
    ) -> DataFrame:
        """Apply ``batch_fn`` to batches of ``keep_cols`` and features, passing a forest that holds their models."""
        forest_bc = self._forest
        model_cols = self.model_columns
        input_cols = list(
            dict.fromkeys(
                [*keep_cols, "machine", *get_feature_columns(df.columns), *model_cols]
            )
        )

        def with_broadcast_models(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch_fn(
                    forest_bc.value, forest_bc.value.models_of(batch["machine"]), batch
                )

        def with_shuffled_models(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for forest, model_keys, batch in _iter_scoring_batches(batches):
                yield batch_fn(forest, forest.models_of(model_keys), batch)

        def with_embedded_models(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cache = _PartitionModelCache()
            for batch in filter(len, batches):
                local_forest = cache.forest(batch["machine"], batch[model_cols[0]])
                is_hot = forest_bc.value.models_of(batch["machine"]) < len(
                    forest_bc.value.index
                )
                for forest, subset in (
                    (local_forest, batch.filter(~is_hot)),
                    (forest_bc.value, batch.filter(is_hot)),
                ):
                    if len(subset):
                        yield batch_fn(
                            forest, forest.models_of(subset["machine"]), subset
                        )

        if forest_bc is not None:
            return map_batches(
                df,
                input_cols,
                with_embedded_models if model_cols else with_broadcast_models,
                schema,
            )
        return _copartition_with_models(
            df.selectExpr(*input_cols), self.models, keys_df
        ).mapInArrow(with_shuffled_models, schema)

    def _predict(
        self,
        df: DataFrame,
        keep_cols: Sequence[str],
        tree_limits: dict[str, float],
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Add one probability column per tree limit, using only the trees with an index below that limit."""

        def predict(
            forest: Forest, models: np.ndarray, batch: pa.RecordBatch
        ) -> pa.RecordBatch:
            row_ids, leaves = forest.leaves(models, to_feature_matrix(batch))
            values = forest.leaf[leaves]
            trees = forest.tree[leaves]
            log_odds = [
                np.bincount(row_ids, values * (trees < limit), len(batch))
                for limit in tree_limits.values()
            ]
            with np.errstate(over="ignore"):
                probabilities = np.where(
                    models < len(forest.index),
                    1 / (1 + np.exp(-np.array(log_odds))),
                    np.nan,
                )
            return append_matrix(
                batch.select(list(keep_cols)), list(tree_limits), probabilities
            )

        schema = build_output_schema(
            df, keep_cols, **dict.fromkeys(tree_limits, "double")
        )
        return self.apply(df, keep_cols, predict, schema, keys_df)


def prepare_scoring_inputs(
    history: Timeline, scorers: Sequence[Scorer], keep_cols: Sequence[str], **selection
) -> tuple[list[Scorer], DataFrame]:
    """Like ``build_feature_vectors``, but also return the scorers to use on the resulting rows.

    Features are several times larger than the raw readings. To avoid shuffling them, models that cannot be
    broadcast are joined to the readings during the existing sort. Do not filter or reorder the rows before
    passing them to the scorers.
    """
    (history, predicate), prepared_scorers = select_history(history, **selection), []
    for index, scorer in enumerate(scorers):
        scorer, history = scorer.along(history, predicate, f"_model{index}")
        prepared_scorers.append(scorer)
    model_cols = [
        column for scorer in prepared_scorers for column in scorer.model_columns
    ]
    return prepared_scorers, compute_rolling_vectors(
        history, [*keep_cols, "machine", *model_cols], predicate
    )


def score_variants(
    df: DataFrame, models: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Like ``Scorer.score``, for materialized rows and a few large models, such as folds or candidates.

    Each model scores its rows in a separate scan, so the broadcast limit applies per model rather than to their
    combined size, and each task holds only one model in memory.
    """
    names = sorted(row.machine for row in models.select("machine").distinct().collect())
    if len(names) < 2:
        return Scorer(models).score(df, keep_cols)
    # Include rows without a model in the first model's scan.
    is_first = ~F.coalesce(F.col("machine").isin(names[1:]), F.lit(False))
    conditions = [is_first, *(F.col("machine") == name for name in names[1:])]
    return union_all(
        Scorer(models.where(cond)).score(df.where(cond), keep_cols)
        for cond in conditions
    )


def _can_broadcast(models: DataFrame) -> bool:
    return models.selectExpr("coalesce(sum(size(nodes.node) + 1), 0)").first()[
        0
    ] <= get_max_broadcast_rows(models.sparkSession)


def _filter_models_for_rows(df: DataFrame, models: DataFrame) -> DataFrame:
    return build_key_lookup(df, "machine").join(models, "left_semi")


def _copartition_with_models(
    df: DataFrame, models: DataFrame, keys_df: DataFrame | None
) -> DataFrame:
    """Co-partition rows and models, sorted so that each model directly precedes its machine's rows.

    Hot machines are salted across many tasks, and their models are replicated for each salt value.
    """
    combined = union_all(
        salt_hot_keys(df, models, "machine", keys_df, weight="size(nodes.node)")
    )
    return combined.repartition("machine", "_salt").sortWithinPartitions(
        "machine", "_salt", F.isnull("nodes")
    )


class _PartitionModelCache:
    """Caches models in a partition where each machine's rows are contiguous and its model comes no later than they do.

    Only the last machine's model can be needed again, so nothing else is retained between batches. A model can be
    as large as its machine's history, so its nodes are read from the input batch without copying.
    """

    def __init__(self):
        self._held, self._forest = [], None

    def forest(self, model_keys: pa.Array, nodes: pa.Array) -> Forest:
        """Return the forest for the next batch, given its model keys and its mostly null ``nodes`` column."""
        if self._forest is None or nodes.null_count < len(nodes):
            models = pa.concat_tables(
                [*self._held, pa.table({"machine": model_keys, "nodes": nodes})]
            )
            is_last_model = pc.and_(
                pc.equal(models["machine"], model_keys[-1]), models["nodes"].is_valid()
            )
            start = pc.index(is_last_model, True).as_py()
            self._held, self._forest = (
                [models.slice(start)] if start >= 0 else []
            ), Forest(models)
        return self._forest


def _iter_scoring_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Forest, pa.Array, pa.RecordBatch]]:
    """Yield (forest, model key of each row, rows) for each batch in a partition from ``_copartition_with_models``."""
    cache = _PartitionModelCache()
    for batch in batches:
        key_type = batch["machine"].type
        keys = pc.binary_join_element_wise(
            batch["machine"], batch["_salt"].cast(key_type), pa.scalar("/", key_type)
        )
        forest = cache.forest(keys, batch["nodes"])
        is_data_row = batch["nodes"].is_null()
        yield forest, keys.filter(is_data_row), batch.drop_columns(
            ["nodes", "_salt"]
        ).filter(is_data_row)
