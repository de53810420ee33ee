"""Score a batch or streaming DataFrame with a tree ensemble, without a shuffle.

Hundreds of trees generate too much code for Spark to compile as one expression. They are evaluated on
Arrow batches instead, and only the model's input columns leave the JVM.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from worthcast.functions.sql import named, quoted
from worthcast.models.trees import Ensemble, Rows


def cast_input_columns(features: Sequence[str]) -> list[Column]:
    """Cast the named columns to double."""
    return named({name: f"double({quoted(name)})" for name in features})


def predict(model: Ensemble, inputs: Sequence[Column] | None = None) -> Column:
    """Return the raw prediction from one double column per feature, defaulting to the model's feature columns.

    Null inputs follow the `no` branch of a split.
    """
    trees = model.trees

    @arrow_udf("double")
    def ensemble_prediction(*columns: pa.Array) -> pa.Array:
        return pa.array(Rows.from_arrow(columns).predict(trees))

    return ensemble_prediction(*(inputs or cast_input_columns(model.features)))


def compute_staged_errors(
    df: DataFrame, label_col: str, models: Sequence[Ensemble], conditions: Sequence[str]
) -> DataFrame:
    """Compute each model's error after each of its trees, on the rows that match the model's condition.

    Returns `model` (its index in `models`), `trees`, `mse` and `mae` in a single scan. All models must use the same
    features. Errors are pre-aggregated per partition, so the shuffle size does not grow with the row count.
    """
    trees_by_model = [model.trees for model in models]
    n_features = len(models[0].features)

    def sum_partition_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(trees), 3)) for trees in trees_by_model]
        for batch in batches:
            for model_idx, trees in enumerate(trees_by_model):
                filtered = batch.filter(batch[f"_chosen_{model_idx}"])
                inputs = Rows.from_arrow(filtered.columns[:n_features])
                residuals = np.array(filtered[label_col])
                for stage, tree in enumerate(trees if len(residuals) else ()):
                    residuals -= inputs.leaf_values(tree)
                    totals[model_idx][stage] += (
                        len(residuals),
                        np.square(residuals).sum(),
                        np.abs(residuals).sum(),
                    )
        for model_idx, sums in enumerate(totals):
            stages = np.arange(1, len(sums) + 1, dtype=np.int32)
            names = ["model", "trees", "rows", "squared", "absolute"]
            yield pa.record_batch(
                [np.full_like(stages, model_idx), stages, *sums.T], names
            )

    filter_cols = named(
        {
            f"_chosen_{model_idx}": condition
            for model_idx, condition in enumerate(conditions)
        }
    )
    inputs_df = df.select(
        *cast_input_columns([*models[0].features, label_col]), *filter_cols
    )
    partial_sums_df = inputs_df.mapInArrow(
        sum_partition_errors,
        "model int, trees int, rows double, squared double, absolute double",
    )
    metrics = {
        "mse": "try_divide(sum(squared), sum(rows))",
        "mae": "try_divide(sum(absolute), sum(rows))",
    }
    return partial_sums_df.groupBy("model", "trees").agg(*named(metrics))
