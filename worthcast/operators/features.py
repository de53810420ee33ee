"""Feature table construction and model input preparation."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from worthcast.domain import KEY, LABEL
from worthcast.functions.numbers import finite_or_null
from worthcast.functions.sql import quoted
from worthcast.operators.cleaning import compute_imputation_medians, impute_constant
from worthcast.operators.columns import (
    get_columns_by_type,
    derive_columns,
    require_columns,
)
from worthcast.operators.encoding import (
    apply_encodings,
    measure_encoding_sizes,
    compute_fallback_values,
)

# Division by zero and logarithms of non-positive values yield null.
DERIVED_FEATURES = {
    "premium_to_revenue_ratio": "try_divide(avg_premium, annual_revenue + 1)",
    "log_annual_revenue": "ln(annual_revenue + 1)",
    "log_total_payroll": "ln(total_payroll + 1)",
    "revenue_per_employee": "try_divide(annual_revenue, num_employees + 1)",
    "quotes_per_employee": "try_divide(num_quotes, num_employees + 1)",
    "quotes_per_million_revenue": "try_divide(num_quotes, annual_revenue / 1e6 + 1)",
    "premium_per_employee": "try_divide(sum_premium, num_employees + 1)",
    "premium_per_revenue": "try_divide(sum_premium, annual_revenue + 1)",
    "premium_per_quote": "try_divide(sum_premium, num_quotes + 1)",
    "max_x_nquotes": "ln(max_premium * num_quotes + 1)",
    "avg_x_nproducts": "ln(avg_premium * num_products_requested + 1)",
    "revenue_x_payroll": "ln(double(annual_revenue) * total_payroll + 1)",
}

# Numeric columns of the feature table that are never used as model inputs.
NON_FEATURE_COLUMNS = (LABEL, "premium_range")


def add_derived_features(accounts: DataFrame) -> DataFrame:
    """Add ratio, log and interaction features to cleaned accounts already joined with their rollups."""
    return derive_columns(
        derive_columns(accounts, DERIVED_FEATURES),
        {name: finite_or_null(name) for name in DERIVED_FEATURES},
    )


def add_encoded_features(
    accounts: DataFrame,
    encodings: DataFrame,
    *,
    training: bool,
    fallback: str | None = "median",
) -> DataFrame:
    """Add the encoded columns to complete the feature table.

    Set `training` if the encodings were fitted on these same accounts. Without a `fallback` strategy,
    categories that have no encoding remain null.
    """
    sizes, max_categories = measure_encoding_sizes(encodings)
    encoded = apply_encodings(accounts, encodings, sizes)
    if not fallback:
        return encoded
    fallbacks = compute_fallback_values(
        encodings, fallback, per_account=training, most_categories=max_categories
    )
    return impute_constant(encoded, fallbacks)


def get_candidate_features(features: DataFrame) -> list[str]:
    """Return the numeric columns of a feature table that are eligible as model inputs."""
    return get_columns_by_type(features, "number", exclude=NON_FEATURE_COLUMNS)


def align_features(
    features: DataFrame, feature_names: Sequence[str], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select the key, `extra_columns` and the named features cast to double, in that order."""
    require_columns(features, feature_names, "feature table")
    cast_exprs = (f"double({quoted(name)}) AS {quoted(name)}" for name in feature_names)
    return features.selectExpr(KEY, *map(quoted, extra_columns), *cast_exprs)


class Batch(NamedTuple):
    """A feature table, the `names` of a model's inputs, and the `medians` used to impute them."""

    features: DataFrame
    names: Sequence[str]
    medians: Mapping[str, float | None]

    @classmethod
    def of(cls, features: DataFrame, feature_names: Sequence[str]) -> "Batch":
        """Create a batch with medians computed from `features`, which should be stored or materialized."""
        return cls(
            features,
            feature_names,
            compute_imputation_medians(
                align_features(features, feature_names), feature_names
            ),
        )

    def inputs(self, extra_columns: Sequence[str] = ()) -> DataFrame:
        """Return the key, `extra_columns` and the imputed features in model order."""
        return impute_constant(
            align_features(self.features, self.names, extra_columns), self.medians
        )

    def labelled_inputs(self, extra_columns: Sequence[str] = ()) -> DataFrame:
        """Return the model inputs with the label, excluding unlabelled accounts."""
        return self.inputs([*extra_columns, LABEL]).filter(f"{LABEL} IS NOT NULL")

    def with_columns(self, exprs: Mapping[str, str]) -> "Batch":
        """Return a copy of the batch with additional columns, derived from the features before imputation."""
        require_columns(self.features, self.names, "feature table")
        return self._replace(features=derive_columns(self.features, exprs))
