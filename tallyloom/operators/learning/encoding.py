"""Feature encoding: min-max scaling, imputation and ordinal encoding of categories."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, lit, when, zip_with

from tallyloom.functions import ColumnOrName
from tallyloom.functions.arrays import double_array_literal
from tallyloom.functions.numbers import finite_or_null
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.quantiles import column_medians
from tallyloom.operators.ranking import with_row_number
from tallyloom.operators.statistics.matrices import column_statistics
from tallyloom.runtime import create_local_df, materialize


@dataclass(frozen=True)
class MinMax:
    """A min-max scaler that holds per-column bounds for scaling and inverse scaling."""

    columns: Sequence[str]
    minimum: np.ndarray
    maximum: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "MinMax":
        """Compute each column's minimum and maximum from the finite values in `df`."""
        bounds = column_statistics(
            df, columns, low=F.min("value"), high=F.max("value")
        ).fillna(0.0)
        return cls(columns, bounds["low"].to_numpy(), bounds["high"].to_numpy())

    def scaled(self, low: float = 0.0, high: float = 1.0) -> Column:
        """Return the columns as one array scaled to [`low`, `high`]; a constant column maps to `low`."""
        shifted = zip_with(
            array(*self.columns),
            double_array_literal(self.minimum),
            lambda x, col_min: x - col_min,
        )
        scales = double_array_literal((self.maximum - self.minimum) / (high - low))
        return zip_with(
            shifted,
            scales,
            lambda x, scale: low + when(scale > 0, x / scale).otherwise(0 * x),
        )

    def restored(
        self, vector: ColumnOrName, low: float = 0.0, high: float = 1.0
    ) -> Column:
        """Invert `scaled`, mapping a vector back to the original units."""
        scales = double_array_literal((self.maximum - self.minimum) / (high - low))
        unscaled = zip_with(vector, scales, lambda x, scale: (x - low) * scale)
        return zip_with(
            unscaled, double_array_literal(self.minimum), lambda x, col_min: x + col_min
        )


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes rows as category indices followed by scaled measures.

    The category mapping stays in a DataFrame because its cardinality is unbounded.
    """

    categorical: Sequence[str]
    categories: DataFrame
    scaling: MinMax

    @classmethod
    def fit(
        cls, df: DataFrame, categorical: Sequence[str], measures: Sequence[str]
    ) -> "FeatureEncoder":
        """Index each categorical column's distinct values in sorted order, and fit the scaler on `measures`."""
        values = (
            df.unpivot([], list(categorical), "column_name", "value")
            .dropna()
            .distinct()
        )
        categories = materialize(
            with_row_number(values, ["value"], "position", ["column_name"], start=0)
        )
        return cls(categorical, categories, MinMax.fit(df, measures))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `features` array. Categories not seen during fitting are encoded as null."""
        code_cols = {name: f"_code_{name}" for name in self.categorical}
        for name, code_col in code_cols.items():
            lookup_df = self.categories.filter(col("column_name") == name).select(
                "value", "position"
            )
            df = join_lookup(df, lookup_df.toDF(name, code_col), [name])
        features = concat(
            array(*code_cols.values()).cast("array<double>"), self.scaling.scaled()
        )
        return df.withColumn("features", features).drop(*code_cols.values())

    def slots(self) -> DataFrame:
        """Return the source column for each feature index, with the bounds of the scaled features."""
        metadata = [(name, None, None) for name in self.categorical]
        metadata += zip(
            self.scaling.columns, self.scaling.minimum, self.scaling.maximum
        )
        schema = "slot int, column_name string, minimum double, maximum double"
        return create_local_df(
            self.categories.sparkSession,
            [(i, *row) for i, row in enumerate(metadata)],
            schema,
        )


def impute_median(
    df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Replace null and non-finite values with the column's exact median in `fit_on` (default `df`), or 0 if none."""
    medians = column_medians(df if fit_on is None else fit_on, [], columns).first()
    return df.withColumns(
        {
            name: coalesce(finite_or_null(name), lit(medians[name] or 0.0))
            for name in columns
        }
    )
