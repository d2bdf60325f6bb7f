"""Base class for models stored as tables, so they scale with the data and can be inspected with any SQL tool."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.files import require_input
from tillcast.sources.tables import save_table


@dataclass(frozen=True)
class TableModel:
    """A model whose learned ``parameters`` are a DataFrame."""

    parameters: DataFrame

    def save(self, path: str) -> Self:
        """Save the model, overwriting any existing one, and return a model backed by the saved table."""
        return type(self)(save_table(self.parameters, path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        return cls(spark.read.parquet(require_input(spark, path, "the model")))
