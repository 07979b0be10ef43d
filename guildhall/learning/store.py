"""Storage for trained models and their evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from guildhall.schemas import DOUBLE, TEXT, optional, required
from guildhall.storage.literals import create_dataframe
from guildhall.storage.scratch import new_scratch_path
from guildhall.storage.table import Table, publish

_METRICS_SCHEMA = StructType(required(metric=TEXT) + optional(value=DOUBLE))


class ModelStore:
    """Stores models as tables under ``root``, which defaults to a new shared scratch path."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_scratch_path(spark)

    def save(self, model_name: str, df: DataFrame) -> DataFrame:
        return publish(df, model_name, self.root)

    def load(self, model_name: str) -> DataFrame:
        return Table.open(self.spark, self.root, model_name).read()

    def report(self, model_name: str, **metrics: float | None) -> None:
        """Save metrics to the ``<model_name>_metrics`` table. Null marks an undefined metric."""
        rows = [{"metric": name, "value": value} for name, value in metrics.items()]
        self.save(
            f"{model_name}_metrics",
            create_dataframe(self.spark, rows, _METRICS_SCHEMA).coalesce(1),
        )

    def metrics(self, model_name: str) -> dict[str, float | None]:
        return {
            row.metric: row.value
            for row in self.load(f"{model_name}_metrics").collect()
        }
