"""Model evaluation metrics and reporting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile_approx

from casario.sinks.table import Table


def median_relative_error(predicted: Column, actual: Column) -> Column:
    """Approximate the median of |predicted / actual - 1|, with a rank error of at most 0.01%."""
    return percentile_approx(F.abs(predicted / actual - 1), 0.5)


def report(metrics: DataFrame, folder: str, title: str) -> None:
    """Write a small metrics DataFrame to the `<folder>/metrics` table and print it."""
    table = Table(metrics.sparkSession, f"{folder}/metrics")
    table.replace(metrics)
    print(title)
    table.read().show()
