"""Spark session helpers. Jobs run on any session; `build_session` creates one for the CLI."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(
    app_name: str = "casario", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session. Master and resources come from `spark-submit` or `settings`."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Capturing the Python call site of each column expression doubles the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Clone a session and override its SQL settings without affecting the original."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind a batch or streaming DataFrame to another session. Scans keep their own settings."""
    jvm_dataset = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        jvm_dataset.ofRows(spark._jsparkSession, df._jdf.logicalPlan()), spark
    )


def with_settings(df: DataFrame, settings: Mapping[str, object]) -> DataFrame:
    """Bind `df` to a clone of its session with `settings` applied; see `clone_session`."""
    return bind_to_session(df, clone_session(df.sparkSession, settings))


def clone_session_for_small_files(
    spark: SparkSession, *, list_together: bool = False
) -> SparkSession:
    """Clone a session and tune it for scanning many small files.

    By default, Spark lists a dozen partitioned directories in one job each, with a task per path.
    Its 4 MB file open cost also limits a task to just 32 landed files of 30 KB.

    Up to four directories are still listed sequentially, which needs no job if they have few
    partitions, but one job each if they have many. With `list_together` they share a single
    listing job, as larger sets of directories do.
    """
    parallelism = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        "spark.sql.sources.parallelPartitionDiscovery.threshold": (
            1 if list_together else 4
        ),
        "spark.sql.files.openCostInBytes": "128k",
    }
    return clone_session(spark, settings)


def list_input_files(scan: DataFrame, not_in: Sequence[DataFrame] = ()) -> DataFrame:
    """Return the `file_path` of each input file of a scan, formatted as in `_metadata`.

    Files that are also inputs to any scan in `not_in` are excluded.
    """
    spark = scan.sparkSession
    # Keep the list in the JVM: fetching it into Python would take one Py4J call per path.
    to_scala_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray
    paths = to_scala_seq(scan._jdf.inputFiles())
    for excluded_scan in not_in:
        paths = paths.diff(to_scala_seq(excluded_scan._jdf.inputFiles()))
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    paths_df = DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    )
    return paths_df.selectExpr(
        "regexp_replace(value, '^([^/]+):///', '$1:/') AS file_path"
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
