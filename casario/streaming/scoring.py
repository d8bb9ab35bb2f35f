"""Score new listings with a saved price model as their files land."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from casario.models.metrics import median_relative_error, report
from casario.models.price import PriceModel, save_price_model
from casario.operators.lookup import with_keys_not_in
from casario.operators.parsing import repartition_to_cores
from casario.plans.sightings import sightings_with_price_and_size
from casario.sinks.scratch import create_scratch_folder
from casario.sinks.table import BatchTag, Table
from casario.sources.archive import read_page_records, stream_archive
from casario.sources.landing import decode_files
from casario.streaming.runner import run_in_scratch, start_foreach_batch

_SIGHTING_COLUMNS = ["file_id", "record_index", "search_id", "crawl_date"]


def open_scored_listings_table(spark: SparkSession, output: str) -> Table:
    """Return the table that `start_price_scoring` appends to."""
    schema = (
        "file_id bigint, record_index int, search_id bigint, crawl_date date, listing_id bigint, "
        "size int, price int, predicted_price double, baseline_price double"
    )
    return Table(spark, output, schema=schema)


def start_price_scoring(
    files: DataFrame,
    model_folder: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a predicted price for each incoming sighting of a listing unseen during training."""
    model = PriceModel.load(files.sparkSession, model_folder)
    scores_table = open_scored_listings_table(files.sparkSession, output)

    def score_batch(batch_df: DataFrame, tag: BatchTag) -> None:
        unseen_listings = with_keys_not_in(
            batch_df, model.known_listings, ["listing_id"]
        )
        predictions = model.with_baseline(model.with_price(unseen_listings))
        score_columns = [
            "listing_id",
            "size",
            "price",
            "predicted_price",
            "baseline_price",
        ]
        scores_table.append(predictions.select(*_SIGHTING_COLUMNS, *score_columns), tag)

    sightings = model.inputs(
        sightings_with_price_and_size(decode_files(files)), *_SIGHTING_COLUMNS
    )
    return start_foreach_batch(sightings, score_batch, checkpoint, interval)


def report_scoring_errors(spark: SparkSession, output: str) -> None:
    """Write the model and baseline errors per crawl to `<output>/metrics` and print them."""
    error_columns = [
        median_relative_error(col(f"{prefix}_price"), col("price")).alias(
            f"{prefix}_error"
        )
        for prefix in ("predicted", "baseline")
    ]
    by_crawl = open_scored_listings_table(spark, output).read().groupBy("crawl_date")
    metrics = by_crawl.agg(count("*").alias("sightings"), *error_columns).orderBy(
        "crawl_date"
    )
    report(
        metrics, output, "Median relative error on listings that the model never saw"
    )


def stream_score_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the archived records, then score the unseen listings in the streamed files."""
    model_folder = create_scratch_folder(spark, "prices")
    save_price_model(
        repartition_to_cores(read_page_records(spark, data_dir)), model_folder
    )
    files = stream_archive(spark, data_dir, "landing_files")
    output = run_in_scratch(start_price_scoring, files, model_folder)
    report_scoring_errors(spark, output)
    return (
        open_scored_listings_table(spark, output)
        .read()
        .drop("crawl_date", "baseline_price")
    )
