"""End-to-end CLI tests in which each command reads the output of earlier commands."""

import pytest

from casario.catalog import QUERIES
from casario.cli import main
from casario.sinks.table import Table
from tests.builders import (
    append_to_archive,
    fetch_row,
    file_row,
    flat,
    page_html,
    record_row,
    collect_sorted,
)


@pytest.fixture
def casario(spark, tmp_path, capsys):
    """Return a CLI runner that resolves './name' arguments under tmp_path and returns stdout."""
    archive = tmp_path / "archive"
    append_to_archive(
        archive, "fetched_pages", [fetch_row(1, page_html(flat(), flat(price=400_000)))]
    )
    files = [file_row(1, [flat(9)]), file_row(2, "[{"), file_row(3, "")]
    append_to_archive(archive, "landing_files", files)
    listings = [flat(size="--m²"), *map(flat, range(1, 9))]
    records = [
        record_row(record_id, listing, week=record_id % 2)
        for record_id, listing in enumerate(listings)
    ]
    append_to_archive(archive, "page_records", records)

    def run_cli(command: str, *extra_args: str) -> str:
        args = [*command.split(), *extra_args]
        main([str(tmp_path / arg) if arg.startswith("./") else arg for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_batch_direct_and_streaming_pipelines_produce_reports(casario):
    casario("land ./archive ./landing")
    assert "6,000.00" in casario("report ./landing")
    assert "6,000.00" in casario("rank-pages ./archive ./direct")
    assert "6000.0" in casario("stream ./landing ./store ./checkpoint --rank-on value")
    assert "600000" in casario(
        "sql ./store", "SELECT sum(price) FROM streamed_listings"
    )
    casario("compact ./copy --from-stream ./store")
    assert "400000" in casario("show ./copy")


def test_archived_files_are_restored_and_audited(casario):
    casario("restore ./archive ./landing")
    assert "|malformed|2|" in casario("audit ./landing ./quarantine").replace(" ", "")
    assert "[{" in casario("show ./quarantine")
    casario("validate ./landing ./validated ./checkpoint")
    assert "[{" in casario("show ./validated/malformed")


def test_stores_are_built_and_maintained(spark, casario, tmp_path):
    casario("rebuild ./archive ./rebuilt --quarantine ./rejected")
    for _ in range(2):
        casario("append ./archive ./appended")
        casario("compact ./appended")
        casario("backfill ./archive ./backfilled")
    assert spark.read.parquet(f"{tmp_path}/rebuilt").count() == 8
    with pytest.raises(SystemExit, match="replaced as a whole"):
        casario("append ./archive ./rebuilt")
    stores = ("rejected", "appended", "backfilled")
    assert [Table(spark, tmp_path / store).read().count() for store in stores] == [
        1,
        8,
        8,
    ]
    assert "stale: " in casario("show ./appended")
    assert casario("export ./archive ./export").startswith(str(tmp_path / "export"))
    assert "|sul|9|1|" in casario("merge ./archive ./current --load-archive").replace(
        " ", ""
    )


def test_trained_price_model_scores_listings(spark, casario, tmp_path):
    casario("train price ./archive ./model")
    casario("score ./archive ./model --output ./scores")
    scores = collect_sorted(Table(spark, tmp_path / "scores").read(), "predicted_price")
    assert scores == [(pytest.approx(200_000),)] * 8
    assert "2025-01-06" in casario("serve ./archive ./model ./served ./checkpoint")


def test_queries_run_by_name_and_appear_in_help_with_descriptions(casario, capsys):
    assert "200K-300K" in casario("query price_bins_by_region ./archive")
    with pytest.raises(SystemExit):
        casario("query --help")
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in QUERIES.items()
    )
