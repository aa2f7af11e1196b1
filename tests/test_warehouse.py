"""Tests for the resumable warehouse pipeline and the job CLI."""

import pytest

from tallyhouse import cli, jobs
from tallyhouse.documents.export import VOTE_DOCUMENTS
from tallyhouse.plans import warehouse
from tallyhouse.plans.star_schema import FACT_VOTE
from tests.compare import rows
from tests.made_up import SMALL_VOTES

EXPECTED_TOTALS = {"star": 15, "reports": 14, "export": 15, "view": 1, "selector": 1}


def test_interrupted_run_resumes_and_changed_sources_start_new_run(
    spark, small_dir, write_sources, store, target, monkeypatch
):
    original_write_documents = warehouse.write_documents

    def export_and_interrupt(draft):
        original_write_documents(draft)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(warehouse, "write_documents", export_and_interrupt)
        jobs.run_warehouse(spark, small_dir, target=target)
    fact_paths = store.latest().paths(FACT_VOTE)
    assert fact_paths and not store.latest().paths(VOTE_DOCUMENTS)

    for _ in range(2):
        assert (
            dict(jobs.run_warehouse(spark, small_dir, target=target).collect())
            == EXPECTED_TOTALS
        )
        assert (store.latest().number, store.latest().paths(FACT_VOTE)) == (
            5,
            fact_paths,
        )

    new_totals_df = jobs.run_warehouse(
        spark, write_sources(votes=SMALL_VOTES[:3]), target=target
    )
    assert dict(new_totals_df.collect()) == {
        "star": 3,
        "reports": 3,
        "export": 3,
        "view": 0,
        "selector": 0,
    }


def test_cli_lists_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == jobs.__all__
    assert all(line.endswith(".") for line in lines)


def test_cli_runs_job_with_options(spark, small_dir, target, tmp_path, capsys):
    output_dir = str(tmp_path / "output")
    cli.main(
        [
            "run",
            "reload_edition",
            "--sources",
            small_dir,
            "--target",
            target,
            "--output",
            output_dir,
        ]
        + ["--set", "year=2023", "--set", "cutoff=2014-01-01"]
    )
    editions_df = spark.read.parquet(output_dir).select("edition_year", "vote_rows")
    assert rows(editions_df) == [(2013, 3), (2023, 1)]
    cli.main(["show", target])
    assert "priced_votes" in capsys.readouterr().out


def test_cli_lists_valid_options_on_unknown_option(small_dir):
    with pytest.raises(SystemExit, match="places"):
        cli.main(["run", "county_favourites", "--sources", small_dir, "--set", "top=2"])
