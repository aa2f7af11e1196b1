"""Command-line interface for running jobs on source tables and managing a stored star schema."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyhouse import jobs
from tallyhouse.documents.changes import write_document_changes
from tallyhouse.documents.defined_views import fetch_view_rows
from tallyhouse.documents.export import VOTE_DOCUMENTS, write_documents
from tallyhouse.maintenance.erasure import get_closed_accounts, erase_accounts
from tallyhouse.plans.corrections import apply_corrections
from tallyhouse.plans.incremental import load_delivery, retry_rejects
from tallyhouse.plans.reports import (
    age_and_county_report,
    home_county_report,
    income_report,
)
from tallyhouse.plans.star_schema import FACT_VOTE, IntegrityError
from tallyhouse.plans.summary import refresh_summary
from tallyhouse.plans.warehouse import register_views
from tallyhouse.quality.repair import first_arrivals
from tallyhouse.schemas import VOTES
from tallyhouse.session import start_session
from tallyhouse.sources.store import NotPublished, Store
from tallyhouse.sources.tables import Sources
from tallyhouse.streaming.inbox import SourceChanged

REPORTS = {
    "age-and-county": age_and_county_report,
    "home-county": home_county_report,
    "income": income_report,
}


def _value(text: str) -> object:
    """Parse ``text`` as JSON, falling back to the raw string."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, got {text!r}")
    return name, _value(value)


def _validate_options(
    function: Callable, options: dict[str, object]
) -> dict[str, object]:
    """Return ``options``, or exit if any is not an optional parameter of ``function``."""
    parameters = inspect.signature(function).parameters.values()
    accepted = [param.name for param in parameters if param.default is not param.empty]
    if unknown := sorted(options.keys() - accepted):
        raise SystemExit(
            f"{function.__name__} does not take {unknown}; it takes {accepted}"
        )
    return options


def _write_or_show(result: DataFrame, output: str | None, width: int = 40) -> None:
    """Write Parquet to ``output``, or show the first rows truncated to ``width`` (0: no limit)."""
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=width)


def _open_published_store(target: str) -> Store:
    store = Store(start_session(), target)
    if not store.latest().number:
        raise SystemExit(f"nothing is published in {target}")
    return store


def _list_jobs(_: argparse.Namespace) -> None:
    """List the available jobs and their descriptions."""
    for name in jobs.__all__:
        print(f"{name:30}{inspect.getdoc(getattr(jobs, name)).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    """Run one job."""
    job = getattr(jobs, arguments.job)
    target_option = {"target": arguments.target} if arguments.target else {}
    options = _validate_options(job, dict(arguments.set) | target_option)
    _write_or_show(
        job(start_session(arguments.job), arguments.sources, **options),
        arguments.output,
    )


def _show_store(arguments: argparse.Namespace) -> None:
    """List a target's current and superseded table directories."""
    store = _open_published_store(arguments.target)
    release = store.latest()
    print(f"release {release.number}")
    for table, folders in sorted(release.folders.items()):
        for folder in folders:
            print(f"{table:26}{(store.root / folder).path}")
    for folder in store.superseded():
        print(f"{'(superseded)':26}{folder}")


def _print_paths(arguments: argparse.Namespace) -> None:
    """Print a table's current data paths for use by other programs."""
    release = _open_published_store(arguments.target).latest()
    if arguments.table not in release.folders:
        raise SystemExit(
            f"no table {arguments.table}; there are {sorted(release.folders)}"
        )
    for folder in release.folders[arguments.table]:
        print((release.root / folder).path)


def _load(arguments: argparse.Namespace) -> None:
    """Load a batch of votes into a stored star schema, creating it if needed."""
    spark = start_session()
    store = Store(spark, arguments.target)
    sources = Sources(spark, arguments.sources)
    votes = spark.read.schema(VOTES).parquet(arguments.votes)
    print(f"release {load_delivery(store, sources, votes, arguments.name).number}")


def _replay(arguments: argparse.Namespace) -> None:
    """Retry loading rejected votes into a stored star schema."""
    store = _open_published_store(arguments.target)
    repair = first_arrivals if arguments.drop_repeats else None
    retry_rejects(store, Sources(store.spark, arguments.sources), repair)


def _correct(arguments: argparse.Namespace) -> None:
    """Apply viewer and participant corrections to a stored star schema."""
    store = _open_published_store(arguments.target)
    apply_corrections(store, Sources(store.spark, arguments.sources))


def _erase(arguments: argparse.Namespace) -> None:
    """Erase the closed accounts from a stored warehouse."""
    store = _open_published_store(arguments.target)
    changes = Sources(store.spark, arguments.sources).read("viewer_changes")
    erase_accounts(store, get_closed_accounts(changes))


def _export(arguments: argparse.Namespace) -> None:
    """Export a stored star schema as documents and print the output path."""
    with _open_published_store(arguments.target).draft() as draft:
        draft.require(FACT_VOTE)
        write_documents(draft)
    print(*draft.paths(VOTE_DOCUMENTS))


def _fetch(arguments: argparse.Namespace) -> None:
    """Fetch the rows for one key from a stored view."""
    release = _open_published_store(arguments.target).latest()
    _write_or_show(
        fetch_view_rows(release, arguments.view, arguments.key),
        arguments.output,
        width=0,
    )


def _summarise(arguments: argparse.Namespace) -> None:
    """Create or refresh the summary table that speeds up reports."""
    with _open_published_store(arguments.target).draft() as draft:
        refresh_summary(draft)


def _report(arguments: argparse.Namespace) -> None:
    """Run a report against a stored star schema."""
    report = REPORTS[arguments.report]
    options = _validate_options(report, dict(arguments.set))
    _write_or_show(
        report(_open_published_store(arguments.target).latest(), **options),
        arguments.output,
    )


def _query(arguments: argparse.Namespace) -> None:
    """Run a Spark SQL query or EXPLAIN statement against a stored warehouse."""
    store = _open_published_store(arguments.target)
    register_views(store.latest())
    result = store.spark.sql(arguments.statement, args=dict(arguments.set))
    _write_or_show(result, arguments.output, width=0)


def _export_changes(arguments: argparse.Namespace) -> None:
    """Export document upserts and deletes since an earlier release."""
    store = _open_published_store(arguments.target)
    with store.draft() as draft:
        write_document_changes(draft, store.release(arguments.since))
    print(f"release {draft.number}")


def _build_parser() -> argparse.ArgumentParser:
    sources, target, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    sources.add_argument(
        "--sources", required=True, help="folder that holds the source tables"
    )
    target.add_argument("target", help="folder of stored tables")
    result.add_argument(
        "--output", help="new folder for the result; otherwise its top is shown"
    )
    result.add_argument(
        "--set", type=_option, action="append", default=[], metavar="NAME=VALUE"
    )

    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, action: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=action.__doc__, parents=parents)
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _list_jobs)
    run = add_command("run", _run_job, sources, result)
    run.add_argument("job", choices=jobs.__all__, metavar="JOB")
    run.add_argument(
        "--target", help="folder in which the job keeps the tables it stores"
    )
    add_command("show", _show_store, target)
    add_command("path", _print_paths, target).add_argument("table")
    load = add_command("load", _load, target, sources)
    load.add_argument(
        "--votes", required=True, help="Parquet file or folder of new votes"
    )
    load.add_argument(
        "--name", required=True, help="the delivery's name, which loads only once"
    )
    replay = add_command("replay", _replay, target, sources)
    replay.add_argument(
        "--drop-repeats", action="store_true", help="keep first arrivals only"
    )
    add_command("correct", _correct, target, sources)
    add_command("erase", _erase, target, sources)
    add_command("export", _export, target)
    fetch = add_command("fetch", _fetch, target, result)
    fetch.add_argument("view", help="the view's name")
    fetch.add_argument("key", type=_value, help="the key, as JSON or plain text")
    add_command("summarise", _summarise, target)
    add_command("report", _report, target, result).add_argument(
        "report", choices=REPORTS
    )
    add_command("sql", _query, target, result).add_argument("statement")
    changes = add_command("changes", _export_changes, target)
    changes.add_argument(
        "--since", required=True, type=int, help="the release last exported"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.action(arguments)
    except (NotPublished, IntegrityError, SourceChanged) as error:
        raise SystemExit(str(error)) from error
