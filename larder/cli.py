"""Command-line interface. Failed commands exit with a non-zero status so that schedulers can detect them."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from fractions import Fraction
from pathlib import Path

from larder.catalog import catalog
from larder.jobs import backlog, compaction, corrections, repair, transfer
from larder.jobs.chain import run_pipeline
from larder.jobs.gold import refresh_gold
from larder.jobs.ingest import ingest
from larder.jobs.silver import load_silver
from larder.plans.marts import MART_NAMES, TOP_K
from larder.session import build_session
from larder.settings import DEFAULT_CLEANING_SETTINGS, CleaningSettings
from larder.sources.database import Database
from larder.sources.literals import literal_table
from larder.sources.warehouse import Warehouse
from larder.streaming import live_marts, loads, monitors
from larder.streaming.feed import FileStreamSource
from larder.vocabulary import STAPLES

FILE_FORMATS = ("json", "parquet")
STREAMS = {
    "bronze": loads.stream_bronze,
    "silver": loads.stream_silver,
    "region-nutrients": live_marts.stream_region_nutrients,
    "top-ingredients": live_marts.stream_top_ingredients,
    "axis-progress": monitors.stream_axis_progress,
    "api-health": monitors.stream_api_health,
}
REPAIRS = {
    "core": repair.reload_core,
    "tags": repair.reload_tags,
    "ingredients": repair.reload_ingredients,
    "dimensions": repair.grow_dimensions,
    "stored-names": repair.reclean_ingredients,
    "late-rows": repair.recover_late_rows,
    "orphan-links": repair.prune_orphan_links,
    "ledger": corrections.repair_ledger,
}
# Parsers for --set values, keyed by query parameter type. All other types are parsed as JSON.
PARAMETER_READERS = {
    datetime: datetime.fromisoformat,
    datetime | None: datetime.fromisoformat,
    CleaningSettings: lambda text: CleaningSettings(**json.loads(text)),
    Fraction: Fraction,
    str: str,
    str | None: str,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result, if any, as JSON."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)
    result = options.command(options)
    if result is not None:
        print(json.dumps(result))


def _run_pipeline_command(options: argparse.Namespace) -> Mapping:
    """Run ingest, the silver load and the gold refresh."""
    return run_pipeline(
        build_session(),
        options.landing,
        options.warehouse,
        options.format,
        options.settings,
    )


def _ingest_command(options: argparse.Namespace) -> Mapping:
    """Append new recipes from landed responses to bronze."""
    return ingest(build_session(), options.landing, options.warehouse, options.format)


def _silver_command(options: argparse.Namespace) -> Mapping:
    """Merge pending bronze rows into silver."""
    return load_silver(
        build_session(), options.warehouse, options.settings, options.backfill
    )


def _drain_command(options: argparse.Namespace) -> Mapping:
    """Merge a large bronze backlog into silver in bounded steps, committing after each step."""
    return backlog.drain_backlog(
        build_session(),
        options.warehouse,
        options.batch_size,
        options.batches_per_step,
        options.settings,
    )


def _edits_command(options: argparse.Namespace) -> Mapping:
    """Append new bronze versions of recipes that changed in the source."""
    return corrections.apply_edits(
        build_session(),
        options.landing,
        options.warehouse,
        options.format,
        options.settings,
    )


def _rollback_command(options: argparse.Namespace) -> Mapping:
    """Roll back the bronze and silver rows loaded by the given crawl runs."""
    warehouse = Warehouse(build_session(), options.warehouse)
    runs = literal_table(warehouse.spark, zip(options.batch_ids), "batch_id bigint")
    return corrections.roll_back_runs(warehouse, runs, options.settings)


def _gold_command(options: argparse.Namespace) -> Mapping:
    """Recompute the four marts."""
    return refresh_gold(
        build_session(),
        options.warehouse,
        ingredients_per_region=options.ingredients_per_region,
        recipes_per_nutrient=options.recipes_per_nutrient,
        stop_list=options.stop_list,
    )


def _stream_command(options: argparse.Namespace) -> None:
    """Stream files from a folder until caught up, or continuously at a trigger interval."""
    job = STREAMS[options.job]
    source = FileStreamSource(
        options.source, options.format, options.bytes_per_batch, options.interval
    )
    job(
        build_session(), source, options.warehouse, **_get_settings_kwargs(job, options)
    )


def _repair_command(options: argparse.Namespace) -> None:
    """Rebuild or repair one part of silver, or the ledger."""
    job = REPAIRS[options.job]
    job(
        Warehouse(build_session(), options.warehouse),
        **_get_settings_kwargs(job, options),
    )


def _compact_command(options: argparse.Namespace) -> Mapping:
    """Compact tables fragmented by incremental loads, and list unused folders."""
    warehouse = Warehouse(build_session(), options.warehouse)
    compaction.compact_tables(warehouse, *options.tables)
    if "bronze_recipes" in warehouse and not options.tables:
        compaction.compact_bronze(
            warehouse.spark, warehouse.folder, options.target_file_bytes
        )
    return {"unused_folders": warehouse.reopen().unused_folders()}


def _facts_command(options: argparse.Namespace) -> Mapping:
    """Export the dashboard fact table, partitioned by region."""
    return {
        "folder": transfer.export_facts(Warehouse(build_session(), options.warehouse))
    }


def _export_command(options: argparse.Namespace) -> Mapping:
    """Export tables to a database. Defaults to the core table and the marts."""
    tables = _parse_table_mapping(options.tables or ["silver_recipes", *MART_NAMES])
    return transfer.export_tables(
        Warehouse(build_session(), options.warehouse), options.connection, tables
    )


def _import_command(options: argparse.Namespace) -> Mapping:
    """Import tables from a database, overwriting the warehouse copies."""
    warehouse = Warehouse.create(build_session(), options.warehouse)
    return transfer.import_tables(
        warehouse, options.connection, _parse_table_mapping(options.tables)
    )


def _query_command(options: argparse.Namespace) -> None:
    """Show or save the result of a report, rehearsal or model."""
    query = catalog()[options.name]
    parameter_types = inspect.get_annotations(query)
    overrides = (override.split("=", 1) for override in options.set)
    parameters = {
        name: PARAMETER_READERS.get(parameter_types.get(name), json.loads)(text)
        for name, text in overrides
    }
    result = query(build_session(), options.warehouse, **parameters)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=60)


def _list_command(_: argparse.Namespace) -> None:
    """List the reports, rehearsals and models."""
    for name, query in catalog().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _get_settings_kwargs(
    job: Callable, options: argparse.Namespace
) -> dict[str, CleaningSettings]:
    return (
        {"settings": options.settings}
        if "settings" in inspect.signature(job).parameters
        else {}
    )


def _parse_table_mapping(table_specs: Sequence[str]) -> dict[str, str]:
    return {
        name: db_table or name
        for name, _, db_table in (spec.partition("=") for spec in table_specs)
    }


def _read_connection_file(path: str) -> Database:
    """Read connection settings from a JSON file, which keeps credentials out of the process list."""
    return Database(**json.loads(Path(path).read_text(encoding="utf-8")))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="larder", description="A recipe and nutrition warehouse."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable[[argparse.Namespace], Mapping | None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument("warehouse", help="the warehouse or snapshot folder")
        subparser.set_defaults(command=command)
        return subparser

    def add_cleaning_command(name: str, command: Callable) -> argparse.ArgumentParser:
        subparser = add_command(name, command)
        help_text = "JSON with any of whole_words, units and regions"
        subparser.add_argument(
            "--settings",
            type=PARAMETER_READERS[CleaningSettings],
            default=DEFAULT_CLEANING_SETTINGS,
            help=help_text,
        )
        return subparser

    run = add_cleaning_command("run", _run_pipeline_command)
    edits = add_cleaning_command("edits", _edits_command)
    for landing_parser in (run, edits, add_command("ingest", _ingest_command)):
        landing_parser.add_argument(
            "--landing", required=True, help="the folder of landed responses"
        )
        landing_parser.add_argument("--format", choices=FILE_FORMATS, default="json")
    silver = add_cleaning_command("silver", _silver_command)
    silver.add_argument(
        "--backfill", action="store_true", help="rebuild from all of bronze"
    )
    drain = add_cleaning_command("drain", _drain_command)
    drain.add_argument("--batch-size", type=int, default=backlog.BATCH_SIZE)
    drain.add_argument("--batches-per-step", type=int, default=backlog.BATCHES_PER_STEP)
    add_cleaning_command("roll-back", _rollback_command).add_argument(
        "batch_ids", nargs="+", type=int
    )

    gold = add_command("gold", _gold_command)
    gold.add_argument("--ingredients-per-region", type=int, default=TOP_K)
    gold.add_argument("--recipes-per-nutrient", type=int, default=TOP_K)
    gold.add_argument(
        "--stop-list",
        nargs="*",
        default=STAPLES,
        help="ingredients that are not ranked",
    )

    stream = add_cleaning_command("stream", _stream_command)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--source", required=True, help="the folder in which files arrive"
    )
    stream.add_argument(
        "--format", choices=FILE_FORMATS, default=FileStreamSource.file_format
    )
    stream.add_argument(
        "--bytes-per-batch", type=int, default=FileStreamSource.bytes_per_batch
    )
    stream.add_argument(
        "--interval",
        help='keep running, and look for files this often, as in "1 minute"',
    )

    add_cleaning_command("repair", _repair_command).add_argument("job", choices=REPAIRS)
    compact = add_command("compact", _compact_command)
    compact.add_argument("tables", nargs="*", help="by default, all that need it")
    compact.add_argument(
        "--target-file-bytes", type=int, default=compaction.TARGET_FILE_BYTES
    )
    add_command("facts", _facts_command)
    for transfer_parser, nargs in (
        (add_command("export", _export_command), "*"),
        (add_command("import", _import_command), "+"),
    ):
        transfer_parser.add_argument(
            "tables",
            nargs=nargs,
            metavar="TABLE",
            help="a name, or NAME=NAME_IN_THE_DATABASE",
        )
        transfer_parser.add_argument(
            "--connection",
            required=True,
            type=_read_connection_file,
            help="a JSON file: url, properties",
        )

    query = add_command("query", _query_command)
    query.add_argument("name", choices=catalog(), metavar="name")
    query.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")
    query.add_argument("--output", help="a new folder for the whole result as Parquet")
    query.add_argument(
        "--rows", type=int, default=50, help="how many rows to show without --output"
    )
    subparsers.add_parser("list", help=_list_command.__doc__).set_defaults(
        command=_list_command
    )
    return parser
