"""Load filings, build the credit models, and publish or show the results."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from debtdrift.errors import DataError, WarehouseBusyError
from debtdrift.jobs import build, incremental, load, nightly, publish, subset
from debtdrift.jobs.runs import single_run
from debtdrift.operators import extract, reports, selections, staging
from debtdrift.session import build_session
from debtdrift.sources.documents import Documents
from debtdrift.sources.rules import ConceptRules
from debtdrift.sources.schemas import TABLE_SCHEMAS
from debtdrift.sources.tables import FILES_PER_BATCH, RawTables, TableFolder
from debtdrift.sources.warehouse import Warehouse
from debtdrift.streaming import ingest, monitors

log = logging.getLogger(__name__)

STREAM_NAMES = ("facts", "documents", "ranking", "activity", "arrivals")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Return exit status 1 on a data error or if the warehouse is busy."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.run(Warehouse(spark or build_session(), options.warehouse), options)
    except (DataError, WarehouseBusyError) as exc:
        log.error("%s", exc)
        return 1
    return 0


def _cmd_first_run(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load documents into an empty warehouse, build it and publish the dashboard data."""
    nightly.first_run(
        warehouse, *_read_sources(warehouse.spark, options), strict=options.strict
    )


def _cmd_nightly(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load documents, rebuild and validate the models, and report stale companies."""
    nightly.run_daily_refresh(
        warehouse, *_read_sources(warehouse.spark, options), strict=options.strict
    )


def _cmd_adopt(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Initialize the raw tables from existing Parquet tables, without copying them."""
    load.adopt_raw_tables(warehouse, TableFolder(warehouse.spark, options.inputs))


def _cmd_load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load documents into the raw tables and show change counts per table."""
    with single_run(warehouse):
        result = load.run_load(
            warehouse, *_read_sources(warehouse.spark, options), strict=options.strict
        )
    result.audit().drop("cik").groupBy("table_name").sum().orderBy("table_name").show()


def _cmd_merge(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Merge extracted fact and filing loads into a built warehouse, and update its marts."""
    inputs = TableFolder(warehouse.spark, options.inputs)
    rules = _read_rules(warehouse.spark, options)
    with single_run(warehouse), warehouse.transaction():
        load.merge_filing_loads(warehouse, inputs.read("filing_loads"))
        changes = incremental.apply_fact_loads(
            warehouse, inputs.read("fact_loads"), rules, sound_only=True
        )
        build.rebuild_ranking(
            warehouse, staging.stage_filings(warehouse.read("raw_filings"))
        )
    changes.groupBy("change_type").count().orderBy("change_type").show()


def _cmd_build(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Quarantine invalid raw rows, then build and validate the models."""
    with single_run(warehouse):
        build.build_from_valid_rows(
            warehouse, _read_rules(warehouse.spark, options)
        ).raise_if_failed()


def _cmd_freshness(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Report the companies whose latest filed period has no ratios yet."""
    publish.report_freshness(warehouse).orderBy("position").show(
        options.rows, truncate=False
    )


def _cmd_publish(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Publish a snapshot of the marts and the dashboard data derived from it."""
    publish.publish_dashboard(
        warehouse, _read_input(warehouse.spark, options.basket, "basket")
    )


def _cmd_subset(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Copy the raw rows for the given tickers, then build and validate that subset."""
    target = Warehouse(warehouse.spark, options.copy)
    rules = _read_rules(warehouse.spark, options)
    counts = subset.build_subset(
        RawTables.of(warehouse), target, options.tickers, rules
    )
    counts.orderBy("ticker", "table_name").show(options.rows)


def _cmd_stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a streaming job on the files that land in the input folder."""
    inputs = TableFolder(warehouse.spark, options.inputs)
    rules = _read_rules(warehouse.spark, options)
    interval = options.interval

    def read_stream(name: str) -> DataFrame:
        return inputs.stream(name, options.files_per_batch)

    match options.job:
        case "facts":
            query = ingest.start_fact_upsert(
                warehouse, read_stream("fact_loads"), interval
            )
        case "documents":
            watch_list = extract.build_watch_list_lookup(
                warehouse.read("raw_companies")
            )
            documents = read_stream("fact_docs")
            query = ingest.start_document_ingest(
                warehouse, documents, watch_list, rules, interval
            )
        case "ranking":
            query = ingest.start_ranking_refresh(
                warehouse, read_stream("fact_loads"), rules, interval, sound_only=True
            )
        case "activity":
            query = monitors.start_load_activity(
                warehouse, read_stream("fact_loads"), interval
            )
        case "arrivals":
            loads = read_stream("filing_loads"), read_stream("fact_loads")
            query = monitors.start_filing_arrivals(warehouse, *loads, interval)
    query.awaitTermination()


def _cmd_ranking(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Show the published ranking for the given filters, with summary counts."""
    filters = [
        selections.Selection(
            0, options.sector, options.status, options.trend, options.score
        )
    ]
    filtered = selections.filter_ranking(
        publish.get_dashboard_warehouse(warehouse).read("companies"), filters
    )
    selections.selection_summary(filtered, filters).drop("filter_id").show()
    table = selections.build_ranking_table(filtered).orderBy("position")
    table.drop("filter_id", "position").show(options.rows, truncate=40)


def _cmd_history(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Show one company's published leverage and coverage by quarter."""
    metrics = publish.get_dashboard_warehouse(warehouse).read("metrics_quarterly")
    reports.get_ticker_history(metrics, options.ticker).show(options.rows)


def _read_input(spark: SparkSession, path: str, table: str) -> DataFrame:
    reader = spark.read.schema(TABLE_SCHEMAS[table])
    return (
        reader.csv(path, header=True) if path.endswith(".csv") else reader.parquet(path)
    )


def _read_rules(spark: SparkSession, options: argparse.Namespace) -> ConceptRules:
    if not options.rules:
        return ConceptRules.standard()
    return ConceptRules.from_table(_read_input(spark, options.rules, "concept_rules"))


def _read_sources(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[Documents, DataFrame, ConceptRules]:
    documents = Documents.open(spark, options.documents)
    return (
        documents,
        _read_input(spark, options.basket, "basket"),
        _read_rules(spark, options),
    )


_ARGUMENTS = {
    "--basket": {
        "required": True,
        "help": "watch list (ticker, subsector, display_name)",
    },
    "--copy": {
        "required": True,
        "help": "folder of the warehouse that receives the copy",
    },
    "--documents": {
        "required": True,
        "help": "folder of landed JSON files or document tables",
    },
    "--files-per-batch": {
        "type": int,
        "default": FILES_PER_BATCH,
        "help": "most files in a batch",
    },
    "--inputs": {"required": True, "help": "folder of Parquet input tables"},
    "--interval": {
        "help": "keep running, with a batch every so often, such as '1 minute'"
    },
    "--rows": {"type": int, "default": 50, "help": "how many rows to print"},
    "--rules": {"help": "concept rules to use instead of the standard ones"},
    "--score": {"type": float, "default": 0.0, "help": "lowest stress score to show"},
    "--sector": {"help": "pattern for the sector"},
    "--status": {"help": "pattern for the data status"},
    "--strict": {
        "action": "store_true",
        "help": "fail on faulty documents instead of skipping",
    },
    "--trend": {"help": "pattern for the trend"},
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "job": {"choices": STREAM_NAMES},
    "ticker": {},
    "tickers": {"nargs": "+"},
}
_LOAD_ARGUMENTS = ("--documents", "--basket", "--rules", "--strict")
_COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {
    "first-run": (_cmd_first_run, _LOAD_ARGUMENTS),
    "nightly": (_cmd_nightly, _LOAD_ARGUMENTS),
    "adopt": (_cmd_adopt, ["--inputs"]),
    "load": (_cmd_load, _LOAD_ARGUMENTS),
    "merge": (_cmd_merge, ["--inputs", "--rules"]),
    "build": (_cmd_build, ["--rules"]),
    "freshness": (_cmd_freshness, ["--rows"]),
    "publish": (_cmd_publish, ["--basket"]),
    "subset": (_cmd_subset, ["tickers", "--copy", "--rules", "--rows"]),
    "stream": (
        _cmd_stream,
        ["job", "--inputs", "--rules", "--interval", "--files-per-batch"],
    ),
    "ranking": (_cmd_ranking, ["--sector", "--status", "--trend", "--score", "--rows"]),
    "history": (_cmd_history, ["ticker", "--rows"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=__package__, description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in ("--warehouse", *arguments):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
