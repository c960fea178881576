"""Command-line entry points for running the jobs manually or from a scheduler."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotbook.operators.cost_basis import COST_METHODS, WEIGHTED_AVERAGE
from lotbook.operators.securities import ids_to_dataframe, select_refresh_targets
from lotbook.operators.valuation import open_positions
from lotbook.plans import daily_run
from lotbook.plans.ledger_sync import RETIRED, apply_corrections, sync_ledger
from lotbook.plans.price_loads import backfill_prices
from lotbook.queries.catalogue import QUERIES
from lotbook.schemas import PAYLOADS_SCHEMA
from lotbook.session import build_session
from lotbook.sources.files import (
    SHEET_FORMATS,
    read_downloads,
    read_payloads,
    read_sheet,
)
from lotbook.sources.snapshot import Snapshot
from lotbook.sources.stores import (
    AUDIT,
    PriceStore,
    StoreLocations,
    ledger_table,
    master_table,
)
from lotbook.streaming.feed import stream_market_data
from lotbook.streaming.runner import StreamConfig, read_file_stream
from lotbook.streaming.worksheets import stream_worksheet_files

PREVIEW_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and write its result to ``--output``, or show a preview if that is unset."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("lotbook").setLevel(logging.INFO)
    result = args.command(build_session(), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(PREVIEW_ROWS, truncate=False)


def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Copy the ledger, master and bars of a snapshot into new stores."""
    snapshot = Snapshot(spark, args.snapshot)
    prices = PriceStore(spark, args.stores.prices)
    ledger = ledger_table(spark, args.stores.ledger)
    master = master_table(spark, args.stores.master)
    ledger.adopt(snapshot.path("ledger"))
    master.adopt(snapshot.path("securities"))
    prices.adopt(snapshot.path("eod_prices"))
    for table in (ledger, master, prices):
        table.compact()


def _sync(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append the worksheet's new trades to the ledger."""
    sheet = _read_sheet(spark, args)
    return daily_run.retry_once(
        lambda: sync_ledger(sheet, args.stores.ledger)
    ).recorded(AUDIT)


def _bootstrap(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create the master and the price store from landed responses."""
    payloads = read_payloads(spark, args.responses)
    return daily_run.bootstrap_market_data(
        payloads, _read_stored_ledger(spark, args), args.stores
    )


def _feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the master and upsert the daily bars."""
    payloads = read_payloads(spark, args.responses)
    return daily_run.run_market_data_feed(
        payloads, _read_stored_ledger(spark, args), args.stores
    )


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reload the full price history of some ids, or of the whole master."""
    master = master_table(spark, args.stores.master).read()
    ids = select_refresh_targets(master, ids_to_dataframe(spark, args.ids))
    return backfill_prices(
        read_payloads(spark, args.responses), ids, args.stores.prices
    )


def _value(spark: SparkSession, args: Namespace) -> DataFrame:
    """Value the stored ledger at the stored prices."""
    positions = daily_run.value_stores(spark, args.stores, args.as_of, args.method)
    return open_positions(positions) if args.open_only else positions


def _close(spark: SparkSession, args: Namespace) -> DataFrame:
    """Sync the ledger, run the feed and value the positions."""
    sheet = _read_sheet(spark, args)
    payloads = read_payloads(spark, args.responses)
    return daily_run.nightly_close(
        sheet, payloads, args.stores, args.as_of, args.method
    )


def _correct(spark: SparkSession, args: Namespace) -> DataFrame:
    """Sync the ledger, apply the newest export's edits and later fills, and list retired rows."""
    return apply_corrections(_read_sheet(spark, args), args.stores.ledger).recorded(
        RETIRED
    )


def _explain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the close, and explain each position's change in profit since the last report."""
    sheet = _read_sheet(spark, args)
    payloads = read_payloads(spark, args.responses)
    date_range = args.since, args.as_of
    return daily_run.close_and_explain(sheet, payloads, args.stores, *date_range)


def _stream_sheet(spark: SparkSession, args: Namespace) -> None:
    """Keep appending new trades as exports land: by default JSON lines, or CSV if they are bare."""
    config = StreamConfig(args.progress, args.interval)
    ledger_path = args.stores.ledger
    file_format = args.format or ("csv" if args.bare else "json")
    query = stream_worksheet_files(
        spark, args.sheet, config, ledger_path, file_format, args.bare
    )
    query.awaitTermination()


def _stream_prices(spark: SparkSession, args: Namespace) -> None:
    """Keep the daily bars current as responses land and new tickers are traded."""
    payloads = read_file_stream(
        spark, args.responses, PAYLOADS_SCHEMA, "json", mode="FAILFAST"
    )
    config = StreamConfig(args.progress, args.interval)
    stream_market_data(
        payloads, config, args.stores, keep_master=args.master
    ).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a snapshot."""
    return QUERIES[args.name](spark, args.snapshot)


def _read_sheet(spark: SparkSession, args: Namespace) -> DataFrame:
    reader = read_downloads if args.bare else read_sheet
    return reader(spark, args.sheet, args.format or "csv")


def _read_stored_ledger(spark: SparkSession, args: Namespace) -> DataFrame:
    return ledger_table(spark, args.stores.ledger).require().read()


_OPTIONS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--snapshot": {
        "required": True,
        "help": "folder with one Parquet table per dataset",
    },
    "--stores": {
        "required": True,
        "type": StoreLocations.under,
        "help": "folder of the stores",
    },
    "--sheet": {"required": True, "help": "folder of worksheet exports"},
    "--format": {"choices": SHEET_FORMATS, "help": "format of the exports"},
    "--bare": {
        "action": "store_true",
        "help": "the exports lack row_id and exported_at",
    },
    "--responses": {
        "required": True,
        "help": "folder of quote responses as JSON lines",
    },
    "--ids": {
        "nargs": "*",
        "default": [],
        "help": "ids to reload; all if none are given",
    },
    "--as-of": {"required": True, "type": date.fromisoformat, "help": "valuation day"},
    "--since": {
        "required": True,
        "type": date.fromisoformat,
        "help": "day of the last report",
    },
    "--method": {
        "choices": COST_METHODS,
        "default": WEIGHTED_AVERAGE,
        "help": "cost method",
    },
    "--open-only": {"action": "store_true", "help": "leave out closed positions"},
    "--master": {
        "action": "store_true",
        "help": "keep the security master current too",
    },
    "--progress": {
        "required": True,
        "help": "shared folder for the stream's checkpoint",
    },
    "--interval": {
        "help": "time between batches, such as '1 minute'; without it, run dry once"
    },
    "--output": {"help": "new folder for the whole result as Parquet"},
}
_COMMANDS = {
    "migrate": (_migrate, "--snapshot --stores"),
    "sync": (_sync, "--sheet --format --bare --stores --output"),
    "bootstrap": (_bootstrap, "--responses --stores --output"),
    "feed": (_feed, "--responses --stores --output"),
    "backfill": (_backfill, "--responses --stores --ids --output"),
    "value": (_value, "--stores --as-of --method --open-only --output"),
    "close": (
        _close,
        "--sheet --format --bare --responses --stores --as-of --method --output",
    ),
    "correct": (_correct, "--sheet --format --bare --stores --output"),
    "explain": (
        _explain,
        "--sheet --format --bare --responses --stores --since --as-of --output",
    ),
    "follow-sheet": (
        _stream_sheet,
        "--sheet --format --bare --stores --progress --interval",
    ),
    "follow-prices": (
        _stream_prices,
        "--responses --stores --master --progress --interval",
    ),
    "query": (_query, "name --snapshot --output"),
}


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="lotbook", description="Investment accounting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser
