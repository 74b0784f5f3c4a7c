"""Run the lake's jobs, streams and named queries."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from marketsift.errors import MarketSiftError
from marketsift.jobs import ingest, refresh, reports, signals, silver, training
from marketsift.jobs.catch_up import catch_up
from marketsift.jobs.news import bootstrap_archive, refresh_news, story_table
from marketsift.market import Market
from marketsift.operators import calendars, screen
from marketsift.plans.catalog import QUERIES, run_query
from marketsift.session import get_session
from marketsift.settings import (
    DEFAULT_PROMPT_TEMPLATE,
    DEFAULTS,
    Settings,
    PromptTemplate,
)
from marketsift.sources.datasets import require_non_empty
from marketsift.sources.inputs import Inputs
from marketsift.sources.lake import Lake
from marketsift.sources.partitions import PERIOD_STARTS
from marketsift.streaming import fetch_health, news, news_windows, prices, universe
from marketsift.streaming.feed import StreamContext

STREAMS = {
    "price-ingest": prices.start_price_ingest,
    "prices": prices.start_price_upserts,
    "alerts": prices.start_alerts,
    "universe": universe.start_universe_state,
    "news-skew": news.start_news_skew,
    "stories": news.start_new_stories,
    "earnings-news": news.start_earnings_news,
    "sentiment-windows": news_windows.start_sentiment_windows,
    "news-bursts": news_windows.start_news_bursts,
    "fetch-health": fetch_health.start_fetch_health,
}

_WORDING_OPTIONS = tuple(
    f"--{field.name.replace('_', '-')}" for field in fields(PromptTemplate)
)
_ARGUMENTS = {
    "query": {"choices": QUERIES, "metavar": "QUERY", "help": "one of: %(choices)s"},
    "stream": {"choices": STREAMS},
    "symbol": {"help": "the ticker, matched exactly"},
    "--input": {"required": True, "help": "the folder to read from"},
    "--lake": {"required": True, "help": "the root folder of the lake"},
    "--output": {"required": True, "help": "the folder to write to"},
    "--save-as": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--run-date": {"help": "the trading day as YYYY-MM-DD; by default the latest"},
    "--min-score": {"type": float, "help": "the score that a symbol must reach"},
    "--start": {"help": "the first date; by default the earliest"},
    "--end": {"help": "the last date; by default the latest"},
    "--news-days": {
        "type": int,
        "help": "use the lake's archived news from so many days before the run date on",
    },
    "--every": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "--retire-former-members": {
        "action": "store_true",
        "default": None,
        "help": "mark symbols that left as inactive",
    },
    **{
        name: {"help": "replaces that passage of the bundles"}
        for name in _WORDING_OPTIONS
    },
}


class CommandContext:
    """Parsed options and lazily initialized dependencies for a CLI command."""

    def __init__(self, options: argparse.Namespace):
        self.options = options

    def _overridden[T](self, defaults: T) -> T:
        overrides = {
            field.name: getattr(self.options, field.name, None)
            for field in fields(defaults)
        }
        return replace(
            defaults,
            **{name: value for name, value in overrides.items() if value is not None},
        )

    @cached_property
    def spark(self) -> SparkSession:
        return get_session(self.options.master)

    @cached_property
    def settings(self) -> Settings:
        path = self.options.settings
        return self._overridden(Settings.from_toml(path) if path else DEFAULTS)

    @cached_property
    def wording(self) -> PromptTemplate:
        return self._overridden(DEFAULT_PROMPT_TEMPLATE)

    @cached_property
    def inputs(self) -> Inputs:
        return Inputs(self.spark, self.options.input)

    @cached_property
    def lake(self) -> Lake:
        options = self.options
        layout = options.buckets, options.period, options.parts
        return Lake(self.spark, options.lake, options.database, *layout)

    @cached_property
    def market(self) -> Market:
        return Market.from_lake(self.lake, self.settings)

    @cached_property
    def archived_news(self) -> reports.ArchivedNews:
        articles_df = self.lake.articles.read()
        require_non_empty(
            articles_df,
            "the lake has no article archive; adopt or refresh the news first",
        )
        return self._overridden(reports.ArchivedNews(articles_df))

    @cached_property
    def news(self) -> reports.News:
        use_current_news = self.options.news_days is None
        return (
            self.inputs.read("news_payloads")
            if use_current_news
            else self.archived_news
        )


Command = Callable[[CommandContext], None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


def _show(df: DataFrame, n_rows: int = 20) -> None:
    df.show(n_rows, truncate=60)


@_register_command("adopt", "--input", "--lake")
def _import_snapshots(call: CommandContext) -> None:
    """Copy the input folder's bronze snapshots into the lake."""
    ingest.import_snapshots(call.inputs, call.lake)


@_register_command("import-flat-universe", "--input", "--lake")
def _import_flat_universe(call: CommandContext) -> None:
    """Copy universe snapshots that are stored as one file per day into the lake."""
    ingest.import_flat_universe(call.options.input, call.lake)


@_register_command("import-flat-prices", "--input", "--lake")
def _import_flat_prices(call: CommandContext) -> None:
    """Copy price snapshots that are stored as one file per day into the lake."""
    profile_df = ingest.import_flat_prices(call.options.input, call.lake)
    _show(profile_df.orderBy(desc("ingestion_date")))


@_register_command("ingest-universe", "--input", "--lake")
def _ingest_universe(call: CommandContext) -> None:
    """Parse raw membership responses into universe snapshots."""
    ingest.ingest_universe(call.inputs, call.lake)


@_register_command("ingest-prices", "--input", "--lake")
def _ingest_prices(call: CommandContext) -> None:
    """Parse raw price responses into price snapshots."""
    ingest.ingest_prices(call.inputs, call.lake)


@_register_command("build-universe", "--lake", "--retire-former-members")
def _build_universe(call: CommandContext) -> None:
    """Rebuild the symbol table."""
    silver.build_universe(
        call.lake.bronze_universe.read(), call.lake, call.settings.retire_former_members
    )


@_register_command("build-prices", "--lake")
def _build_prices(call: CommandContext) -> None:
    """Rebuild the daily price table."""
    silver.build_prices(call.lake.bronze_prices.read(), call.lake)


@_register_command("build-news", "--input", "--lake")
def _build_news(call: CommandContext) -> None:
    """Rebuild the story table and the daily story sketches."""
    archive_df = call.inputs.read("news_articles")
    silver.build_news(archive_df, call.lake)
    silver.build_story_sketches(archive_df, call.lake.silver_universe.read(), call.lake)


@_register_command("build-history", "--lake")
def _build_history(call: CommandContext) -> None:
    """Rebuild the universe membership history and the version history of each bar."""
    silver.build_universe_history(call.lake.bronze_universe.read(), call.lake)
    silver.compact_prices(call.lake.bronze_prices.read(), call.lake)


@_register_command("merge-prices", "--lake")
def _merge_prices(call: CommandContext) -> None:
    """Merge new price snapshots into the incremental price table."""
    silver.merge_new_snapshots(call.lake)


@_register_command("refresh", "--input", "--lake", "--retire-former-members")
def _refresh(call: CommandContext) -> None:
    """Ingest members and prices, then rebuild the symbol and price tables."""
    refresh.refresh_lake(call.inputs, call.lake, call.settings)


@_register_command("adopt-news", "--input", "--lake")
def _bootstrap_news(call: CommandContext) -> None:
    """Bootstrap the lake's article archive and story table from the input folder's articles."""
    bootstrap_archive(call.inputs, call.lake)


@_register_command("refresh-news", "--input", "--lake")
def _refresh_news(call: CommandContext) -> None:
    """Archive the newly landed news responses and merge them into the story table."""
    refresh_news(call.inputs, call.lake)


@_register_command("fold-news", "--lake")
def _compact_news(call: CommandContext) -> None:
    """Compact the story table's batches into one to speed up reads."""
    story_table(call.lake).fold()


@_register_command(
    "daily",
    "--input",
    "--lake",
    "--run-date",
    "--min-score",
    "--retire-former-members",
    *_WORDING_OPTIONS,
)
def _run_daily(call: CommandContext) -> None:
    """Refresh the lake and publish the day's reports and bundles."""
    briefs_df = refresh.refresh_and_report(
        call.inputs, call.lake, call.settings, call.wording
    )
    _show(
        briefs_df.drop("summary", "bundle").orderBy("signal_rank"),
        call.settings.screen_size,
    )


@_register_command("dates", "--lake")
def _show_dates(call: CommandContext) -> None:
    """Show the most recent trading days."""
    _show(calendars.trading_days(call.market.prices).orderBy("recency_rank"))


@_register_command("signals", "--lake", "--run-date")
def _show_signals(call: CommandContext) -> None:
    """Show the top ten signals for the run date, whether or not they pass the screen."""
    _show(screen.shortlist_signals(call.market.daily_signals()).orderBy("signal_rank"))


@_register_command("screen", "--lake", "--run-date", "--min-score")
def _show_screen(call: CommandContext) -> None:
    """Show summary metrics and screen results for the run date."""
    screen_df, overview_df = call.market.screen()
    _show(overview_df)
    _show(screen_df.orderBy("signal_rank"), call.settings.screen_size)


@_register_command("symbol", "symbol", "--input", "--lake", "--run-date", "--news-days")
def _show_symbol(call: CommandContext) -> None:
    """Print one symbol's caption, summary, article cards, prices and signal row as Markdown."""
    print(reports.symbol_page(call.market, call.news, call.options.symbol))


@_register_command(
    "bundles",
    "--input",
    "--lake",
    "--output",
    "--run-date",
    "--news-days",
    *_WORDING_OPTIONS,
)
def _export_bundles(call: CommandContext) -> None:
    """Export every symbol's text bundle for the run date."""
    reports.export_bundles(
        call.market, call.news, call.options.output, wording=call.wording
    )


@_register_command(
    "bundle",
    "symbol",
    "--input",
    "--lake",
    "--output",
    "--run-date",
    "--news-days",
    *_WORDING_OPTIONS,
)
def _export_bundle(call: CommandContext) -> None:
    """Export one symbol's text bundle for the run date and print the file path."""
    symbol = call.options.symbol
    output_dir = call.options.output
    print(
        reports.export_bundle(
            call.market, call.news, symbol, output_dir, wording=call.wording
        )
    )


@_register_command(
    "backfill-reports", "--lake", "--start", "--end", "--news-days", *_WORDING_OPTIONS
)
def _backfill_reports(call: CommandContext) -> None:
    """Backfill each screen entry's summary and bundle over a date range, using each date's news."""
    table = call.lake.past_reports
    date_range = (call.options.start, call.options.end)
    reports.backfill_reports(
        call.market, call.archived_news, table, *date_range, call.wording
    )


@_register_command("stored-bundle", "symbol", "--lake", "--output", "--run-date")
def _export_stored_bundle(call: CommandContext) -> None:
    """Export a backfilled bundle and print the file path."""
    symbol = call.options.symbol
    run_date = call.market.resolve_run_date()
    print(
        reports.export_stored_bundle(
            call.lake.past_reports, symbol, run_date, call.options.output
        )
    )


@_register_command("backfill", "--lake", "--start", "--end")
def _backfill(call: CommandContext) -> None:
    """Backfill signals for a date range."""
    signals.backfill_signals(
        call.market, call.lake.signals, call.options.start, call.options.end
    )


@_register_command("catch-up", "--lake", "--retire-former-members")
def _catch_up(call: CommandContext) -> None:
    """Apply new, late and rerun snapshots to silver, signals and screens; count screen changes."""
    _show(
        catch_up(call.lake, call.settings).screen_changes.groupBy("change_kind").count()
    )


@_register_command("update-signals", "--lake", "--retire-former-members")
def _update_signals(call: CommandContext) -> None:
    """Run the same incremental update as catch-up, but count the changed signal rows."""
    _show(catch_up(call.lake, call.settings).revisions.groupBy("change_kind").count())


@_register_command("train-tone", "--input", "--output")
def _train_tone(call: CommandContext) -> None:
    """Train the article tone model, and save it with its report and predictions."""
    archive_df = call.inputs.read("news_articles")
    labels_df = call.inputs.read("article_labels")
    training.train_tone_model(archive_df, labels_df, call.options.output)


@_register_command("train-next-bar", "--lake", "--output")
def _train_next_bar(call: CommandContext) -> None:
    """Train the watch-list model, and save it with its report and predictions."""
    training.train_next_bar_model(call.market, call.options.output)


@_register_command("stream", "stream", "--input", "--lake", "--every")
def _run_stream(call: CommandContext) -> None:
    """Run a streaming query on data that has arrived since its last run."""
    stream_context = StreamContext(
        call.inputs, call.lake, call.settings, call.options.every
    )
    STREAMS[call.options.stream](stream_context).awaitTermination()


@_register_command(
    "query", "query", "--input", "--run-date", "--min-score", "--save-as"
)
def _run_query(call: CommandContext) -> None:
    """Run a named query on an input folder."""
    result_df = run_query(
        call.options.query, call.spark, call.options.input, call.settings
    )
    if call.options.save_as:
        result_df.write.parquet(call.options.save_as)
    else:
        _show(result_df)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketsift", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default that of the Spark configuration"
    )
    parser.add_argument("--settings", help="a TOML file of lookbacks and thresholds")
    parser.add_argument(
        "--database", default="default", help="where the lake's tables are named"
    )
    parser.add_argument(
        "--buckets", type=int, help="bucket the symbol and price tables by symbol"
    )
    parser.add_argument(
        "--period",
        choices=PERIOD_STARTS,
        default=Lake.period,
        help="a dated table's partitions",
    )
    parser.add_argument(
        "--parts",
        type=int,
        default=Lake.n_parts,
        help="how many partitions other tables have",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketsift").setLevel(logging.INFO)
    try:
        options.run(CommandContext(options))
    except MarketSiftError as error:
        print(f"marketsift: {error}", file=sys.stderr)
        return 1
    return 0
