"""Command-line interface. Run ``python -m tickerloom --help`` for usage."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from tickerloom.errors import NoPriceSourceError, ShortHistoryError
from tickerloom.functions.times import as_date
from tickerloom.operators.sentiment import Lexicon
from tickerloom.session import build_session
from tickerloom.settings import ALGORITHMS, ModelSettings, PortfolioRules
from tickerloom.sinks import buy_list_file, database
from tickerloom.sinks.archive_mirror import ArchiveMirror
from tickerloom.sinks.stores import NewsFeatureStore, SignalStore
from tickerloom.sources import config_files, news_archive
from tickerloom.sources.price_exports import ExportPriceSource
from tickerloom.sources.prices import (
    FeedPriceSource,
    JdbcPriceSource,
    PriceSource,
    StoredPrices,
)
from tickerloom.storage import Location
from tickerloom.strategy import Inputs, Strategy

_JOB_MODULES = (
    "prices",
    "archive",
    "news",
    "features",
    "evaluation",
    "portfolio",
    "models",
)
_EXPORTS = {
    "features": (NewsFeatureStore, database.NEWS_FEATURES_TABLE),
    "signals": (SignalStore, database.SIGNALS_TABLE),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tickerloom").setLevel(logging.INFO)
    try:
        options.run(build_session(options.master), options)
    except (NoPriceSourceError, ShortHistoryError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def jobs() -> dict[str, Callable]:
    """Return the built-in jobs in ``tickerloom.plans``, keyed by name."""
    modules = [
        importlib.import_module(f"tickerloom.plans.{name}") for name in _JOB_MODULES
    ]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickerloom")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)

    buy_list_parser = subparsers.add_parser(
        "buy-list", help="train on prices and news, and write a buy list"
    )
    buy_list_parser.set_defaults(run=_write_buy_list)
    price_group = buy_list_parser.add_argument_group("prices (at least one source)")
    price_group.add_argument(
        "--database", help="a JDBC URL, or the path of a Parquet extract"
    )
    price_group.add_argument(
        "--schema", help="YAML file with the database's table and column names"
    )
    price_group.add_argument(
        "--jdbc-options", help="YAML file of JDBC options, such as user and password"
    )
    price_group.add_argument("--feed", help="Parquet files of the broker feed")
    price_group.add_argument(
        "--export", help="a folder with a CSV export of daily bars"
    )
    price_group.add_argument(
        "--source", choices=("database", "feed", "export"), help="which to try first"
    )
    price_group.add_argument(
        "--check-bars", action="store_true", help="refuse conflicting bars"
    )
    price_group.add_argument(
        "--start", type=as_date, help="use only the bars from this day on"
    )
    price_group.add_argument(
        "--tickers", nargs="+", help="use only the bars of these tickers"
    )
    _add_news_options(buy_list_parser.add_argument_group("news"))
    model_group = buy_list_parser.add_argument_group("model and list")
    model_group.add_argument(
        "--algo", choices=ALGORITHMS, default=ModelSettings.algorithm
    )
    model_group.add_argument("--threshold", type=float, default=ModelSettings.threshold)
    _add_forest_options(model_group)
    model_group.add_argument("--top-k", type=int, default=PortfolioRules.top_k)
    model_group.add_argument(
        "--as-of",
        type=as_date,
        help="list this day, rather than the last validation date",
    )
    model_group.add_argument(
        "--output", required=True, help="the CSV file to write or replace"
    )

    sync_parser = subparsers.add_parser(
        "sync-news", help="bring stored articles and features up to date"
    )
    sync_parser.set_defaults(run=_sync_news)
    _add_news_options(sync_parser)
    sync_parser.add_argument(
        "--mirror", required=True, help="the folder of the stored tables"
    )

    export_parser = subparsers.add_parser(
        "export", help="copy a stored table into a database, by key"
    )
    export_parser.set_defaults(run=_export)
    export_parser.add_argument("table", choices=_EXPORTS)
    export_parser.add_argument(
        "--store", required=True, help="the folder of the stored table"
    )
    export_parser.add_argument(
        "--start", type=as_date, help="export only the rows from this day on"
    )
    export_parser.add_argument("--database", required=True, help="a JDBC URL")
    export_parser.add_argument("--jdbc-options", help="YAML file of JDBC options")

    job_summaries = "\n".join(
        f"  {name}: {job.__doc__.splitlines()[0]}"
        for name, job in sorted(jobs().items())
    )
    job_parser = subparsers.add_parser(
        "job",
        help="run a ready-made job on a folder of tables",
        epilog=f"jobs:\n{job_summaries}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    job_parser.set_defaults(run=_run_job)
    job_parser.add_argument("name", choices=sorted(jobs()), metavar="NAME")
    job_parser.add_argument(
        "--data-dir", required=True, help="the folder of Parquet tables"
    )
    job_parser.add_argument(
        "--output", help="a new Parquet folder; without it, some rows are shown"
    )
    _add_forest_options(
        job_parser.add_argument_group("jobs that fit one kind of forest")
    )
    return parser


def _add_news_options(group) -> None:
    group.add_argument(
        "--news-root", required=True, help="the folder that holds data/FOLDER/"
    )
    group.add_argument(
        "--folder-map", required=True, help="YAML file mapping folders to tickers"
    )
    group.add_argument("--lexicon", required=True, help="YAML file of weighted terms")
    group.add_argument(
        "--time-formats", nargs="+", default=(), help="such as 'yyyy.MM.dd HH:mm'"
    )


def _add_forest_options(group) -> None:
    group.add_argument("--trees", type=int, default=ModelSettings.trees)
    group.add_argument("--max-depth", type=int, default=ModelSettings.max_depth)
    group.add_argument(
        "--balance-per-tree",
        action="store_true",
        help="balance classes in each tree's own sample",
    )


def _get_forest_options(options: argparse.Namespace) -> dict:
    return {
        name: getattr(options, name)
        for name in ("trees", "max_depth", "balance_per_tree")
    }


def _load_jdbc_options(spark: SparkSession, options: argparse.Namespace) -> dict:
    return (
        config_files.read_yaml(spark, options.jdbc_options)
        if options.jdbc_options
        else {}
    )


def _build_price_sources(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, PriceSource]:
    sources: dict[str, PriceSource] = {}
    if options.database:
        table, columns = config_files.read_price_table_config(spark, options.schema)
        if options.database.startswith("jdbc:"):
            jdbc_options = _load_jdbc_options(spark, options)
            sources["database"] = JdbcPriceSource(
                options.database, table, columns, jdbc_options
            )
        else:
            sources["database"] = StoredPrices(options.database, columns)
    if options.feed:
        sources["feed"] = FeedPriceSource(options.feed)
    if options.export:
        sources["export"] = ExportPriceSource(options.export)
    return sources


def _write_buy_list(spark: SparkSession, options: argparse.Namespace) -> None:
    folder_map = config_files.read_folder_map(spark, options.folder_map)
    inputs = Inputs(
        _build_price_sources(spark, options),
        news_archive.read_archive_files(spark, options.news_root, folder_map),
        folder_map,
        config_files.read_lexicon(spark, options.lexicon),
        check_bars=options.check_bars,
        start=options.start,
        tickers=options.tickers,
        time_formats=options.time_formats,
    )
    model_settings = ModelSettings(
        options.algo, options.threshold, **_get_forest_options(options)
    )
    strategy = Strategy(model_settings, PortfolioRules(top_k=options.top_k))
    if options.as_of is None:
        strategy.daily_buy_list(inputs, options.output, options.source)
    else:
        buy_list = strategy.buy_list_as_of(inputs, options.as_of, options.source)
        buy_list_file.write(buy_list, options.output)
    print(f"wrote {options.output}")


def _sync_news(spark: SparkSession, options: argparse.Namespace) -> None:
    lexicon = Lexicon(config_files.read_lexicon(spark, options.lexicon))
    folder_map = config_files.read_folder_map(spark, options.folder_map)
    mirror = ArchiveMirror(
        spark, options.mirror, lexicon, time_formats=options.time_formats
    )
    changes = mirror.sync_tree(options.news_root, folder_map, datetime.now())
    counts = [
        f"{n} {change}"
        for change, n in sorted(changes.groupBy("change").count().collect())
    ]
    print(f"ticker-days: {', '.join(counts) or 'no change'}")


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    store_cls, table = _EXPORTS[options.table]
    if not Location(spark, options.store).is_folder():
        raise SystemExit(f"{options.store} holds no table")
    df = store_cls(spark, options.store).read(options.start)
    database.upsert(df, options.database, table, _load_jdbc_options(spark, options))


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = jobs()[options.name]
    forest_options = _get_forest_options(options)
    if settings_param := inspect.signature(job).parameters.get("settings"):
        job = partial(job, settings=replace(settings_param.default, **forest_options))
    elif ModelSettings(**forest_options) != ModelSettings():
        raise SystemExit(f"{options.name} takes neither --trees nor --max-depth")
    result = job(spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
