"""Incrementally sync articles and daily features as archive files are added, changed or deleted.

A stored listing tracks each file's *version* (a hash of its metadata) and its article dates.
Versions are also aggregated into one digest per modification date. A sync compares digests first,
then the listings for the dates that differ, and reads only files with a new version. It rewrites
only the dates that have articles from those files or from deleted files.

Affected files are marked pending before any article changes, and the markers are cleared last. The
next sync therefore recovers from an interrupted one, even if the archive has changed in between.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.times import DateLike, is_on_dates, session_date
from tickerloom.operators import news_features
from tickerloom.operators.bars import join_ticker_days
from tickerloom.operators.partitioning import lookup_join
from tickerloom.operators.sentiment import Lexicon
from tickerloom.schemas import BAR_KEY, BAR_KEY_DDL, NEWS_FEATURES
from tickerloom.settings import MARKET_CLOSE
from tickerloom.sinks.keyed_table import KeyedTable
from tickerloom.sinks.stores import NewsFeatureStore
from tickerloom.sources import news_archive, news_pieces
from tickerloom.sources.trees import FileTree
from tickerloom.workspace import materialize, scratch_tables, create_local_df

_PENDING_STATUS = "pending"


class FileListing(KeyedTable):
    """Ingested files with their ``status`` and ``dates``. Pending files have a null ``version``."""

    schema = (
        "path string, modified_at timestamp_ntz, version bigint, ticker string, status string,"
        " dates array<date>"
    )
    key = ("path", "modified_at")
    date_column = "modified_at"


class ArticleStore(KeyedTable):
    """Archive articles, partitioned by the ``date`` of the trading session they apply to."""

    schema = (
        "path string, row_no bigint, date_time timestamp_ntz, ticker string, title string,"
        " body string, date date"
    )
    key = ("date", "ticker", "path", "row_no")


class ArchiveMirror:
    """Manages the listing, article and feature tables under ``path``. Single-writer only.

    A file is reloaded when its modification time, size or folder-to-ticker mapping changes, or when
    the mirror's options change. Call ``features.rescore`` after changing the lexicon.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lexicon: Lexicon,
        ingest_date: DateLike | None = None,
        time_formats: Sequence[str] = (),
        market_close: str = MARKET_CLOSE,
        period: str = "day",
    ):
        self.features = NewsFeatureStore(spark, f"{path}/features", period)
        self._listing = FileListing(spark, f"{path}/files", period)
        self._articles = ArticleStore(spark, f"{path}/articles", period)
        self._spark = spark
        self._lexicon = lexicon
        self._market_close = market_close
        self._reading = ingest_date, tuple(time_formats)

    def articles(
        self, start: DateLike | None = None, end: DateLike | None = None
    ) -> DataFrame:
        """Return the stored articles for trading sessions from ``start`` to ``end``."""
        return self._articles.read(start, end).drop("date")

    def rejects(self) -> DataFrame:
        """Return the currently rejected files as ``path, ticker, reason``."""
        return news_archive.rejects(
            self._listing.read().filter(F.col("version").isNotNull())
        )

    def sync_tree(
        self, root: str, folder_map: DataFrame, run_time: datetime | str
    ) -> DataFrame:
        """Sync from a directory tree and return the affected ticker-days with their ``change``.

        A missing ``data`` directory (e.g. a lost mount) raises an error instead of being treated as
        empty.
        """
        tree = FileTree(self._spark, root)
        if tree.entries("").filter("is_folder AND path = 'data'").isEmpty():
            raise FileNotFoundError(f"{root} has no data folder")
        listing = news_archive.list_archive_files(tree, folder_map)
        return self._sync(
            listing, partial(news_pieces.read_files, tree), folder_map, run_time
        )

    def sync_table(
        self, files: DataFrame, folder_map: DataFrame, run_time: datetime | str
    ) -> DataFrame:
        """Sync like ``sync_tree`` from a table of files, detecting edits by ``modified_at`` only."""

        def read_files(requested: DataFrame) -> DataFrame:
            min_date, max_date = requested.agg(F.min(_day()), F.max(_day())).first()
            candidates = files.filter(_day().between(min_date, max_date))
            return lookup_join(
                candidates, requested.select("path"), ["path"], "left_semi"
            )

        listing = files.select(
            "path", "modified_at", F.lit(None).cast("bigint").alias("size")
        )
        return self._sync(listing, read_files, folder_map, run_time)

    def report(self, changes: DataFrame) -> DataFrame:
        """Return stored and newly deleted ticker-days with their ``change`` (``same`` if none)."""
        joined = join_ticker_days(self.features.read(), changes, "full").fillna(
            "same", ["change"]
        )
        return joined.select(*BAR_KEY, "change", *NEWS_FEATURES)

    def _sync(
        self,
        listing: DataFrame,
        read_files: Callable[[DataFrame], DataFrame],
        folder_map: DataFrame,
        run_time: datetime | str,
    ) -> DataFrame:
        options = F.lit(repr((*map(str, self._reading), self._market_close)))
        cols = ["path", "modified_at", "size", "ticker"]
        version = F.xxhash64(*cols, options).alias("version")
        current = materialize(
            news_archive.join_folder_map(listing, folder_map).select(*cols, version)
        )
        digests = self._differing_digests(current)
        if not digests:
            return create_local_df(self._spark, [], f"{BAR_KEY_DDL}, change string")

        current = current.filter(is_on_dates("modified_at", digests))
        previous = self._listing.read_dates(digests)
        added = materialize(current.join(previous, ["path", "version"], "left_anti"))
        removed = materialize(previous.join(current, ["path", "version"], "left_anti"))
        with scratch_tables(self._spark) as write_scratch:
            parsed = news_archive.parse_archive(
                read_files(added), folder_map, *self._reading
            )
            trading_date = session_date("date_time", self._market_close)
            loaded = write_scratch(parsed.withColumn("date", trading_date))
            statuses = loaded.groupBy("path", "status").agg(
                F.collect_set("date").alias("dates")
            )
            new_entries = materialize(
                added.join(statuses, "path").select(previous.columns)
            )
            affected_files = removed.unionByName(new_entries)
            self._mark_pending(affected_files, digests)
            changes = self._replace_articles(
                affected_files, loaded.dropna(subset="date"), run_time
            )

        def replace_pending(stored: DataFrame) -> DataFrame:
            return stored.filter(F.col("version").isNotNull()).union(new_entries)

        self._listing.rewrite_dates(digests, replace_pending, marks=digests)
        return changes

    def _differing_digests(self, current: DataFrame) -> dict[str, int]:
        """Return the new digest for each modification date that changed since the last sync."""
        daily_digests = current.groupBy(_day().cast("string")).agg(F.bit_xor("version"))
        new = dict(daily_digests.collect())
        old = self._listing.marks()
        return {
            day: new.get(day, 0)
            for day in new | old
            if new.get(day, 0) != old.get(day, 0)
        }

    def _mark_pending(self, files: DataFrame, days: Mapping[str, int]) -> None:
        # Each file has at most two rows: its old version and its new one.
        dates = F.array_distinct(F.flatten(F.collect_list("dates"))).alias("dates")
        defaults = {
            "version": F.lit(None),
            "ticker": F.lit(None),
            "status": F.lit(_PENDING_STATUS),
        }
        pending = files.groupBy(*FileListing.key).agg(dates).withColumns(defaults)
        self._listing.upsert(
            pending, marks=dict.fromkeys(days, _PENDING_STATUS), known_unique=True
        )

    def _replace_articles(
        self, files: DataFrame, incoming: DataFrame, run_time: datetime | str
    ) -> DataFrame:
        """Replace the articles from ``files`` with ``incoming`` and recompute affected features."""
        was_pending = F.bool_or(F.col("version").isNull())
        file_dates = files.select(F.explode("dates").alias("date"), "version")
        dates = dict(file_dates.groupBy("date").agg(was_pending).collect())

        def join_files(stored: DataFrame, how: str) -> DataFrame:
            return lookup_join(
                stored, files.select("path"), ["path"], how, spread_by=["row_no"]
            )

        replaced = join_files(self._articles.read_dates(dates), "left_semi")
        # An interrupted sync may have deleted articles without recomputing their daily features.
        maybe_stale = self.features.read_dates(
            [day for day, pending in dates.items() if pending]
        )
        old, new, stale = (
            df.select(*BAR_KEY) for df in (replaced, incoming, maybe_stale)
        )
        affected_keys = materialize(old.union(new).union(stale).distinct())
        self._articles.rewrite_dates(
            dates,
            lambda df: join_files(df, "left_anti").unionByName(incoming[df.columns]),
        )
        articles = lookup_join(
            self._articles.read_dates(dates),
            affected_keys,
            BAR_KEY,
            "left_semi",
            ["path", "row_no"],
        )
        daily_features = news_features.daily_features(
            articles, self._lexicon, self._market_close
        )
        return self.features.revise(affected_keys, daily_features, run_time)


def _day() -> Column:
    return F.col("modified_at").cast("date")
