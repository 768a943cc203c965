"""Incrementally update each date's buy list as new candidates arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerloom.functions.times import DateLike
from tickerloom.operators import portfolio
from tickerloom.settings import PortfolioRules
from tickerloom.sinks.keyed_table import KeyedTable
from tickerloom.streaming import running

_CANDIDATE_COLUMNS = [
    "date",
    "ticker",
    "pred_prob",
    "close",
    "atr14",
    "value_traded_ma20",
]


class LiveBuyListStore(KeyedTable):
    """Each date's picks, with the close and ATR needed to re-rank them against new candidates."""

    schema = (
        "date date, ticker string, pred_prob double, weight double, atr_pct double, "
        "value_traded_ma20 double, sector string, close double, atr14 double"
    )
    key = ("date", "ticker")

    def lists(
        self, start: DateLike | None = None, end: DateLike | None = None
    ) -> DataFrame:
        return portfolio.select_buy_list_columns(self.read(start, end))


def start_buy_list_stream(
    candidates: DataFrame,
    sectors: DataFrame,
    table: LiveBuyListStore,
    checkpoint: str,
    rules: PortfolioRules = PortfolioRules(),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Rebuild the buy lists for each micro-batch's dates from its rows and the current picks.

    New candidates can only lower a ticker's rank, both within its sector and overall. A dropped
    ticker can never requalify, so the picks are the only state needed, and replaying a batch is
    idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dates = [row["date"] for row in batch_df.select("date").distinct().collect()]
        if not dates:
            return
        current_picks = table.read(min(dates), max(dates)).filter(
            F.col("date").isin(dates)
        )
        all_candidates = current_picks.select(*_CANDIDATE_COLUMNS).unionByName(
            batch_df.select(*_CANDIDATE_COLUMNS)
        )
        picks = portfolio.select_picks(all_candidates, sectors, rules)
        table.replace_dates(
            portfolio.assign_weights(picks, rules.weight_cap), known_unique=True
        )

    return running.start_foreach_batch(
        candidates, process_batch, checkpoint, trigger_interval
    )
