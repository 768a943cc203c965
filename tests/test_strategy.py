"""End-to-end strategy tests: out-of-sample model quality and consistency between outputs."""

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_rows_equal, collect_rows, run_sql, write_tree
from tickerloom import cli, strategy
from tickerloom.errors import ShortHistoryError
from tickerloom.plans import features_sql, models, prices_sql
from tickerloom.plans.inputs import Tables
from tickerloom.schemas import FEATURES, PRICE_FEATURES
from tickerloom.settings import ModelSettings, PortfolioRules
from tickerloom.sinks.stores import SignalStore
from tickerloom.sources import config_files
from tickerloom.sources.prices import StoredPrices
from tickerloom.strategy import Strategy

SMALL_FOREST_SETTINGS = ModelSettings(trees=5, max_depth=3)


def sql_to_pandas(sql, data_dir):
    columns, rows = run_sql(sql, data_dir)
    return pd.DataFrame(rows, columns=columns)


@pytest.fixture(scope="module")
def training_rows(data_dir):
    return sql_to_pandas(features_sql.TRAINING_SET, data_dir)


@pytest.fixture(scope="module")
def roles(data_dir):
    return sql_to_pandas(features_sql.FOLD_ROLES, data_dir)


def filter_eligible(df):
    return df[(df["close"] >= 300) & (df["atr14"] / df["close"] <= 0.08)]


def assert_expected_weights(picks, daily_rows):
    """Assert that the picks have inverse-volatility weights, given one date's ``daily_rows``."""
    matched = picks[["ticker", "weight"]].merge(
        filter_eligible(daily_rows), on="ticker"
    )
    assert len(matched) == len(picks) > 0
    expected = brute_force.inverse_volatility_weights(
        list(matched["atr14"] / matched["close"])
    )
    assert list(matched["weight"]) == pytest.approx(expected)


def expected_metrics(df):
    f1_numerator = 2 * (df["pred"] * df["y"]).sum()
    daily_returns = (df["ret_net_t1"] * df["pred"]).groupby(df["date"]).mean().fillna(0)
    return (
        len(df),
        brute_force.auc(df["pred_prob"], df["y"]),
        f1_numerator / (df["pred"].sum() + df["y"].sum()),
        (df["pred"] == df["y"]).mean(),
        np.prod(1 + daily_returns) - 1,
    )


def test_backtest_compounds_daily_weighted_returns(spark, data_dir):
    rf_strategy = Strategy(SMALL_FOREST_SETTINGS, PortfolioRules(top_k=12))
    panel = Tables(spark, data_dir).panel()
    predictions = rf_strategy.run(panel).predictions.toArrow().to_pandas()
    expected, equity = [], [1.0]
    for trade_date, rows in predictions.groupby("date"):
        picks = filter_eligible(rows).sort_values(
            ["pred_prob", "ticker"], ascending=[False, True]
        )[:12]
        weights = brute_force.inverse_volatility_weights(
            list(picks["atr14"] / picks["close"])
        )
        daily_return = (picks["ret_net_t1"] * weights).sum()
        equity.append(equity[-1] * (1 + daily_return))
        metrics = (
            daily_return,
            equity[-1] - 1,
            equity[-1] / max(equity) - 1,
            rows["ret_net_t1"].mean(),
        )
        expected.append(
            (trade_date, len(picks), int(picks["ret_net_t1"].count()), *metrics)
        )
    returns = models.model_buy_list_returns(
        spark, data_dir, rf_strategy.model, rf_strategy.rules
    )
    assert_rows_equal(returns, expected)


def test_logit_jobs_match_reference_solver(spark, tiny_dir):
    scaled = sql_to_pandas(features_sql.STANDARDIZED_FEATURES, tiny_dir).query(
        "fold == 5"
    )
    labeled = scaled.merge(
        sql_to_pandas(prices_sql.LABELS, tiny_dir), on=["ticker", "date"]
    )
    train, valid = (labeled[labeled["role"] == role] for role in ("train", "valid"))
    ablation = (
        models.news_ablation(spark, tiny_dir).where("fold = 5").orderBy("feature_set")
    )
    without_news, with_news = collect_rows(ablation.select("n_valid", "auc"))
    for features, (n_valid, auc) in (
        (PRICE_FEATURES, without_news),
        (FEATURES, with_news),
    ):
        x = train[features].to_numpy()
        y = train["y"].to_numpy()
        reference_fit = brute_force.fit_reference_logit(x, y)
        expected_auc = brute_force.auc(valid[features] @ reference_fit[0], valid["y"])
        assert (n_valid, auc) == (len(valid), pytest.approx(expected_auc, abs=0.005))
    objectives = (
        models.logit_coefficients(spark, tiny_dir).where("fold = 5").select("objective")
    )
    min_objective = brute_force.logit_objective(x, y, *reference_fit)
    assert collect_rows(objectives) == [(pytest.approx(min_objective, rel=1e-4),)] * 16


def test_importance_ranks_ret1_first_and_tuning_prefers_deeper_forest(spark, data_dir):
    settings = replace(SMALL_FOREST_SETTINGS, trees=15)
    importances = models.forest_feature_importance(spark, data_dir, settings)
    top_features = importances.where("rank = 1").select("fold", "feature")
    assert importances.count() == 5 * 15
    assert_rows_equal(top_features, [(fold, "ret1") for fold in range(1, 6)])
    report = models.tune_model_settings(
        spark, data_dir, [replace(settings, max_depth=0), settings]
    )
    assert_rows_equal(report.select("rank", "max_depth"), [(1, 3), (2, 0)])


def test_daily_buy_list_matches_full_run(spark, data_dir, tmp_path):
    rf_strategy = Strategy(SMALL_FOREST_SETTINGS, PortfolioRules(top_k=7))
    inputs = Tables(spark, data_dir).raw_inputs()
    buy_list = rf_strategy.daily_buy_list(inputs, tmp_path / "list.csv")
    assert_rows_equal(
        buy_list, rf_strategy.run(strategy.build_panel(inputs).rows).buy_list
    )


@pytest.mark.parametrize("as_of", ["2020-01-01", "2022-06-30"])
def test_buy_list_as_of_raises_on_insufficient_history(spark, tiny_dir, as_of):
    with pytest.raises(ShortHistoryError):
        models.buy_list_as_of(spark, tiny_dir, as_of)


def test_backfill_resumes_after_last_stored_fold(
    spark, data_dir, training_rows, tmp_path
):
    class InterruptingStore(SignalStore):
        def publish(self, *args):
            if self.read().select("model_id").distinct().count() == 2:
                raise KeyboardInterrupt
            super().publish(*args)

    panel = Tables(spark, data_dir).panel()
    store = SignalStore(spark, tmp_path)
    with pytest.raises(KeyboardInterrupt):
        Strategy(SMALL_FOREST_SETTINGS).backfill(
            panel, InterruptingStore(spark, tmp_path), "2024-10-01"
        )
    assert Strategy(SMALL_FOREST_SETTINGS).backfill(panel, store, "2024-10-02") == [
        3,
        4,
        5,
        6,
    ]
    assert Strategy(SMALL_FOREST_SETTINGS).backfill(panel, store, "2024-10-03") == []
    with pytest.raises(ValueError, match="begun with other settings"):
        Strategy(replace(SMALL_FOREST_SETTINGS, trees=6)).backfill(
            panel, store, "2024-10-04"
        )

    buy_lists = store.read().toArrow().to_pandas().groupby("date")
    assert len(buy_lists) == 6 * 63
    rows_by_date = training_rows.groupby("date")
    for trade_date, picks in buy_lists:
        assert len(picks) == min(
            50, len(filter_eligible(rows_by_date.get_group(trade_date)))
        )
        assert_expected_weights(picks, rows_by_date.get_group(trade_date))


def test_end_of_day_job_covers_new_dates_and_is_idempotent(spark, data_dir, tmp_path):
    first_run = models.end_of_day_signals(
        spark, data_dir, settings=SMALL_FOREST_SETTINGS, output=tmp_path
    )
    filtered_bars_sql = f"""SELECT * FROM ({prices_sql.MERGED_BARS})
        WHERE date >= '2021-07-01' AND ticker IN (SELECT ticker FROM sectors)"""
    training_set = sql_to_pandas(
        features_sql.TRAINING_SET.replace(prices_sql.BARS, filtered_bars_sql), data_dir
    )
    existing_signals = Tables(spark, data_dir)["signals"]
    ((last_signal_date,),) = collect_rows(
        existing_signals.where("strategy = 'ML_NEWS_RF'").agg(F.max("date"))
    )
    new_rows = training_set[training_set["date"] > last_signal_date]
    assert_rows_equal(
        first_run.select("date", "ticker", "y"),
        new_rows[["date", "ticker", "y"]].values.tolist(),
    )
    picks = first_run.dropna().toArrow().to_pandas()
    for trade_date, rows in new_rows.groupby("date"):
        assert_expected_weights(picks[picks["date"] == trade_date], rows)

    stored = SignalStore(spark, tmp_path / "signals").read()
    assert existing_signals.subtract(
        stored
    ).isEmpty() and stored.count() == existing_signals.count() + len(picks)
    files_before = set(tmp_path.rglob("*.parquet"))
    assert_rows_equal(
        models.end_of_day_signals(
            spark, data_dir, settings=SMALL_FOREST_SETTINGS, output=tmp_path
        ),
        first_run,
    )
    assert set(tmp_path.rglob("*.parquet")) == files_before
    assert_rows_equal(SignalStore(spark, tmp_path / "signals").read(), stored)


@pytest.mark.parametrize("source", ["database", "feed"])
def test_start_and_ticker_filters_apply_to_every_price_source(spark, tiny_dir, source):
    inputs = Tables(spark, tiny_dir).raw_inputs()
    keys = set(
        collect_rows(inputs.price_sources[source].read(spark).select("date", "ticker"))
    )
    start, ticker = date(2024, 9, 10), max(keys)[1]
    panel = strategy.build_panel(replace(inputs, start=start, tickers=[ticker]), source)
    expected = [key for key in keys if key[0] >= start and key[1] == ticker]
    assert_rows_equal(panel.rows.select("date", "ticker"), expected)


def test_news_features_are_zero_without_news(spark, tiny_dir):
    tables = Tables(spark, tiny_dir)
    inputs = replace(tables.raw_inputs(), news_files=tables["news_files"].limit(0))
    panel = strategy.build_panel(inputs)
    assert (
        panel.rows.count() == tables.bars().count() and panel.rejected_files.isEmpty()
    )
    assert collect_rows(panel.rows.select("news_count", "sent_mean").distinct()) == [
        (0, 0.0)
    ]


def test_applies_optional_liquidity_filter_and_sector_cap(spark, data_dir):
    tables = Tables(spark, data_dir)
    rules = PortfolioRules(per_sector_cap=1)
    strict_strategy = Strategy(
        SMALL_FOREST_SETTINGS,
        rules,
        sectors=tables["sectors"],
        measure_traded_value=True,
    )
    picks = strict_strategy.run(tables.panel()).buy_list.toArrow().to_pandas()
    with_liquidity = picks.merge(
        sql_to_pandas(features_sql.TRADABILITY, data_dir), on=["ticker", "date"]
    )
    assert len(with_liquidity) == len(picks) > 0
    assert with_liquidity["liquid"].all() and picks["sector"].is_unique
    assert np.allclose(
        with_liquidity["value_traded_ma20_x"], with_liquidity["value_traded_ma20_y"]
    )


@pytest.fixture
def config(tmp_path):
    """Write a synthetic lexicon, folder map and news file, and return their directory."""
    files = {
        "lexicon.yml": (
            "positive:\n  - {term: 흑자, weight: 1}\n  - {term: on, weight: 0.5}\n"
            "negative:\n  - {term: 적자, weight: -2}\n"
            "modifiers:\n  soften: [약간]\nnegations: [없다]\n"
        ),
        "folders.yml": "folder_to_ticker:\n  acme: 004213\n  2024: '000660'\n  muted:\n",
        "news/data/acme/a.csv": "title,day\n흑자,2024-01-05\n",
    }
    write_tree(tmp_path, {name: text.encode() for name, text in files.items()})
    return tmp_path


def test_yaml_values_are_read_as_strings(spark, config):
    folder_map = config_files.read_folder_map(spark, config / "folders.yml")
    assert_rows_equal(
        folder_map, [("acme", "004213"), ("2024", "000660"), ("muted", None)]
    )
    entries = [
        ("positive", "흑자", 1.0),
        ("positive", "on", 0.5),
        ("negative", "적자", -2.0),
    ]
    entries += [("soften", "약간", None), ("negation", "없다", None)]
    lexicon = config_files.read_lexicon(spark, config / "lexicon.yml")
    assert_rows_equal(
        lexicon, [(position, *entry) for position, entry in enumerate(entries, 1)]
    )


def test_cli_falls_back_to_database(spark, tiny_dir, config):
    options = {
        "--source": "feed",
        "--feed": config / "unreachable",
        "--news-root": config / "news",
        "--folder-map": config / "folders.yml",
        "--lexicon": config / "lexicon.yml",
        "--trees": 3,
        "--max-depth": 2,
        "--top-k": 1,
        "--output": config / "list.csv",
    }
    argv = ["buy-list", *(str(part) for option in options.items() for part in option)]
    with pytest.raises(SystemExit, match="1"):
        cli.main(argv)
    cli.main([*argv, "--database", Tables(spark, tiny_dir).path("ohlcv_daily")])
    assert list(pd.read_csv(config / "list.csv")["weight"]) == [1.0]


def test_cli_runs_job_by_name(spark, tiny_dir, tmp_path):
    cli.main(
        [
            "job",
            "walk_forward_splits",
            "--data-dir",
            tiny_dir,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert sorted(pd.read_parquet(tmp_path / "out")["fold"]) == [1, 2, 3, 4, 5]
