"""Synthetic training sets with a known signal."""

import numpy as np

from tests import brute_force
from tests.support import day, collect_rows
from tickerloom.schemas import BAR_KEY_DDL, FEATURES
from tickerloom.settings import FoldConfig
from tickerloom.workspace import materialize, create_local_df

FOLD_PLAN = FoldConfig(max_folds=2, first_train=40, gap=2, validation=15)
VARYING_FEATURES = ["ret1", "sent_mean", "macd", "macd_sig", "macd_hist"]


def make_synthetic_training_set(spark, signal_fn):
    """Build a training set of 30 tickers and 75 dates, labelled by ``signal_fn`` plus noise."""
    rng = np.random.default_rng(11)
    rows = []
    for i in range(75 * 30):
        a, b, c, d, noise = rng.normal(size=5).tolist()
        values = dict(
            zip(VARYING_FEATURES, (a / 100, b, 500 * c, 400 * d, 500 * c - 400 * d))
        )
        net_return = (signal_fn(a, b) + 0.4 * noise) / 100
        features = [values.get(name, 0.1) for name in FEATURES]
        rows.append(
            (f"{i % 30:06d}", day(i // 30), *features, net_return, int(net_return > 0))
        )
    doubles_ddl = ", ".join(f"{name} double" for name in (*FEATURES, "ret_net_t1"))
    return materialize(
        create_local_df(spark, rows, f"{BAR_KEY_DDL}, {doubles_ddl}, y int")
    )


def compute_auc(evaluation):
    return brute_force.auc(
        *zip(*collect_rows(evaluation.predictions.select("pred_prob", "y")))
    )
