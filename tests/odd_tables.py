"""Small synthetic tables with edge cases: nulls, NaNs, duplicates, ties and unusual strings."""

import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from tests.odd_archive import FILES, FOLDERS, NINE_AM
from tests.support import NAN, table
from tickerloom.sources.tables import get_table_path

TICKERS = [
    "000100",
    "100",
    "000100 ",
    "",
    "가",
    "😀",
    "ｚ",
    "a",
    "A",
    'q,"r',
    "null",
    "000200",
]
WORDS = [
    "up",
    "Up",
    "down",
    "both",
    "zero",
    "수주",
    "수주를",
    "x",
    "tiny",
    "a_b",
    "\n",
    "é",
]
_FIRST_DAY = date(2024, 6, 20)


def write_tables(spark, data_dir, seed: int | None) -> str:
    """Write all ten tables to ``data_dir`` as Parquet. They are empty if ``seed`` is None."""
    for name, rows in _generate_rows(random.Random(seed or 0)).items():
        df = table(spark, name, [] if seed is None else rows)
        pq.write_table(df.toArrow(), get_table_path(data_dir, name))
    return str(data_dir)


def _generate_rows(rng: random.Random) -> dict[str, list[tuple]]:
    def pick(*choices):
        return rng.choice(choices)

    def maybe_replace(value, *edge_cases):
        return value if rng.random() < 0.97 else pick(*edge_cases)

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 4) + rows[:1] * 50

    def make_timestamp():
        time_of_day = pick((0, 0, 0), (15, 30, 59), (15, 31, 0), (23, 59, 59))
        return datetime(*rng.choice(days).timetuple()[:3], *time_of_day) + timedelta(
            pick(-9, 0, 0, 1, 9)
        )

    def make_text():
        return pick(None, "", *[" ".join(rng.choices(WORDS, k=k)) for k in (1, 3, 6)])

    def make_bar(*bad_prices):
        close = pick(400.0, 400.0, 401.0, 410.5, 390.0)
        prices = [
            maybe_replace(price, *bad_prices)
            for price in (close, close + 5, close - 5, close)
        ]
        return *prices, maybe_replace(pick(10**6, 3 * 10**6), None, 0, -1, 2**62)

    def make_price_csv():
        cells = [
            pick("2024-07-01", "2024/7/2", "2024-02-30", ""),
            pick("007", "", '"a,b"'),
        ]
        cells += [
            pick("1", "1.0", "-2.5", "NaN", '"1,200"', "") for _ in range(pick(2, 5, 6))
        ]
        header = maybe_replace("date,ticker,open,high,low,close,volume", "date,ticker")
        return pick("\n", "\r\n").join([header, ",".join(cells), "", ",".join(cells)])

    days = [_FIRST_DAY + timedelta(i) for i in range(90) if i % 7 < 5]
    all_tickers = TICKERS + [f"{number:06d}" for number in range(300, 390)]
    weights = [0.1, 0.2, -0.3, 0.0, 3.0, -1.5, None]
    polarities = ["positive", "negative", "Positive", "negation"]
    return {
        "ohlcv_daily": with_duplicates(
            [
                (d, t, *make_bar(None, 0.0, 900.0))
                for t in TICKERS[2:]
                for d in days
                if maybe_replace(1, 0)
            ]
        ),
        "feed_bars": with_duplicates(
            [
                (
                    i,
                    maybe_replace(pick(*days[-9:]), None, days[-1] + timedelta(3)),
                    pick(None, *TICKERS),
                )
                + (*make_bar(None, NAN, 0.0, 900.0), make_timestamp())
                for i in range(-5, 300)
            ]
        ),
        "price_files": [
            (f"root {i}/{name}", maybe_replace(make_price_csv(), ""))
            for i in range(40)
            for name in rng.sample(
                ["data/prices.csv", "prices.csv", "x/prices.csv", "a.csv"], 2
            )
        ],
        "news_articles": [
            (
                i,
                maybe_replace(make_timestamp(), None),
                pick(None, *TICKERS),
                make_text(),
                make_text(),
                make_timestamp(),
            )
            for i in range(-5, 1500)
        ],
        "news_files": [(path, NINE_AM, content) for path, content in FILES.items()]
        + [
            (
                "data/acme/hits.csv",
                NINE_AM,
                b"title,day\nup Up down both,2024-07-01\nx,2024-07-01",
            )
        ],
        "folder_map": [*FOLDERS[1:], ("acme", "000200")],
        "lexicon": [
            (i, pick(*polarities), pick(*WORDS, ""), pick(*weights))
            for i in range(-5, 40)
        ],
        "sectors": [
            (pick(*all_tickers), pick(None, "UNKNOWN", *TICKERS, *WORDS))
            for _ in range(220)
        ],
        "candidates": with_duplicates(
            [
                (
                    d,
                    t,
                    pick(-1, 2),
                    pick(None, NAN, -0.0, 0.0, 0.3, 0.57, 0.58, 0.7, 1.0, 1.5),
                )
                + (maybe_replace(400.0, None, NAN, 0.0, -400.0),)
                + (
                    maybe_replace(pick(0.0, 1.0, 9.0, 32.0), NAN, 33.0),
                    maybe_replace(3e8, None, NAN, 0.0),
                )
                for d in days[-25:]
                for t in all_tickers[: pick(1, 9, 10, 11, 14, 102)]
            ]
        ),
        "signals": [
            (
                d,
                t,
                s,
                pick(None, 1),
                pick(None, 0.5),
                pick(None, 0.1, -0.2),
                pick(None, make_timestamp()),
            )
            for s in ("ML_NEWS_RF", "ml_news_rf", "")
            for d in rng.sample(days[-30:], 8)
            for t in rng.sample(TICKERS, 6)
        ],
    }
