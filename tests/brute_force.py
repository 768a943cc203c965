"""Slow, row-by-row reference implementations used to validate the Spark jobs."""

import csv
import io
import re
import statistics
from collections import defaultdict
from datetime import datetime, time, timedelta
from itertools import chain

import numpy as np

csv.field_size_limit(2**30)
_DATE_PATTERN = r"([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})"


def decode_file(content: bytes):
    """Decode and parse a news CSV file into ``(encoding, status, header, records)``."""
    for encoding in ("utf-8", "cp949"):
        try:
            text = content.decode(encoding).removeprefix("\N{BYTE ORDER MARK}")
            break
        except UnicodeDecodeError:
            pass
    else:
        return None, "undecodable", None, None
    try:
        lines = io.StringIO(text, newline="")
        rows = [
            next(csv.reader(chain([line], lines), strict=True))
            for line in lines
            if line.strip()
        ]
    except csv.Error:
        return encoding, "malformed", None, None
    if not rows:
        return encoding, "empty", None, None
    n_columns = len(rows[0])
    if max(map(len, rows)) > n_columns:
        return encoding, "malformed", None, None
    padded = [row + [""] * (n_columns - len(row)) for row in rows[1:]]
    return encoding, "ok", [name.strip() for name in rows[0]], padded


def infer_layout(header, records):
    """Return ``(layout, time_col, title_col, body_col)``, with 1-based column positions."""

    def find_first(predicate):
        return next((i + 1 for i in range(len(header)) if predicate(i)), None)

    def find_column(name):
        return find_first(lambda i: header[i] == name)

    def is_date_column(i):
        return 2 * sum(
            bool(re.fullmatch(_DATE_PATTERN, record[i])) for record in records
        ) > len(records)

    date_col = find_first(is_date_column)
    title_col = find_first(lambda i: header[i].lower() in ("title", "제목", "0"))
    body_col = find_first(
        lambda i: header[i].lower() in ("body", "본문", "content", "0.1")
        or (header[i] == "0" and "0" in header[:i])
    )
    layout_rules = [
        (
            find_column("date_time") and find_column("ticker") and find_column("title"),
            "canonical",
        ),
        (date_col and title_col, "aliased"),
        (find_column("date") and find_column("score"), "daily_score"),
        (len(header) > 1, "positional"),
        (True, "none"),
    ]
    positions = {
        "canonical": (
            find_column("date_time"),
            find_column("title"),
            find_column("body"),
        ),
        "aliased": (date_col, title_col, body_col),
        "daily_score": (find_column("date"), None, find_column("score")),
        "positional": (None, 1, 2),
        "none": (None, None, None),
    }
    layout = next(name for matches, name in layout_rules if matches)
    return layout, *positions[layout]


def _parse_timestamp(text):
    match = re.fullmatch(
        _DATE_PATTERN + r"(?:[ T]([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?)?", text
    )
    try:
        return match and datetime(*(int(part or 0) for part in match.groups()))
    except ValueError:
        return None


def get_mapped_files(files, folder_map):
    """Yield ``(path, folder, ticker, content)`` for each CSV file whose folder maps to a ticker."""
    for path, *_, content in files:
        parts = path.split("/")
        if len(parts) > 2 and parts[0] == "data" and path.endswith(".csv"):
            if folder_map.get(parts[1]) is not None:
                yield path, parts[1], folder_map[parts[1]], content


def parse_archive_articles(files, folder_map, ingested_at):
    """``(path, row_no, date_time, ticker, title, body)`` of a whole archive."""
    for path, _, ticker, content in get_mapped_files(files, folder_map):
        _, status, header, records = decode_file(content)
        if status != "ok":
            continue
        layout, *positions = infer_layout(header, records)
        for row_no, record in enumerate(records, 1):
            timestamp, title, body = (record[p - 1] if p else "" for p in positions)
            timestamp = (
                ingested_at if layout == "positional" else _parse_timestamp(timestamp)
            )
            if timestamp and layout in ("aliased", "daily_score"):
                timestamp = datetime.combine(timestamp, time(9))
            row_ticker = record[header.index("ticker")] if layout == "canonical" else ""
            if timestamp:
                title = "Daily score" if layout == "daily_score" else title
                yield path, row_no, timestamp, row_ticker or ticker, title, body


def compute_daily_features(articles, lexicon):
    """The seven features by ``(ticker, date)``, from ``(date_time, ticker, title, body)``."""
    weights = {
        (polarity, term): weight
        for _, polarity, term, weight in sorted(lexicon, key=lambda entry: entry[0])
        if weight is not None
    }
    sessions = defaultdict(list)
    for timestamp, ticker, title, body in articles:
        if timestamp is None or ticker is None:
            continue
        words = re.findall("[가-힣A-Za-z0-9]{2,}", f"{title or ''} {body or ''}")
        positive, negative = (
            [weights[polarity, word] for word in words if (polarity, word) in weights]
            for polarity in ("positive", "negative")
        )
        sentiment = float(
            np.clip(statistics.fmean(positive + negative or [0]) / 2, -1, 1)
        )
        session = timestamp.date() + timedelta(days=timestamp.time() >= time(15, 31))
        sessions[ticker, session].append(
            (title is not None, sentiment, len(positive), len(negative))
        )
    features = {}
    for key, scored in sessions.items():
        has_title, sentiments, positive, negative = zip(*scored)
        features[key] = (
            sum(has_title),
            statistics.fmean(sentiments),
            statistics.fmean(sentiment > 1e-9 for sentiment in sentiments),
            statistics.stdev(sentiments) if len(sentiments) > 1 else 0.0,
            sum(map(any, zip(positive, negative))),
            sum(positive),
            sum(negative),
        )
    return features


def exponential_smoothing(values, alpha):
    """Smooth ``values`` exponentially; the previous level's weight keeps decaying across NaNs."""
    level, n_missing, result = np.nan, 0, []
    for value in values:
        if np.isnan(value):
            n_missing += 1
        else:
            decay = (1 - alpha) ** (n_missing + 1)
            level = (
                value
                if np.isnan(level)
                else (decay * level + alpha * value) / (decay + alpha)
            )
            n_missing = 0
        result.append(level)
    return np.array(result)


def compute_price_features(bars, periods):
    """The eight features for one ticker's ``(high, low, close, volume)`` in date order."""
    high, low, close, volume = np.array(bars, dtype=float).T
    change = np.diff(close, prepend=np.nan)
    fast, slow = (
        exponential_smoothing(close, 2 / (span + 1))
        for span in (periods.macd_fast, periods.macd_slow)
    )
    signal = exponential_smoothing(fast - slow, 2 / (periods.macd_signal + 1))
    gain, loss = (
        exponential_smoothing(np.maximum(sign * change, 0), 1 / periods.rsi)
        for sign in (1, -1)
    )

    def pct_change(series, i):
        previous = [value for value in series[:i] if not np.isnan(value)]
        if not previous or previous[-1] == 0:
            return np.nan
        return 0.0 if np.isnan(series[i]) else series[i] / previous[-1] - 1

    def trailing_window(series, i, size):
        values = series[max(0, i + 1 - size) : i + 1]
        return (
            values.tolist()
            if len(values) == size and not np.isnan(values).any()
            else None
        )

    for i in range(len(close)):
        closes = trailing_window(close, i, periods.band)
        ranges = trailing_window(high - low, i, periods.average_range)
        half_width = periods.band_width * statistics.stdev(closes) if closes else 0
        features = (
            (
                (close[i] - statistics.fmean(closes) + half_width) / (2 * half_width)
                if half_width
                else np.nan
            ),
            fast[i] - slow[i],
            signal[i],
            fast[i] - slow[i] - signal[i],
            100 - 100 / (1 + gain[i] / (loss[i] + 1e-12)),
            pct_change(close, i),
            statistics.fmean(ranges) if ranges else np.nan,
            pct_change(volume, i),
        )
        yield tuple(None if np.isnan(value) else float(value) for value in features)


def inverse_volatility_weights(volatilities):
    """Compute one portfolio's inverse-volatility weights from each ticker's atr14 / close."""
    inverse_vols = [1 / vol for vol in volatilities if vol]
    weights = np.array(
        [
            1 / vol if vol else statistics.median(inverse_vols or [0])
            for vol in volatilities
        ]
    )
    if weights.sum():
        weights = np.minimum(weights / weights.sum(), 0.10)
    if not weights.sum():
        weights = np.ones(len(weights))
    return (weights / weights.sum()).tolist()


def auc(probabilities, labels):
    """Compute ROC AUC as the fraction of positive-negative pairs that are ranked correctly."""
    probabilities = np.asarray(probabilities)
    labels = np.asarray(labels)
    margins = np.subtract.outer(probabilities[labels == 1], probabilities[labels == 0])
    return float(np.sign(margins).mean() + 1) / 2 if margins.size else None


def logit_objective(x, y, coefficients, intercept):
    """Return the class-balanced log loss plus the default elastic-net penalty, per row."""
    margins = x @ coefficients + intercept
    weights = len(y) / (2 * np.bincount(y)[y])
    loss = weights @ (np.logaddexp(0, margins) - y * margins)
    return (
        loss + 0.3 * np.abs(coefficients).sum() + 0.35 * coefficients @ coefficients
    ) / len(y)


def fit_reference_logit(x, y):
    """Minimize ``logit_objective`` by proximal Newton and return ``(coefficients, intercept)``."""
    design = np.column_stack([x, np.ones(len(y))])
    weights = len(y) / (2 * np.bincount(y)[y])
    penalty_mask = np.append(np.ones(x.shape[1]), 0)
    beta = np.zeros(design.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-design @ beta))
        hessian = design.T @ (design * (weights * p * (1 - p))[:, None])
        rhs = hessian @ beta - design.T @ (weights * (p - y))
        for _ in range(1500):
            for j in range(len(beta)):
                residual = rhs[j] - hessian[j] @ beta + hessian[j, j] * beta[j]
                thresholded = np.sign(residual) * max(
                    abs(residual) - 0.3 * penalty_mask[j], 0
                )
                beta[j] = thresholded / (hessian[j, j] + 0.7 * penalty_mask[j])
    return beta[:-1], beta[-1]


def exact_svm_margins(x, y, x_test, gamma, cost=2.0, degree=None):
    """Fit an exact kernel SVM by pairwise dual ascent (SMO) and return margins for ``x_test``."""

    def kernel(samples):
        if degree:
            return (gamma * samples @ x.T) ** degree
        return np.exp(-gamma * ((samples[:, None] - x[None]) ** 2).sum(axis=2))

    gram = kernel(x)
    signs = 2.0 * y - 1
    bounds = cost * len(y) / (2 * np.bincount(y)[y])
    lower = np.minimum(signs * bounds, 0)
    upper = np.maximum(signs * bounds, 0)
    dual_coefs = np.zeros(len(y))
    gradient = signs.copy()
    while True:
        i = np.argmax(np.where(dual_coefs < upper, gradient, -np.inf))
        j = np.argmin(np.where(dual_coefs > lower, gradient, np.inf))
        if gradient[i] - gradient[j] < 1e-3:
            return kernel(x_test) @ dual_coefs
        unclipped_step = (gradient[i] - gradient[j]) / (
            gram[i, i] + gram[j, j] - 2 * gram[i, j]
        )
        step = min(unclipped_step, upper[i] - dual_coefs[i], dual_coefs[j] - lower[j])
        dual_coefs[[i, j]] += step, -step
        gradient -= step * (gram[i] - gram[j])


def simulate_portfolios(signals, bars):
    """Backtest day by day on share quantities and yield ``(strategy, date, bought, sold, wealth)``."""
    closes = defaultdict(dict)
    schedules = defaultdict(lambda: defaultdict(dict))
    for day, ticker, close in bars:
        closes[day].update({ticker: close} if (close or 0) > 0 else {})
    for day, ticker, strategy, weight in signals:
        schedules[strategy][day][ticker] = weight or 0
    for strategy, rebalances in schedules.items():
        prices, holdings, cash = {}, {}, 1.0
        for day in sorted({*closes, *rebalances}):
            prices.update(closes.get(day, {}))
            wealth, trades = (
                cash + sum(n * prices[ticker] for ticker, n in holdings.items()),
                [],
            )
            if day in rebalances:
                weights = {
                    t: w for t, w in rebalances[day].items() if w > 0 and t in prices
                }
                targets = {t: w / sum(weights.values()) for t, w in weights.items()}
                trades = [
                    targets.get(t, 0) - holdings.get(t, 0) * prices[t] / wealth
                    for t in {*holdings, *targets}
                ]
            bought = sum(max(trade, 0) for trade in trades)
            sold = sum(max(-trade, 0) for trade in trades)
            wealth *= 1 - 0.00015 * bought - 0.00215 * sold
            if day in rebalances:
                holdings = {t: wealth * w / prices[t] for t, w in targets.items()}
                cash = 0 if holdings else wealth
            if day >= min(rebalances):
                yield strategy, day, bought, sold, wealth


def classify_change(old, new):
    """Return the change type of a ticker-day's features; None means the row is absent."""
    if old is None or new is None:
        return "added" if old is None else "removed"
    return "same" if np.allclose(old, new, rtol=0, atol=1e-9) else "changed"
