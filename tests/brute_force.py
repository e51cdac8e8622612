"""Reference implementation in plain Python and dense NumPy, for datasets that fit in memory."""

import re
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal, localcontext
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq

from wordtide.queries.study import POSTS_CUTOFF, START_DATE


class Examples(NamedTuple):
    """Labelled examples stored as parallel arrays, sorted by date."""

    days: np.ndarray
    values: np.ndarray
    labels: np.ndarray
    features: np.ndarray

    def where(self, selector) -> "Examples":
        return Examples(*[column[selector] for column in self])

    def with_value(self) -> "Examples":
        return self._replace(features=np.column_stack([self.features, self.values]))

    def split(self, cutoff: date | None = None) -> tuple["Examples", "Examples"]:
        split_index = (
            len(self.days) * 4 // 5 if cutoff is None else sum(self.days < cutoff)
        )
        return self.where(slice(split_index)), self.where(slice(split_index, None))


@cache
def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def read_term_list(folder: str, name: str) -> list[str]:
    return [
        row["term"]
        for row in sorted(table(folder, name), key=lambda row: row["term_pos"])
    ]


def parse_day(text: str | None, separator: str) -> date | None:
    date_part = (text or "").split(separator)[0]
    try:
        return (
            date.fromisoformat(date_part)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", date_part)
            else None
        )
    except ValueError:
        return None


def extract_terms(text: str, min_length: int, stop_words=()) -> list[str]:
    terms = []
    for token in text.lower().split(" "):
        alnum_indices = [
            i for i, char in enumerate(token) if char.isascii() and char.isalnum()
        ]
        terms.append(
            token[alnum_indices[0] : alnum_indices[-1] + 1] if alnum_indices else ""
        )
    return [
        term for term in terms if len(term) >= min_length and term not in stop_words
    ]


def post_terms(folder: str, min_length: int):
    """Yield ``(area_id, day, terms)`` for each post with non-null text."""
    stop_words = {row["word"] for row in table(folder, "stop_words")}
    for post in table(folder, "posts"):
        if post["text"] is not None:
            day = parse_day(post["post_date"], " ")
            yield post["area_id"], day, extract_terms(
                post["text"], min_length, stop_words
            )


def post_term_counts(folder: str, min_length: int = 2) -> dict[date, Counter]:
    daily_counts = defaultdict(Counter)
    for _, day, terms in post_terms(folder, min_length):
        if day:
            daily_counts[day].update(terms)
    return dict(daily_counts)


def valid_unigram_rows(folder: str) -> list[dict]:
    rows = table(folder, "unigrams")
    return [
        r
        for r in rows
        if r["word1"] is not None and re.fullmatch("[0-9]{1,9}", r["n"] or "")
    ]


@cache
def unigram_bags(folder: str) -> dict[date, Counter]:
    daily_counts = defaultdict(Counter)
    for row in valid_unigram_rows(folder):
        if day := parse_day(row["count_date"], "T"):
            daily_counts[day][row["word1"]] += int(row["n"])
    return dict(daily_counts)


def pair_with_next_value(reports) -> dict[date, tuple]:
    """Map each report date to its value and the value on the next report date."""
    values = {row["report_date"]: row["positive_increase"] for row in reports}
    days = sorted(values)
    return {
        datetime.strptime(str(day), "%Y%m%d").date(): (
            values[day],
            values.get(next_day),
        )
        for day, next_day in zip(days, [*days[1:], None])
    }


def build_examples(
    daily_counts, series, terms, minimum: int = 0, start: date = date.min
) -> Examples:
    days = [
        day
        for day in sorted(daily_counts)
        if day >= start and None not in series.get(day, [None])
    ]
    counts = np.array(
        [[daily_counts[day][term] for term in terms] for day in days], dtype=float
    )
    return Examples(
        np.array(days, dtype=object),
        np.array([series[day][0] for day in days], dtype=int),
        np.array([series[day][1] for day in days], dtype=int),
        np.where(counts >= minimum, counts, 0).reshape(len(days), len(terms)),
    )


def national_case_series(folder: str) -> dict[date, tuple]:
    return pair_with_next_value(table(folder, "daily_cases"))


def build_count_examples(folder: str, terms=None, series=None) -> Examples:
    terms = read_term_list(folder, "feature_terms") if terms is None else terms
    daily_counts = {
        day: counts
        for day, counts in unigram_bags(folder).items()
        if counts.keys() & terms
    }
    return build_examples(
        daily_counts, series or national_case_series(folder), terms, start=START_DATE
    ).with_value()


def build_candidate_examples(folder: str, minimum: int) -> Examples:
    terms = read_term_list(folder, "candidate_terms")
    return build_examples(
        unigram_bags(folder), national_case_series(folder), terms, minimum, START_DATE
    )


@cache
def area_examples(folder: str) -> dict[int, tuple[Examples, Examples]]:
    """Return the training and test examples for each area."""
    counts_by_area = defaultdict(lambda: defaultdict(Counter))
    reports_by_area = defaultdict(list)
    for area, day, terms in post_terms(folder, 2):
        if day:
            counts_by_area[area][day].update(terms)
    for row in table(folder, "area_cases"):
        reports_by_area[row["area_id"]].append(row)
    terms = read_term_list(folder, "feature_terms")[:50]
    return {
        area: build_examples(counts_by_area[area], pair_with_next_value(rows), terms)
        .with_value()
        .split(POSTS_CUTOFF)
        for area, rows in reports_by_area.items()
    }


def most_frequent(term_counts: Counter, top_k: int) -> list[str]:
    return sorted(term_counts, key=lambda term: (-term_counts[term], term))[:top_k]


def most_correlated(examples: Examples, terms, top_k: int) -> list[str]:
    scored_terms = [
        (round(np.corrcoef(counts, examples.labels)[0, 1] ** 2, 9), term)
        for term, counts in zip(terms, examples.features.T)
        if np.ptp(counts)
    ]
    return [term for _, term in sorted(scored_terms, reverse=True)[:top_k]]


def least_squares(train: Examples) -> np.ndarray:
    """Return the intercept followed by the minimum-norm least-squares slopes.

    Uses ridge regression with a near-zero penalty, solved at 150-digit precision.
    """
    features = train.features.astype(int).astype(object)
    labels = train.labels.astype(object)
    n_rows = len(labels)
    x = n_rows * features - features.sum(axis=0)
    y = n_rows * labels - labels.sum()
    with localcontext(prec=150):
        is_wide = n_rows < x.shape[1]
        slopes = (
            x.T @ _solve_linear_system(x @ x.T, y)
            if is_wide
            else _solve_linear_system(x.T @ x, x.T @ y)
        )
        intercept = (labels.sum() - features.sum(axis=0) @ slopes) / n_rows
    return np.append(intercept, slopes).astype(float)


def _solve_linear_system(gram_matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    augmented = np.column_stack(
        [gram_matrix + np.diag([Decimal("1e-40")] * len(rhs)), rhs]
    )
    for i in range(len(rhs)):
        pivot_row = augmented[i, i:] / augmented[i, i]
        augmented[:, i:] -= np.outer(augmented[:, i], pivot_row)
        augmented[i, i:] = pivot_row
    return augmented[:, -1]


def fit_shard_models(train: Examples, shards: int = 4) -> np.ndarray:
    """Fit a model on each non-empty shard and return one row of coefficients per model."""
    shard_ids = np.unique(train.days, return_inverse=True)[1] % shards
    return np.array(
        [
            least_squares(train.where(shard_ids == shard_id))
            for shard_id in np.unique(shard_ids)
        ]
    )


def predict_per_shard(train: Examples, test: Examples, shards: int = 4) -> np.ndarray:
    """Return predictions with one row per test example and one column per non-empty shard."""
    models = fit_shard_models(train, shards)
    return models[:, 0] + test.features @ models[:, 1:].T


def predictions(train: Examples, test: Examples, shards: int = 4) -> np.ndarray:
    return predict_per_shard(train, test, shards).mean(axis=1)


def baseline_predictions(train: Examples, test: Examples) -> np.ndarray:
    return np.polyval(np.polyfit(train.values, train.labels, 1), test.values)


def rmse(predicted, labels) -> float:
    return float(np.sqrt(np.mean((np.asarray(predicted, dtype=float) - labels) ** 2)))


def columns_to_rows(*columns) -> list[tuple]:
    """Convert parallel arrays to row tuples of native Python values."""
    return list(zip(*[np.asarray(column).tolist() for column in columns], strict=True))
