"""Generate a small dataset with many edge cases. All posts, words and figures are synthetic."""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import to_compact_date
from wordtide.sources import layouts

TABLES = {
    "posts": layouts.POSTS,
    "unigrams": layouts.UNIGRAMS,
    "daily_cases": layouts.DAILY_CASES,
    "area_cases": layouts.AREA_CASES,
    "case_revisions": layouts.CASE_REVISIONS,
    "stop_words": layouts.STOP_WORDS,
    "candidate_terms": layouts.TERM_LIST,
    "feature_terms": layouts.TERM_LIST,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

_DAYS = [date(2020, 2, 26) + timedelta(days=i) for i in range(8)] + [
    date(2020, 7, 25) + timedelta(days=i) for i in range(42) if i not in (9, 10, 30)
]
_PLAIN_WORDS = [f"word{i}" for i in range(14)] + [
    "uk",
    "the",
    "don't",
    "x",
    "stay-home",
]
_EDGE_CASE_WORDS = [
    "NA",
    "null",
    "Word0",
    "word0 ",
    'a"b',
    "a,b",
    "a\\",
    "a\r\nb",
    "é",
    "é",
]
_EDGE_CASE_WORDS += ["～", "😷", "${x}", "it's"]
_EDGE_CASE_TEXTS = [
    "",
    " ",
    "NA",
    "!!! ...",
    "İSTANBUL café 😷",
    "a b\tc\r\nd  e",
    '"Word1", \\',
]
_EDGE_CASE_TEXTS += [
    "word2 " * 3000,
    "z" * 9000,
    "a" + "!" * 9000,
    "a😷b Kelvin word3\n",
    None,
]
_EDGE_CASE_DATES = [
    "2020-06-31",
    "2020-8-1",
    "08/01/2020",
    "2020-08",
    "2020-08-01\n",
    "1970-01-01",
    None,
]
_EDGE_CASE_COUNTS = [
    "NA",
    "3.0",
    "1e+05",
    "1,204",
    "03",
    "0",
    "-4",
    " 4",
    "4\n",
    "1234567890",
    "٣",
    None,
]


def _random_arrival_time(rng: random.Random, event_date: date) -> datetime:
    delay_days = rng.choice([1, 1, 1, 1, 2, 25, 160])
    return datetime.combine(
        event_date + timedelta(days=delay_days), time(rng.randrange(24))
    )


def _with_duplicates(rng: random.Random, rows: list) -> list:
    """Add duplicates and shuffle, skewing the data so one row makes up about a third of it."""
    rows = (
        rows
        + rng.sample(rows, len(rows) // 10)
        + [rows[len(rows) // 2]] * (len(rows) // 2)
    )
    rng.shuffle(rows)
    return rows


def _generate_posts(rng: random.Random) -> list[tuple]:
    rows = []
    for day_index, day in enumerate(_DAYS):
        for _ in range(0 if day_index == 12 else 14):
            words = [
                rng.choice(["", "", "#", '"']) + rng.choice(_PLAIN_WORDS)
                for _ in range(12)
            ]
            text = (
                rng.choice(_EDGE_CASE_TEXTS)
                if rng.random() < 0.1
                else " ".join(words).title()
            )
            text = {14: None, 16: "the !"}.get(day_index, text)
            event_time = (
                rng.choice(_EDGE_CASE_DATES)
                if rng.random() < 0.05
                else f"{day} 23:59:59"
            )
            area_id = rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 99, None])
            post_id = rng.randrange(600)
            account = ["ticker", "ticker", "someone", "Someone", None][post_id % 5]
            rows.append(
                (
                    post_id,
                    account,
                    "1",
                    area_id,
                    event_time,
                    text,
                    _random_arrival_time(rng, day),
                )
            )
    return _with_duplicates(rng, rows)


def _generate_unigrams(rng: random.Random) -> list[tuple]:
    rows = []
    for day_index, day in enumerate(_DAYS):
        word_counts = [
            (rng.choice(_PLAIN_WORDS + _EDGE_CASE_WORDS), str(rng.randrange(1, 9)))
            for _ in range(60)
        ]
        word_counts += [
            (None, "5"),
            ("word1", rng.choice(_EDGE_CASE_COUNTS)),
            ("steady", "7"),
        ]
        word_counts += [
            ("twin", str(5 + day_index % 7)),
            ("twin too", str(10 + 2 * (day_index % 7))),
        ]
        word_counts += [("flood", "999999999")] * (3 if day_index == 20 else 0)
        for word, count in {13: [], 15: [("unlisted", "2")]}.get(
            day_index, word_counts
        ):
            event_time = f"{day}T23:30:00-05:00"
            if word in _PLAIN_WORDS and rng.random() < 0.05:
                event_time = rng.choice(
                    [*_EDGE_CASE_DATES, f"{day}", f"{day} 10:00:00"]
                )
            arrival_time = _random_arrival_time(rng, day)
            collector = rng.choice(["east"] * 9 + [None])
            rows.append(
                (
                    word,
                    count,
                    event_time,
                    collector,
                    f"words_{arrival_time:%m_%W}.csv",
                    arrival_time,
                )
            )
    return _with_duplicates(rng, rows)


def _generate_area_cases(rng: random.Random) -> list[tuple]:
    def sample_noisy_count(upper_bound: int) -> int | None:
        return rng.choice(
            [None, 0, -3] + [rng.randrange(upper_bound) for _ in range(17)]
        )

    series_by_area = {
        1: {day: sample_noisy_count(5000) for day in _DAYS},
        2: {day: sample_noisy_count(4) for day in _DAYS if day.weekday() < 5},
        3: dict.fromkeys(_DAYS, 0),
        4: {day: 3 * day_index + 1 for day_index, day in enumerate(_DAYS)},
        5: {day: 4_000_000_000 + rng.randrange(100_000) for day in _DAYS},
        6: {day: sample_noisy_count(50) for day in _DAYS[-9:]},
        7: {_DAYS[20]: 5},
        8: {_DAYS[20]: 5, _DAYS[40]: 9},
        9: {_DAYS[20]: 5, _DAYS[21]: 9, _DAYS[22]: 0},
        10: dict.fromkeys(_DAYS[:12]),
        11: {_DAYS[0]: 1, _DAYS[1]: 2, _DAYS[2]: 4},
    }
    rows = [
        (area_id, to_compact_date(day), value, _random_arrival_time(rng, day))
        for area_id, series in series_by_area.items()
        for day, value in series.items()
    ]
    return _with_duplicates(rng, rows)


def _generate_revisions(rng: random.Random) -> list[tuple]:
    rows = []
    for revision_id in rng.sample(range(1000), 150):
        day = rng.choice(_DAYS[15:30]) + timedelta(days=rng.randrange(2))
        issued_at = datetime(2020, 9, rng.randrange(10, 12))
        value = rng.choice([None, 0, 3, rng.randrange(100)])
        area_id = rng.choice([1, 1, 2, 3, 7, 50])
        rows.append(
            (
                revision_id,
                area_id,
                to_compact_date(day),
                value,
                _random_arrival_time(rng, issued_at.date()),
                issued_at,
            )
        )
    return _with_duplicates(rng, rows)


def _generate_term_list(rng: random.Random, terms: list[str]) -> list[tuple]:
    return list(zip(terms, rng.sample(range(1, 200), len(terms))))


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write Parquet tables from rows in schema column order; omitted tables are written empty."""
    for name, layout in TABLES.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in layout.types.items()}
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, schema)
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=300)
    return str(folder)


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    """Write the edge-case dataset and return its folder path."""
    rng = random.Random(seed)
    national_cases = {day: rng.randrange(100, 9000) for day in _DAYS}
    national_cases |= {_DAYS[18]: None, _DAYS[25]: -40, _DAYS[-3]: 0}
    return write_tables(
        folder,
        posts=_generate_posts(rng),
        unigrams=_generate_unigrams(rng),
        daily_cases=[
            (to_compact_date(day), value)
            for day, value in reversed(national_cases.items())
        ],
        area_cases=_generate_area_cases(rng),
        case_revisions=_generate_revisions(rng),
        stop_words=[("the",), ("don't",), ("a",)],
        candidate_terms=_generate_term_list(
            rng,
            [
                *_PLAIN_WORDS[2:],
                *_EDGE_CASE_WORDS,
                "steady",
                "twin",
                "twin too",
                "flood",
                "never",
            ],
        ),
        feature_terms=_generate_term_list(
            rng, [*_PLAIN_WORDS[:-2], *_EDGE_CASE_WORDS[-5:], "steady", "never"]
        ),
    )
