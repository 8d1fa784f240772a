"""Small edge-case tables. All data here, including the malformed lines, is synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
START_TIME = datetime(2023, 12, 30, tzinfo=UTC)
HOT_ITEM, HOT_USER = 512, 7

_ID_TYPE = pa.int64()
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_RATING_COLUMNS = {
    "user_id": _ID_TYPE,
    "item_id": _ID_TYPE,
    "rating": pa.float64(),
    "rated_at": _TIMESTAMP_TYPE,
}
COLUMNS = {
    "ratings": _RATING_COLUMNS,
    "test_ratings": _RATING_COLUMNS,
    "rating_changes": {
        "change_id": _ID_TYPE,
        "user_id": _ID_TYPE,
        "item_id": _ID_TYPE,
        "rating": pa.float64(),
        "is_removal": pa.bool_(),
        "changed_at": _TIMESTAMP_TYPE,
        "received_at": _TIMESTAMP_TYPE,
    },
    "rating_lines": {
        "file_name": pa.string(),
        "line_no": _ID_TYPE,
        "line_text": pa.string(),
    },
    "listed_pairs": {"item_a": _ID_TYPE, "item_b": _ID_TYPE},
    "item_vectors": {"item_id": _ID_TYPE, "features": pa.list_(pa.float32())},
    "logged_scores": {
        "scorer": pa.string(),
        "user_id": _ID_TYPE,
        "item_id": _ID_TYPE,
        "score": pa.float64(),
    },
}

BAD_RATINGS = [None, math.nan, math.inf, -math.inf, -0.5, 5.25]
BAD_LINES = [
    *[
        "",
        "   ",
        "7",
        "7,8",
        "7,8,",
        ",8,3",
        "7,,3",
        "u7,8,3",
        "7, 8,3",
        '"7","8","3"',
        "7;8;3",
        "7,８,3",
    ],
    *[
        "7,8.0,3",
        "-7,8,3",
        "1234567890123456789,8,3",
        "7,8,5.01",
        "7,8,6",
        "7,8,-1",
        "7,8,.5",
        "7,8,3.",
    ],
    *["7,8,NaN", "7,8,1e0", "7,8,3 ", "USER,ITEM,RATING", "7,8,x," + "remark " * 3000],
]
GOOD_LINES = [
    "007,08,4",
    "7,9,05.00",
    "7,10,0",
    "123456789012345678,9,4.999",
    "8,9,2.5,1700000000,more,fields",
]


def write_rows(path, table_name, rows):
    columns = COLUMNS[table_name]
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        ),
        path,
    )


def write_tables(output_dir, tables):
    """Write all seven tables and return the directory path. Tables missing from ``tables`` are written empty."""
    for name in COLUMNS:
        write_rows(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def write_line_files(output_dir, lines):
    """Write ``rating_lines`` rows as text files. Rows must be grouped by file and ordered by line number."""
    for name, rows in groupby(lines, key=lambda row: row[0]):
        (output_dir / name).write_text(
            "".join(f"{text}\n" for _, _, text in rows), encoding="utf-8"
        )
    return str(output_dir)


def generate_edge_case_tables(seed=3):
    rng = random.Random(seed)
    users = [
        LONG_MIN,
        -2778,
        -1,
        0,
        2776,
        2782,
        97_612_893,
        2**40,
        LONG_MAX,
        *rng.sample(range(10, 30_000), 50),
    ]
    items = [
        LONG_MIN,
        -5,
        0,
        9,
        10,
        100,
        2**33,
        LONG_MAX,
        *rng.sample(range(1000, 9000), 32),
    ]
    keys = _generate_keys(rng, users, items)
    items = sorted({item for _, item in keys})
    holdout_keys = rng.sample(keys, 60) + [(user, HOT_ITEM) for user in users[:12]]
    holdout_keys += [
        (HOT_USER, HOT_ITEM),
        (31_000, items[3]),
        (users[0], 99_999),
        (31_000, 99_999),
    ]
    ratings = _generate_dirty_ratings(rng, keys) + [
        (40_000, 20_000, 0.0, START_TIME),
        (40_001, 20_000, -0.0, None),
    ]
    return {
        "ratings": ratings,
        "test_ratings": _generate_dirty_ratings(rng, holdout_keys)
        + rng.sample(ratings, 25),
        "rating_changes": _generate_changes(
            rng, keys, [*users, 41_000, 41_001], [*items, 88_000]
        ),
        "rating_lines": _generate_lines(rng),
        "listed_pairs": [
            *(
                (rng.choice([*items, None, 99_999]), rng.choice([*items, None, 99_998]))
                for _ in range(150)
            ),
            *[(201, 200), (200, 201), (200, 200), (300, 301), (99_998, 99_999)],
        ],
        "item_vectors": _generate_vectors(rng, [*items, *range(50_000, 50_260)]),
        "logged_scores": _generate_scores(rng, holdout_keys),
    }


def _generate_keys(rng, users, items):
    """Generate random (user, item) keys, plus hot keys, duplicate items and users, and a chain of overlapping items."""
    keys = {
        (user, item) for user in users for item in rng.sample(items, rng.randint(1, 14))
    }
    keys |= {(user, HOT_ITEM) for user in [*users, *range(32_000, 32_300)]}
    keys |= {(HOT_USER, item) for item in [*items, HOT_ITEM, *range(400, 415)]}
    keys |= {(user, item) for user in users[:5] for item in range(200, 214)} | {
        (user, 214) for user in users[:7]
    }
    keys |= {(user, item) for user in range(33_000, 33_025) for item in items[:6]}
    keys |= {
        (user, item)
        for user in range(33_025, 33_028)
        for item in [*items[:5], user - 30_000]
    }
    keys |= {
        (34_000 + link + offset, 300 + link)
        for link in range(25)
        for offset in range(3)
    }
    return sorted(keys)


def _generate_timestamp(rng):
    return START_TIME + timedelta(
        hours=12 * rng.randrange(6), microseconds=-rng.randrange(2)
    )


def _generate_rating(rng, user=None, item=None):
    """Generate a rating in steps of 0.5 with item and user biases, so that a model has a signal to learn."""
    expected = 0.5 + (item or 0) % 7 / 2 + (user or 0) % 3 / 2
    return min(10, max(0, round(2 * rng.gauss(expected, 0.5)))) / 2


def _generate_dirty_ratings(rng, keys):
    rows = [
        (*key, _generate_rating(rng, *key), _generate_timestamp(rng))
        for key in keys + rng.choices(keys, k=len(keys) // 5)
    ]
    rows += [
        (*key, _generate_rating(rng, *key), None) for key in rng.choices(keys, k=10)
    ]
    rows += [
        (*rng.choice(keys), rating, START_TIME + timedelta(days=9))
        for rating in BAD_RATINGS
    ]
    rows += [
        (35_000, 9, math.nan, START_TIME),
        (None, 9, 3.0, START_TIME),
        (0, None, 3.0, START_TIME),
        (None, None, None, None),
    ]
    rows += rng.choices(rows, k=20)
    rng.shuffle(rows)
    return rows


def _generate_changes(rng, keys, users, items):
    changed_keys = rng.sample(keys, 60) + [
        (rng.choice(users), rng.choice(items)) for _ in range(60)
    ]
    changed_keys += [(41_000, 9), (41_000, 10), (41_002, 88_001)]
    changes = []
    for key in changed_keys + rng.choices(changed_keys, k=150) + [(None, 9), (0, None)]:
        rating = (
            rng.choice(BAD_RATINGS)
            if rng.random() < 0.1
            else _generate_rating(rng, *key)
        )
        changes.append((*key, rating, rng.random() < 0.25, _generate_timestamp(rng)))
    changes.append((HOT_USER, 400, None, True, START_TIME + timedelta(days=5)))
    rng.shuffle(changes)
    rows = [
        (index - 5, *change, START_TIME + timedelta(days=6))
        for index, change in enumerate(changes)
    ]
    return rows + rng.choices(rows, k=30)


def _generate_lines(rng):
    def generate_data_lines(count):
        return [
            f"{rng.randrange(8) * 700},{rng.randrange(12)},{_generate_rating(rng)}"
            for _ in range(count)
        ]

    header = "user,item,rating"
    files = {
        "clean.csv": [
            header,
            *generate_data_lines(30),
            header,
            *GOOD_LINES,
            *GOOD_LINES,
        ],
        "dirty file+1.csv": [
            header,
            *generate_data_lines(10),
            *BAD_LINES,
            header + " ",
        ],
        "headless.csv": ["1,2,3", *generate_data_lines(10), "1,2,3"],
        "blank_first.csv": ["", "1,2,3", ""],
        "only_header.csv": [header],
    }
    return [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _generate_vectors(rng, items):
    centroids = [[rng.gauss(0, 1) for _ in range(128)] for _ in range(25)]
    vectors = [[x + rng.gauss(0, 0.9) for x in rng.choice(centroids)] for _ in items]
    first = vectors[0]
    edge_cases = [
        None,
        [],
        first[:127],
        [*first, 1.0],
        [0.0] * 128,
        first,
        first,
        [2 * x for x in first],
        [-x for x in first],
    ]
    edge_cases += [
        [invalid_value, *first[1:]]
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    return list(zip([*items, *range(60_000, 60_100)], vectors + edge_cases))


def _generate_scores(rng, keys):
    scorers = ["alder", "Alder", "007", "", "a/b ü=%41"]
    rows = [
        (scorer, *key, rng.uniform(-3, 9))
        for scorer in scorers
        for key in rng.choices(keys, k=70)
    ]
    rows += [
        ("alder", *keys[0], score)
        for score in (None, math.nan, math.inf, 1e-7, 123456789.125)
    ]
    rows += [("flat", *key, 3.0) for key in keys] + [
        ("lost", 1, 1, 2.0),
        ("void", None, 1, 2.0),
    ]
    return rows + rng.choices(rows, k=10)
