"""Small synthetic input tables for testing edge cases.

They cover nulls, NaN, duplicates, late-arriving rows, negative and 64-bit IDs, boundary values,
more tied users than fit in a top-k list, and data skew from a single hot user.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from kindred.sources.blocks import ACTIVE_BLOCKS, VECTOR_WIDTH
from kindred.sources.tables import SCHEMAS, table_path

START = datetime(2025, 1, 1, tzinfo=UTC)
TICK = timedelta(microseconds=1)
HOT_USER = 7
USERS = [*range(130), -3, 2**40, 10**18 - 1]
# These users share the same rare items and feature values.
IDENTICAL_USERS = USERS[100:115]
# Cold-start users with features but no ratings.
NEW_USERS = [500, 501, 502]
POPULAR_ITEMS = list(range(100))
RARE_ITEMS = [*range(1000, 1120), -8, 2**33, 10**18 - 2]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]

# Deliberately malformed lines, plus some unusual but valid ones.
EDGE_CASE_LINES = [
    "",
    "   ",
    "1|2",
    "user_id|item_id|rating",
    "-1|2|3",
    "1|x|3",
    "1||3",
    "1|2|",
    "1|2|NaN",
    "1|2|1e999",
    "1|2|3,5",
    "1|2|3d",
    '"1"|2|3',
    "1\t|2|3",
    "1|2|3\r",
    "1|2|3\n4|5|6",
    "\ufeff1|2|3",
    "１|2|3",
    "1｜2｜3",
    "1234567890123456789|2|3",
    " 007 | 0012 | +.5e1 ",
    "7|12|2.|more|",
    "7|13|-0",
]


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(11)
    events = _make_rating_events(rng)
    updates = _make_feature_updates(rng)
    edges = _make_similarity_edges(rng)
    rating_lines = [_format_line(*event[1:4]) for event in events] + EDGE_CASE_LINES * 2
    block_names = [block.name for block in ACTIVE_BLOCKS] + ["u_time_workday_ratio"]
    feature_lines = [
        (block_names[block_no - 1], _format_line(user, *vals or []))
        for _, user, block_no, vals, _ in updates
    ]
    feature_lines += [
        (name, line)
        for name in (*block_names[:2], block_names[0].upper())
        for line in EDGE_CASE_LINES
    ]
    similarity_lines = [(source, _format_line(*edge)) for *edge, source in edges]
    similarity_lines += [("rating", line) for line in EDGE_CASE_LINES]
    axes = [[rng.gauss(0, 0.2) for _ in range(VECTOR_WIDTH)] for _ in range(3)]
    return {
        "rating_events": events,
        "rating_lines": [
            (n, f"part-{n // 999}", line) for n, line in enumerate(rating_lines, 1)
        ],
        "holdout_ratings": _make_holdout_ratings(rng),
        "feature_updates": updates,
        "feature_lines": [(n, *line) for n, line in enumerate(feature_lines, 1)],
        "similarity_edges": edges,
        "similarity_lines": [(n, *line) for n, line in enumerate(similarity_lines, 1)],
        "basket_lines": _make_basket_lines(rng),
        "impressions": _make_impressions(rng, events),
        "item_catalog": [
            (
                item,
                _maybe_null(rng, item % 6),
                "thing",
                _maybe_null(rng, rng.random() < 0.8),
            )
            for item in [*POPULAR_ITEMS[3:], *RARE_ITEMS[3:], 9999]
        ],
        "projection_axes": list(enumerate([[1.0], *axes, [math.nan] * VECTOR_WIDTH])),
    }


def write_tables(data_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables and return the directory. Tables not in ``rows_by_table`` are empty."""
    for name, columns in SCHEMAS.items():
        columns = columns.replace("array<double>", "double[]").replace(
            "timestamp", "timestamptz"
        )
        with duckdb.connect() as connection:
            connection.execute(f"CREATE TABLE t ({columns})")
            schema = pa.table(connection.sql("FROM t")).schema
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(str(data_dir), name)
        )
    return str(data_dir)


def _make_rating_events(rng: Random) -> list[tuple]:
    pairs = [(HOT_USER, item) for item in POPULAR_ITEMS + RARE_ITEMS] * 4
    for user_idx, user in enumerate(USERS):
        item_pool = RARE_ITEMS[user_idx // 6 * 5 :][:7] + RARE_ITEMS[-3:] * (
            user_idx < 6
        )
        user_items = (
            RARE_ITEMS[-9:-6]
            if user in IDENTICAL_USERS
            else rng.sample(item_pool, rng.randint(1, len(item_pool)))
        )
        pairs += [
            (user, item)
            for item in user_items + rng.sample(POPULAR_ITEMS, rng.randint(12, 32))
        ]
    pairs += rng.sample(pairs, 400)
    events = []
    for user, item in pairs:
        rating = rng.choice([-1.0, 0.0, 0.5, 1.0, 1.0, 2.5, 3.0, 4.0, 5.0, 40.0])
        rated_at = _random_timestamp(rng)
        delay = rng.choice(
            [timedelta(0)] * 8 + [timedelta(days=1), timedelta(days=1) + TICK]
        )
        rating = 2.0 if user in IDENTICAL_USERS else rating
        events.append(
            (user, item, rating, _maybe_null(rng, rated_at), rated_at + delay)
        )
    events += [
        (rng.choice(USERS), 1, rating, START, _random_timestamp(rng))
        for rating in NON_FINITE_VALUES
    ]
    events += [(None, 5, 1.0, START, START), (600, None, 1.0, START, START)]
    # Gaps of exactly and just over 30 minutes, plus a late event that merges two sessions.
    noon = START + timedelta(days=40, hours=12)
    session_gap = timedelta(minutes=30)
    timestamps = [
        noon,
        noon + session_gap,
        noon + 2 * session_gap + TICK,
        noon + 4 * session_gap,
    ]
    events += [(601, 1, 1.0, timestamp, START) for timestamp in timestamps]
    events.append((601, 2, 1.0, noon + 3 * session_gap, noon + timedelta(days=1)))
    return _add_ids_and_duplicates(rng, sorted(events, key=lambda event: event[-1]))


def _make_holdout_ratings(rng: Random) -> list[tuple]:
    users = [*USERS, *NEW_USERS, None]
    items = [*POPULAR_ITEMS, *RARE_ITEMS[:20], 9999, None]
    ratings = [-1.0, 0.0, 1.0, 2.0, 3.5, 5.0, None, math.nan]
    rows = [
        (rng.choice(users), rng.choice(items), rng.choice(ratings)) for _ in range(500)
    ]
    return rows + rows[:20]


def _make_feature_updates(rng: Random) -> list[tuple]:
    updates = []
    for user in [*USERS, *NEW_USERS, None]:
        for block_no, block in enumerate(ACTIVE_BLOCKS, start=1):
            n_versions = (
                40 if user == HOT_USER else rng.choice([1] * 30 + [3] * 10 + [0])
            )
            for _ in range(1 if user in IDENTICAL_USERS else n_versions):
                values = [
                    1.0 if user in IDENTICAL_USERS else rng.randint(0, 9) / 2
                    for _ in range(4)
                ]
                computed_at = START + timedelta(days=rng.randint(0, 5))
                updates.append((user, block_no, values[: block.width], computed_at))
    # This user's feature vector is at a distance of exactly 10 from those of IDENTICAL_USERS.
    for block_no, block in enumerate(ACTIVE_BLOCKS, start=1):
        updates.append(
            (503, block_no, [11.0 if block_no == 2 else 1.0] * block.width, START)
        )
    invalid_values = [None, [], [1.0, 2.0], *[[value] for value in NON_FINITE_VALUES]]
    updates += [
        (user, 2, vals, START + timedelta(days=9))
        for user, vals in enumerate(invalid_values)
    ]
    updates += [(1, 9, [0.5, 0.5], START), (504, 0, [1.0], START)]
    rng.shuffle(updates)
    return _add_ids_and_duplicates(rng, updates)


def _make_similarity_edges(rng: Random) -> list[tuple]:
    pairs = [(HOT_USER, user) for user in USERS] + [
        (user, HOT_USER) for user in USERS[::9]
    ]
    for user_idx, user in enumerate(USERS):
        community = USERS[user_idx // 8 * 8 :][:8]
        pairs += [(user, rng.choice(community)) for _ in range(rng.randint(0, 14))]
    pairs += [(NEW_USERS[0], 1), (None, 1), (1, None)]
    similarities = [0.1, 0.25, 0.5, 0.5, 0.7, 0.9, 1.0] * 6 + [
        0.0,
        -0.5,
        *NON_FINITE_VALUES,
    ]
    sources = ["rating", "feature"] * 10 + ["Rating", "feature "]
    return [(*pair, rng.choice(similarities), rng.choice(sources)) for pair in pairs]


def _make_basket_lines(rng: Random) -> list[tuple]:
    lines = []
    for basket in range(300):
        user = rng.choice([HOT_USER, rng.choice(USERS[:40]), None, 2**40])
        timestamp = _random_timestamp(rng)
        for _ in range(60 if basket == 0 else rng.randint(1, 6)):
            item = _maybe_null(rng, rng.choice(POPULAR_ITEMS[:8] + RARE_ITEMS[-4:]))
            quantity = rng.choice([1, 1, 1, 2, 4, -1, 0, None])
            price = _maybe_null(rng, rng.choice([0, 1, 25, 50, 100]))
            bought_at = timestamp + timedelta(hours=rng.randint(0, 1))
            lines.append((basket % 290, user, item, quantity, price, bought_at))
    return _add_ids_and_duplicates(rng, lines)


def _make_impressions(rng: Random, events: Sequence[tuple]) -> list[tuple]:
    week = timedelta(days=7)
    lead_times = [
        timedelta(0),
        -TICK,
        week,
        week - TICK,
        timedelta(days=3),
        timedelta(days=20),
    ]
    channels = ["for_you", "For_you", "unknown", None]
    impressions = [
        (
            user,
            item,
            rng.choice(channels),
            rng.randint(1, 3),
            rated_at - rng.choice(lead_times),
        )
        for _, user, item, _, rated_at, _ in rng.sample(events, 500)
        if item is not None and rated_at is not None
    ]
    impressions += [
        (None, 1, "for_you", 1, START),
        (1, 1, None, 1, datetime(1969, 12, 31, tzinfo=UTC)),
    ]
    return _add_ids_and_duplicates(rng, impressions)


def _add_ids_and_duplicates(rng: Random, rows: Sequence[tuple]) -> list[tuple]:
    """Prepend an increasing ID to each row, then duplicate a random 5% of the rows."""
    rows_with_ids = [(3 * idx, *row) for idx, row in enumerate(rows)]
    return rows_with_ids + rng.sample(rows_with_ids, len(rows_with_ids) // 20)


def _random_timestamp(rng: Random) -> datetime:
    return START + timedelta(days=rng.randint(0, 85), minutes=30 * rng.randint(0, 47))


def _maybe_null(rng: Random, value: object) -> object:
    return None if rng.random() < 0.05 else value


def _format_line(*fields: object) -> str:
    return "|".join(map(str, fields))
