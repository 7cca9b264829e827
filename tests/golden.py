"""A hand-sized catalogue and vote set whose results are worked out by hand.

All titles, ids and votes are made up for the tests.
"""

from __future__ import annotations

import calendar
import os
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq

# (movieId, tconst, titleType, primaryTitle, startYear, runtimeMinutes, genres)
TITLES = [
    (1, "tt0000001", "movie", "Alpha", 2000, 89, "Action,Comedy,Drama"),
    (2, "tt0000002", "tvMovie", '"Beta', 2000, 150, "Comedy,Drama,Music"),
    (3, "tt12345678", "movie", "Alpha II", 2001, 151, "Adult,Drama"),
    (4, "tt0000004", "movie", "Delta", 1999, None, "Drama"),
    (5, "tt0000005", "movie", "Echo", 2000, 90, "News,Short"),
    (6, "tt0000006", "tvSeries", "Foxtrot", 2000, 45, "Drama"),
    (7, "tt0000007", "movie", "Golf", 2000, 100, None),
    (8, "tt0000008", "movie", "Hotel", None, 700, "Drama"),
]

# movieId -> [(year, month, stars)], each vote at 00:00 UTC on the first of the month.
VOTES = {
    1: [(2000, 1, 4.0), (2000, 1, 3.5), (2000, 3, 5.0), (2002, 2, 3.0)],
    2: [(2000, 4, 2.0), (2002, 1, 3.0), (2002, 2, 4.0)],
    3: [(2000, 12, 5.0), (2001, 1, 4.0), (2003, 10, 4.5)],
    4: [(2000, 1, 3.0)], 5: [(2000, 1, 3.0)], 6: [(2000, 1, 3.0)], 7: [(2000, 1, 3.0)],
    9: [(2000, 1, 3.0)],
}


def epoch(year: int, month: int) -> int:
    return calendar.timegm(datetime(year, month, 1, tzinfo=timezone.utc).timetuple())


def write_golden(folder: str) -> str:
    os.makedirs(folder, exist_ok=True)
    ratings = [(7, movie, stars, epoch(y, m)) for movie, votes in VOTES.items()
               for y, m, stars in votes]
    pq.write_table(pa.table({
        "userId": pa.array([r[0] for r in ratings], pa.int64()),
        "movieId": pa.array([r[1] for r in ratings], pa.int64()),
        "rating": pa.array([r[2] for r in ratings], pa.float64()),
        "timestamp": pa.array([r[3] for r in ratings], pa.int64()),
    }), f"{folder}/raw_ratings.parquet")
    pq.write_table(pa.table({
        "movieId": pa.array([t[0] for t in TITLES], pa.int64()),
        "imdbId": pa.array([int(t[1][2:]) for t in TITLES], pa.int64()),
        "tmdbId": pa.array([None] * len(TITLES), pa.int64()),
    }), f"{folder}/links.parquet")
    pq.write_table(pa.table({
        "tconst": [t[1] for t in TITLES],
        "titleType": [t[2] for t in TITLES],
        "primaryTitle": [t[3] for t in TITLES],
        "originalTitle": [t[3] for t in TITLES],
        "isAdult": pa.array([0] * len(TITLES), pa.int64()),
        "startYear": pa.array([t[4] for t in TITLES], pa.int64()),
        "endYear": pa.array([None] * len(TITLES), pa.int64()),
        "runtimeMinutes": pa.array([t[5] for t in TITLES], pa.int64()),
        "genres": [t[6] for t in TITLES],
    }), f"{folder}/raw_titles.parquet")
    return folder
