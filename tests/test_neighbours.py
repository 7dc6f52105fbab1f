"""Similar films, neighbour predictions and free ranks against plain Python, on ratings made up for these tests."""

from __future__ import annotations

import math
import random
from cinerank.operators.recommend import first_unrated


def _cells(seed: int, users: int, films: int) -> dict[tuple[int, int], float]:
    draw = random.Random(seed)
    cells = {(u, 10 * f): draw.choice([-1.5, -0.5, 0.0, 0.25, 1.0]) for u in range(users) for f in range(films) if draw.random() < 0.4}
    # One user rated everything, and one film has no deviation at all.
    cells |= {(users, 10 * f): draw.gauss(0, 1) for f in range(films)}
    return {(u, f): 0.0 if f == 30 else d for (u, f), d in cells.items()}


def _similar(cells: dict, a: int, b: int) -> tuple[float, int]:
    length = lambda f: math.sqrt(sum(d * d for (_, g), d in cells.items() if g == f))
    shared = [cells[u, a] * cells[u, b] for u, f in cells if f == a and (u, b) in cells]
    return (round(sum(shared) / (length(a) * length(b)), 9) if length(a) * length(b) else 0.0), len(shared)


def test_first_unrated_films_follow_the_scores(spark, tmp_path):
    scores = {1: 3.0, 2: 5.0, 3: 5.0, 4: None, 5: 1.0}
    rated = [(1, 2), (1, 2), (2, 3), (2, 1), (3, 1), (3, 2), (3, 3), (3, 4), (3, 5), (4, 77)]
    table = spark.createDataFrame(list(scores.items()), "movie_id long, s double")
    pairs = spark.createDataFrame(rated, "user_id long, movie_id long")
    got = {}
    for r in first_unrated(table, pairs, str(tmp_path / "some"), 3).orderBy("user_id", "rank").collect():
        got.setdefault(r["user_id"], []).append(r["movie_id"])
    assert got == {1: [3, 1, 5], 2: [2, 5, 4], 4: [2, 3, 1]}
    assert first_unrated(table.limit(0), pairs, str(tmp_path / "none"), 3).count() == 0
