"""Versions over many partitions and club ratings, against plain versions."""

from __future__ import annotations

import collections
import itertools
import random

import duckdb
import numpy as np
import pytest

from conftest import data_dir
from statloom.operators.history import versions
from statloom.plans import analysis


@pytest.mark.parametrize("letters", ["a", "ab", "abcdefgh"])
def test_versions_of_a_hot_key_join_at_the_borders(spark, letters):
    """One made-up key has most rows, so it is split over partitions; runs go on across them."""
    rng = random.Random(letters)
    rows = [("hot", t, (rng.choice([*letters, None]),)) for t in range(2000)] + [(f"k{i % 7}", i, (rng.choice(letters),)) for i in range(60)]
    want = []
    for key in sorted({k for k, _, _ in rows}):
        runs = [list(g) for _, g in itertools.groupby(sorted((t, v) for k, t, v in rows if k == key), key=lambda r: r[1])]
        starts = [run[0][0] for run in runs] + [None]
        want += [(key, i + 1, starts[i], starts[i + 1], len(run), run[0][1][0]) for i, run in enumerate(runs)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "player string, at int, info struct<name: string>").repartition(5)
    got = versions(frame, "player", "info", ["at"]).select("player", "version", "valid_from", "valid_to", "records", "info.name").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_ratings_solve_their_equations(spark, scale):
    rows = duckdb.connect().execute(f"""SELECT _id, m."Date", m."Opponent", m."Result" FROM '{data_dir(scale)}/club_docs.parquet', UNNEST(stats.scores_fixture) AS u(m)""").fetchall()
    matches = set()
    for key, date, opponent, result in rows:
        club, _, season = key.partition("##")
        if "##" in key and date is not None and opponent not in (None, club) and result in ("W", "D", "L"):
            turned = {"W": "L", "D": "D", "L": "W"}[result]
            matches.add((season, date, club, opponent, result) if club < opponent else (season, date, opponent, club, turned))
    by_season = collections.defaultdict(list)
    for season, _, a, b, result in matches:
        by_season[season].append((a, b, {"W": 1, "D": 0, "L": -1}[result]))
    want = {}
    for season, played in by_season.items():
        clubs = sorted({c for a, b, _ in played for c in (a, b)})
        left, right = 2 * np.eye(len(clubs)), np.ones(len(clubs))
        for a, b, won in played:
            i, j = clubs.index(a), clubs.index(b)
            left[i, i] += 1
            left[j, j] += 1
            left[i, j] -= 1
            left[j, i] -= 1
            right[i] += won / 2
            right[j] -= won / 2
        want |= {(season, c): r for c, r in zip(clubs, np.linalg.solve(left, right), strict=True)}
    got = {(r.Season, r.ClubID): r for r in analysis.rate_clubs(spark, data_dir(scale)).collect()}
    assert {k: r.rating for k, r in got.items()} == pytest.approx(want, rel=1e-6)
    assert all(r.matches == r.won + r.drawn + r.lost for r in got.values()) and got
