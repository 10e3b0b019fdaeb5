"""Groups of similar vectors, compared with all pairs in double precision."""

import random

import numpy as np
import pytest

from formatbench.llm import embedding_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int, component_id string, vector int, size int"


def made_up_vectors():
    """Near copies around random directions, exact and scaled copies, and odd vectors."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    near = [centres[k % 12] + rng.normal(size=16) * (0.1 + 0.03 * (k % 9)) for k in range(300)]
    vectors = [*near, *near[:20], *(7.5 * v for v in near[20:30]), np.zeros(16), np.full(16, 1e-40), np.full(16, 1e38), np.ones(9), np.ones(9)]
    rows = [(v.astype(np.float32).tolist(), k % 3) for k, v in enumerate(vectors)]
    odd = [None, [], [None] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0] * 15 + [None]]
    rows += [(v, 1) for v in odd] + [(rows[0][0], None), (rows[1][0], None)]
    random.Random(1).shuffle(rows)
    return rows


def all_pairs(rows, threshold):
    unit = {}
    for k, (vector, label) in enumerate(rows):
        if label is None or not vector or None in vector or not np.isfinite(vector).all() or not any(vector):
            continue
        v = np.array(vector, np.float64)
        unit[k] = v / np.linalg.norm(v)
    links, group = [0] * len(rows), list(range(len(rows)))
    pairs = [(a, b) for a in unit for b in unit if a < b and rows[a][1] == rows[b][1] and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= threshold]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    while any(group[a] != group[b] for a, b in pairs):
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    return [(links[k], group[k], group[k] == k) for k in range(len(rows))]


@pytest.mark.parametrize("tile", [None, 16 * 20])
def test_groups_match_all_pairs(spark, monkeypatch, tile):
    if tile:
        monkeypatch.setattr(embedding_duplicates, "TILE", tile)
        monkeypatch.setattr(embedding_duplicates, "BLOCK", 7)
    rows = made_up_vectors()
    table = spark.createDataFrame([(k, v, label, "clash", 1, 2) for k, (v, label) in enumerate(rows)], SCHEMA).repartition(3)
    found = {row.vec_id: tuple(row)[1:] for row in embedding_duplicates.group_vectors(table).collect()}
    expected = all_pairs(rows, 0.93)
    assert sum(links for links, *_ in expected) > 1000
    assert [found[k] for k in range(len(rows))] == expected


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(None, [1.0, 0.0], 1), (4, [1.0, 0.0], 1), (4, [1.0, 0.0], 1), (2, [1.0, 0.1], 1), (9, [0.0, 1.0], 1)]
    found = embedding_duplicates.group_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert sorted(map(tuple, found.collect()), key=str) == [(2, 2, 2, True), (4, 2, 2, False), (4, 2, 2, False), (9, 0, 9, True), (None, 0, None, True)]


def test_empty_table(spark):
    assert embedding_duplicates.group_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rounding_errors_are_bounded():
    rng = np.random.default_rng(8)
    unit = rng.normal(size=(200, 1500)) * rng.random((200, 1500)) ** 9
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    codes, scale, error = embedding_duplicates.quantise(unit)
    exact = embedding_duplicates.product(codes, codes)
    assert (exact == codes.astype(int) @ codes.astype(int).T).all()
    bound = error[:, None] + (1 + error[:, None]) * error[None, :]
    assert (np.abs(exact * scale[:, None] * scale - unit @ unit.T) <= bound + 1e-12).all()
