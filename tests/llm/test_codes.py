"""Vector codes against Lloyd's algorithm that compares every part with every entry."""

import hashlib
import math

import numpy as np

from tickwise.llm import codes

SCHEMA = "vec_id long, embedding array<float>, label int, id string, code int"


def plain(rows):
    """(vec_id, code, error, label) of every valid row, and the digest of the codebooks."""
    rows = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[:2])
    parts = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 4096).astype(int).reshape(len(rows), 8, -1)
    books = parts[:16].transpose(1, 0, 2).copy()
    for last in [False] * 6 + [True]:
        away = ((parts[:, :, None] - books[None]) ** 2).sum(3)
        best = away.argmin(2)
        for p, e in np.ndindex(books.shape[:2]):
            if not last and (mine := parts[best[:, p] == e, p]).size:
                books[p, e] = mine.sum(0) // len(mine)
    error = away.min(2).sum(1).tolist()
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return [(r[0], bytes(b.tolist()).hex(), e, r[2]) for r, b, e in zip(rows, best, error)], digest


def vectors(count, size=16):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(20, size))
    made = [(centres[draw.integers(20)] + draw.normal(size=size) * 0.05).astype(np.float32).tolist() for _ in range(count)]
    return [(i * 7 % 1009, v, int(i) % 3 or None, "x", 1) for i, v in enumerate(made)]


def check(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    want, digest = plain(rows)
    labels = {}
    for *_, error, label in want:
        labels[label] = labels.get(label, 0) + error
    got = codes.embedding_codes(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == sorted((i, code, error, labels[label], digest) for i, code, error, label in want)


def test_codes_equal_exact_comparison(spark, tmp_path):
    rows = vectors(700)
    odd = [None, [], [None] + [0.0] * 15, [math.nan] * 16, [math.inf] * 16, [0.0] * 16, [-0.5] * 16]
    rows += [(2000 + i, v, 1, "x", 1) for i, v in enumerate(odd)] + rows[:90]
    check(spark, tmp_path, rows)


def test_fewer_vectors_than_entries_and_equal_entries(spark, tmp_path):
    check(spark, tmp_path, [(i, [float(i // 2)] * 8, None, "x", 1) for i in range(7)])


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([(1, None, 1, "x", 1)], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert codes.embedding_codes(spark, str(tmp_path)).count() == 0


def test_balls_hold_their_points():
    points = np.random.default_rng(1).integers(-50, 50, (500, 3))
    order, balls, radii = codes.cover_tree(points)
    assert sorted(order) == list(range(500))
    for (start, end, child, last), radius in zip(balls, radii):
        inside = points[order[start:end]]
        assert np.sqrt(((inside - inside[0]) ** 2).sum(1)).max() <= radius
        if last > child:
            assert balls[child][0] == start and balls[last - 1][1] == end
            centres = points[order[balls[child:last, 0]]]
            apart = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(2))
            assert (apart[np.triu_indices(len(centres), 1)] > radius / 2).all()
