"""Vector codes and hard negatives against searches of all pairs."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetide.llm import hard_negatives, queries
from pricetide.llm.hard_negatives import mine_hard_negatives, score_limits
from pricetide.llm.vector_codes import encode_vectors, hilbert_keys

SCHEMA = "vec_id long, embedding array<float>, label int, error string, rank string, codes int"


def made_up(n, dims, seed):
    """Clustered vectors with copies, then rows with missing or odd values."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, dims))
    vectors = (centres[rng.integers(0, 6, n)] + rng.normal(size=(n, dims)) * rng.choice([0.05, 0.6], (n, 1))).astype(np.float32)
    vectors[n // 2:n // 2 + n // 8] = vectors[3]
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, rng.integers(0, 4, n)))]
    odd = [None, [], [0.0] * dims, [math.nan] * dims, [math.inf] + [0.0] * (dims - 1), [None] * dims, [1.0, -2.0]]
    rows += [(n + i, v, 1) for i, v in enumerate(odd)] + [(n + 20, rows[5][1], None)]
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash", 0) for r in rows], SCHEMA)


def integers(rows, width):
    """Usable rows as (id, integers, label)."""
    return [(i, np.floor(256 * np.array([*v, *[0.0] * (width - len(v))])).astype(int), label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]


def plain_codes(rows, parts, entries, rounds, width):
    rows = sorted(integers(rows, width), key=lambda r: (r[0], tuple(r[1])))
    x = np.array([r[1] for r in rows]).reshape(len(rows), parts, -1)
    books = x[:entries].copy()
    for last in [False] * rounds + [True]:
        away = ((x[:, None] - books) ** 2).sum(axis=3)
        codes = away.argmin(axis=1)
        if last:
            return sorted((r[0], c, int(d)) for r, c, d in zip(rows, codes.tolist(), away.min(axis=1).sum(axis=1))), books.transpose(1, 0, 2).tolist()
        for part in range(parts):
            for entry in set(codes[:, part].tolist()):
                books[entry, part] = x[codes[:, part] == entry, part].sum(axis=0) // (codes[:, part] == entry).sum()


@pytest.mark.parametrize("n, dims, parts, entries", [(700, 16, 4, 16), (40, 10, 4, 64), (300, 6, 3, 5)])
def test_codes_match_a_search_of_all_entries(spark, n, dims, parts, entries):
    rows = made_up(n, dims, n)
    rows.append(rows[1])
    coded, books = encode_vectors(frame(spark, rows).repartition(3), parts, entries)
    got = sorted((r["vec_id"], r["codes"], r["error"]) for r in coded.collect())
    want, want_books = plain_codes(rows, parts, entries, 2, -(-dims // parts) * parts)
    assert got == want
    assert books == want_books


def test_codes_of_an_empty_table(spark):
    coded, books = encode_vectors(frame(spark, [(1, None, 1)]))
    assert coded.count() == 0 and books == [[]] * 16


def test_hilbert_keys_visit_neighbours():
    for dims in (2, 3, 4):
        cells = np.stack(np.meshgrid(*[np.arange(8)] * dims), axis=-1).reshape(-1, dims)
        keys = hilbert_keys(cells)
        assert len(set(keys.tolist())) == len(cells)
        assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1).tolist()) == {1}


def test_code_table_adds_errors_by_label(spark, tmp_path):
    rows = made_up(150, 32, 1)
    frame(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.vector_codes(spark, str(tmp_path)).collect()
    want, books = plain_codes(rows, 16, 64, 2, 32)
    label = {r[0]: r[2] for r in rows}
    errors = {}
    for i, _, error in want:
        errors[label[i]] = errors.get(label[i], 0) + error
    digest = hashlib.sha256(",".join(str(x) for p in books for e in p for x in e).encode()).hexdigest()
    assert sorted(map(tuple, got)) == [(i, "".join(f"{c:02x}" for c in codes), error, errors[label[i]], digest) for i, codes, error in want]


def plain_negatives(rows, step):
    """Anchors are rows whose id ``step`` divides."""
    rows = [r for r in integers(rows, max(len(v) for _, v, _ in rows if v)) if r[2] is not None]
    out = []
    for a, x, label in rows:
        if a % step == 0:
            scored = sorted((-int(x @ y), i, other == label) for i, y, other in rows if i != a)
            for p, positive, _ in [s for s in scored if s[2]][:5]:
                fit = [s for s in scored if not s[2] and -30 * p <= -100 * s[0] <= -90 * p][:10]
                out += [(a, positive, k + 1, i, -p, -n) for k, (n, i, _) in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize("n, dims, scale", [(900, 12, 1), (60, 3, 1), (300, 8, 3000)])
def test_negatives_match_a_search_of_all_pairs(spark, monkeypatch, n, dims, scale):
    monkeypatch.setattr(hard_negatives, "VECTORS_PER_TASK", 400)  # several groups of either side
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_TASK", 40)
    rows = [(i, v and [x and float(np.float32(x * scale)) for x in v], label) for i, v, label in made_up(n, dims, n)]
    got = mine_hard_negatives(frame(spark, rows), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == plain_negatives(rows, 10)


def test_negatives_of_odd_tables(spark):
    anchor = F.col("vec_id") % 10 == 0
    assert mine_hard_negatives(frame(spark, []), anchor).count() == 0
    assert mine_hard_negatives(frame(spark, [(10, [1.0], 1), (None, [1.0], 1), (11, [1.0], 2)]), anchor).count() == 0
    once = [(10, [1.0], 1), (1, [1.0], 1), (2, [0.5], 2)]
    got = mine_hard_negatives(frame(spark, [*once, *once]), anchor).collect()
    assert list(map(tuple, got)) == [(10, 1, 1, 2, 65536, 32768)]


def test_score_limits_hold_for_all_pairs():
    rng = np.random.default_rng(2)
    x, refs = rng.normal(size=(400, 5)) * rng.uniform(0, 900, (400, 1)), np.linalg.qr(rng.normal(size=(5, 5)))[0]
    norms = np.linalg.norm(x, axis=1)
    angles = hard_negatives._angles(x, norms, refs)
    for i in range(0, 400, 20):
        block = slice(i, i + 20)
        bottom, top = score_limits(angles, norms, angles[block].min(axis=0), angles[block].max(axis=0), norms[block].min(), norms[block].max())
        scores = x @ x[block].T
        assert (bottom <= scores.min(axis=1)).all() and (scores.max(axis=1) <= top).all()
