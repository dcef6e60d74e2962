"""Vector codes and whitening on small random tables, against plain numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickrank.llm.vector_codes import build_tree, encode_vectors, find_nearest, learn_codebooks
from clickrank.llm.whitening import fixed_point, learn_whitening, whiten

COLUMNS = "vec_id bigint, embedding array<float>, label int, id int, vector string, error int"


def table(spark, vectors, labels):
    """Other columns carry names that the operators use themselves."""
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], label, 1, "x", 2) for i, (v, label) in enumerate(zip(vectors, labels))]
    return spark.createDataFrame(rows, COLUMNS).repartition(4)


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 32)) * 0.2
    found = (centres[random.integers(0, 6, 300)] + random.normal(size=(300, 32)) * 0.05).astype(np.float32)
    found[7], found[200:240] = found[3], found[11]
    return found


def odd_rows(vectors):
    """Vectors that can't be used, between those that can."""
    return [None, [None] * 32, [float("nan")] * 32, [float("inf")] + [0.0] * 31, [1e30] * 32, [], [0.5] * 31, *vectors]


@pytest.mark.parametrize("spread", [2, 40, 2**26])
def test_nearest_entries_equal_brute_force(spread):
    random = np.random.default_rng(spread)
    for size in (1, 5, 64, 200):
        entries, points = (random.integers(-spread, spread, (n, 3)) for n in (size, 500))
        place, distance = find_nearest(build_tree(entries), entries, points)
        plain = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
        assert (place == plain.argmin(axis=1)).all() and (distance == plain.min(axis=1)).all()


def test_codes_equal_plain_rounds(spark, vectors):
    all_rows = odd_rows(vectors)
    labels = [None if i % 5 == 0 else i % 3 for i in range(len(all_rows))]
    frame = table(spark, all_rows, labels)
    books = learn_codebooks(frame, parts=4, entries=20)
    found = {row.id: row for row in encode_vectors(frame, books).collect()}

    parts = np.floor(vectors.astype(float) * 256).astype(int).reshape(len(vectors), 4, 8)
    entries = parts[:20].copy()
    for last in (False, False, True):
        distance = ((parts[:, None] - entries[None]) ** 2).sum(axis=3)
        code = distance.argmin(axis=1)
        for p in range(4):
            for k in range(20):
                if not last and (code[:, p] == k).any():
                    entries[k, p] = parts[code[:, p] == k, p].sum(axis=0) // (code[:, p] == k).sum()
    error = distance.min(axis=1).sum(axis=1)
    assert sorted(found) == list(range(7, len(all_rows)))
    assert all((books.entries[p] == entries[:, p]).all() for p in range(4))
    for i, row in found.items():
        same = [error[j - 7] for j in found if labels[j] == labels[i]]
        assert (list(row.code), row.error, row.label_error) == (code[i - 7].tolist(), error[i - 7], sum(same))


def test_codes_of_few_or_no_vectors(spark):
    few = table(spark, [[1.0, 2.0, 3.0], [1.0, 2.0, 3.0]], [1, None])
    assert [(row.error, len(row.code)) for row in encode_vectors(few, learn_codebooks(few)).collect()] == [(0, 16)] * 2
    none = few.where(F.lit(False))
    assert learn_codebooks(none) is None and encode_vectors(none, None).count() == 0


def whitened_table(frame, components=8):
    integers = fixed_point(frame, "embedding", 1024, 100_000)
    model = learn_whitening(integers, components=components)
    return model, {row.id: row for row in whiten(integers, model).collect()}


def test_whitening_equals_a_full_decomposition(spark, vectors):
    all_rows = odd_rows(vectors)
    model, found = whitened_table(table(spark, all_rows, [0] * len(all_rows)))
    x = np.floor(vectors.astype(float) * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    variances, directions = variances[::-1][:8], directions[:, ::-1][:, :8]
    assert np.abs((directions * model.components).sum(axis=0)) == pytest.approx(np.ones(8), abs=1e-12)
    assert model.variances == pytest.approx(variances, rel=1e-12) and model.identity_error < 1e-10
    assert model.total_variance == pytest.approx((centred**2).sum() / n)
    signs = np.sign((directions * model.components).sum(axis=0))
    white = centred @ directions * signs / np.sqrt(variances)
    assert sorted(found) == list(range(7, len(all_rows)))
    for i, row in found.items():
        assert int(row.deviation) == int(((n * x[i - 7] - sums) ** 2).sum())
        assert row.whitened == pytest.approx(white[i - 7], abs=1e-9)


def test_whitening_of_equal_variances_and_few_directions(spark):
    corners = [[x, y, z, 0.0, 0.0] for x in (0.0, 1.0) for y in (0.0, 1.0) for z in (0.0, 1.0)]
    model, found = whitened_table(table(spark, corners, [0] * 8))
    assert model.variances == pytest.approx([512.0**2] * 3) and model.identity_error < 1e-12
    assert {len(row.whitened) for row in found.values()} == {3}
    model, found = whitened_table(table(spark, [[1.0, 2.0]] * 3, [0] * 3))
    assert [(row.deviation, row.whitened) for row in found.values()] == [(0, [])] * 3


def test_whitening_of_no_vectors(spark):
    assert whitened_table(table(spark, [None, []], [0, 0])) == (None, {})
