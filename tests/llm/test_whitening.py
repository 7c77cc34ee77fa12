"""Whitened vectors against numpy on made-up vectors."""

import numpy as np
import pytest

from lendlake.llm import whitening

SCHEMA = "vec_id long, embedding array<float>"


def expected(vectors):
    x = np.floor(64 * np.array(vectors, dtype=np.float32).astype(float)) + 1_000_000
    centred = x - x.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(x))
    return x.astype(np.int64), centred, variances[::-1], directions[:, ::-1]


def test_equals_numpy(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(3000, 6)) @ draw.normal(size=(6, 6)) + 3).astype(np.float32).tolist()
    vectors[7] = vectors[8]
    odd = [None, [1.0, None] * 3, [float("nan")] * 6, [float("inf"), 1.0] * 3]
    rows = [(k, v) for k, v in enumerate(vectors)] + [(None, v) for v in odd]
    got = whitening.whitened(spark.createDataFrame(rows, SCHEMA).repartition(5), components=4).toPandas()
    x, centred, variances, directions = expected(vectors)
    assert len(got) == 4 * 3000 and set(got.n) == {3000}
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = centred @ directions[:, :4] / np.sqrt(variances[:4])
    assert np.abs(table * np.sign(table[0]) - want * np.sign(want[0])).max() < 1e-8
    deviations = got[got.component == 1].sort_values("vec_id").deviation.to_numpy()
    assert (deviations == ((3000 * x - x.sum(axis=0)) ** 2).sum(axis=1)).all()
    assert got.groupby("component").explained.first().to_numpy() == pytest.approx(variances[:4] / variances.sum())
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9


def test_flat_short_and_empty_tables(spark):
    def run(rows):
        return whitening.whitened(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS x", "2 AS n", "3 AS row")).collect()

    assert run([]) == [] and run([(1, None)]) == [] and run([(1, [])]) == [] and run([(1, [1.0, 2.0])] * 3) == []
    line = run([(1, [0.0, 0.0]), (2, [1.0, 1.0]), (3, [2.0, 2.0]), (3, [2.0, 2.0])])
    assert len(line) == 4 and {r.component for r in line} == {1} and line[0].explained == pytest.approx(1)
    assert len(run([(1, [1.0]), (2, [0.0, 1.0])])) == 2
