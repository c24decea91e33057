import numpy as np
from shelfcast.llm.whitening import leading_pairs, whiten


def table(spark, vectors):
    return spark.createDataFrame([(k, v, "x", 0) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>, _x string, n int")


def dense(vectors, components):
    x = np.floor(64 * np.array(vectors, dtype=np.float32).astype(float)).astype(np.int64) + 1_000_000
    once = np.unique(x, axis=0)
    n, sums = len(once), once.sum(0)
    centred = once - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    return n, ((n * x - sums) ** 2).sum(1), (x - sums / n) @ directions / np.sqrt(values), values / centred.var(0).sum()


def test_equals_a_dense_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((400, 24)) * np.linspace(3, 1, 24)).tolist()
    vectors += vectors[:1] * 200  # one vector many times
    rows = whiten(table(spark, vectors), components=5).orderBy("vec_id", "component").collect()
    n, deviation, whitened, explained = dense(vectors, 5)
    found = np.array([r.whitened for r in rows]).reshape(-1, 5)
    assert np.allclose(found * np.sign((found * whitened).sum(0)), whitened, atol=1e-8)
    assert [r.deviation for r in rows[::5]] == deviation.tolist() and {r.n for r in rows} == {n}
    assert np.allclose([r.explained for r in rows[:5]], explained, rtol=1e-9) and rows[0].identity_error < 1e-9


def test_a_dominant_direction_does_not_hide_the_others():
    values = np.concatenate([[1e9, 1e4, 30, 20, 10], np.linspace(5, 1, 60)])
    directions = np.linalg.qr(np.random.default_rng(2).standard_normal((65, 65)))[0]
    found, vectors = leading_pairs(lambda q: directions @ (values[:, None] * (directions.T @ q)), 65, 4)
    assert np.allclose(found, values[:4], rtol=1e-4) and np.allclose(np.abs((vectors * directions[:, :4]).sum(0)), 1, atol=1e-6)


def test_invalid_vectors_are_left_out(spark):
    good = [[1.0, 0.0], [0.0, 2.0], [3.0, 1.0], [1e30, 0.0]]
    odd = [None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0, 3.0]]
    rows = whiten(table(spark, good + odd)).collect()
    assert {r.vec_id for r in rows} == {0, 1, 2, 3}
    assert {r.component for r in whiten(table(spark, good[:3])).collect()} == {1, 2}


def test_no_variance_and_no_rows_give_nothing(spark):
    assert whiten(table(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, [[1.0, 2.0]] * 3)).columns == whiten(table(spark, [[1.0, 2.0], [2.0, 1.0]])).columns
