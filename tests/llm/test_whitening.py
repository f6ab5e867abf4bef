import math
from fractions import Fraction

import numpy as np
import pytest

from headway.llm.whitening import covariance, find_whitening, identity_error, whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, deviation string"


def made_up(count, size, seed):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(count, size)) @ rng.normal(size=(size, size)) + 3).astype(np.float32).tolist()


def plain(vectors):
    """n, sums, exact covariances and the deviations of whole-number vectors."""
    x = [[math.floor(1024 * c) + 100_000 for c in v] for v in vectors]
    n, size = len(x), len(x[0])
    total = [sum(r[i] for r in x) for i in range(size)]
    y = [[n * r[i] - total[i] for i in range(size)] for r in x]
    v = [[float(Fraction(sum(r[i] * r[j] for r in y), n**3)) for j in range(size)] for i in range(size)]
    return x, total, np.array(v), [sum(c * c for c in r) for r in y]


def test_equals_exact_covariances(spark):
    good = made_up(300, 6, 1)
    good += good[:2]
    bad = [None, [], [None, *good[0][1:]], [math.nan, *good[0][1:]], [math.inf, *good[0][1:]], good[0][:3]]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(good + bad)], SCHEMA).repartition(5)
    x, total, v, deviations = plain(good)
    found = find_whitening(rows, 4)
    assert found.centre.n == len(good) and list(found.centre.total) == total
    values, directions = np.linalg.eigh(v)
    assert np.allclose(found.explained, values[::-1][:4] / values.sum(), rtol=1e-12)
    out = {r["vec_id"]: r for r in whiten(rows, found).collect()}
    assert {i: r["deviation"] for i, r in out.items()} == dict(enumerate(deviations))
    centred = np.array(x) - np.array(total) / len(good)
    expected = centred @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([out[i]["whitened"] for i in range(len(good))])
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-9)
    assert identity_error(rows, found) < 1e-9


def test_large_entries_stay_exact(spark):
    vectors = [[1e12, -3e11, 5.0], [-1e12, 2e11, 7.0], [4e11, 1.0, 9.0], [0.25, 0.5, 1e12]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = find_whitening(rows)
    _, total, v, deviations = plain(vectors)
    assert list(found.centre.total) == total
    values = np.linalg.eigvalsh(v)[::-1]
    assert np.allclose(found.explained, (values / values.sum())[: len(found.explained)], rtol=1e-9)
    assert all(r["deviation"] is None for r in whiten(rows, found).collect()) and min(deviations) > 2**63


def test_covariance_of_one_vector_is_zero(spark):
    rows = spark.createDataFrame([(1, [0.5, 0.25])], "vec_id long, embedding array<float>")
    found = find_whitening(rows)
    assert found.centre.n == 1 and len(found.explained) == 0
    assert not covariance(found.centre, {}).any()
    assert [tuple(r) for r in whiten(rows, found).collect()] == [(1, 0, [])]
    assert find_whitening(rows.limit(0)) is None


@pytest.mark.parametrize("kept", [lambda df: df, lambda df: df.limit(0)])
def test_query(spark, tmp_path, kept):
    rows = spark.createDataFrame(list(enumerate(made_up(50, 9, 2))), "vec_id long, embedding array<float>")
    kept(rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    out = whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(out) == 8 * kept(rows).count()
    assert all(r["identity_error"] < 1e-6 and 1 <= r["component"] <= 8 for r in out)
