"""The hash tables of embeddings find near pairs whatever the key length and the spread of the vectors."""

import numpy as np
import pytest

from basketry.llm.embeddings import HashTables


def _unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("shared", [0.0, 1.0])
@pytest.mark.parametrize("n_vectors", [10_000, 16_000_000])
def test_pairs_at_the_threshold_meet(shared, n_vectors):
    random = np.random.default_rng(7)
    direction = _unit(random.normal(size=(1, 64)))
    vectors = _unit(_unit(random.normal(size=(6000, 64))) + shared * direction)
    index = HashTables.fit(vectors[:3000], n_vectors, 0.9)
    left = vectors[3000:]
    away = random.normal(size=left.shape)
    away = _unit(away - (away * left).sum(1, keepdims=True) * left)
    right = 0.9 * left + np.sqrt(1 - 0.81) * away
    assert (index.buckets(left) == index.buckets(right)).any(1).mean() >= 0.95


def test_one_vector_and_one_dimension():
    assert HashTables.fit(np.array([[1.0, 0.0]]), 1, 0.9).tables
    assert HashTables.fit(np.array([[1.0], [-1.0]]), 2, 0.9).tables
