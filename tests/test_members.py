"""k-means within one task assigns few points anew in most rounds, with the result of assigning all of them."""

from __future__ import annotations

import numpy as np
import pytest

from clusterflow.operators import kmeans_kernels as kernels


def plain_fit(x, centroids):
    for rounds in range(1, 401):
        labels = ((x[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
        before, centroids = centroids, np.array([x[labels == c].mean(axis=0) if (labels == c).any() else centroids[c] for c in range(len(centroids))])
        if np.sqrt(((centroids - before) ** 2).sum(axis=1)).max() < 0.001:
            break
    return centroids, rounds


@pytest.fixture()
def assigned(monkeypatch):
    """Numbers of points that were assigned, one for each time."""
    found, nearest_two = [], kernels.nearest_two
    monkeypatch.setattr(kernels, "nearest_two", lambda x, centroids: found.append(len(x)) or nearest_two(x, centroids))
    return found


def test_few_points_are_assigned_anew(assigned):
    x = np.random.default_rng(5).uniform(0, 100, size=(30_000, 2))
    want, rounds = plain_fit(x, x[:7])
    got, _, n, converged = kernels.fit(kernels.members_of(x, 7), x[:7], 400, 0.001)
    assert converged and n == rounds > 20
    assert np.allclose(got, want, atol=1e-9)
    assert 2 * sum(assigned) < rounds * len(x)


def test_days_share_what_is_decided(assigned):
    rng = np.random.default_rng(6)
    x, days = rng.uniform(0, 100, size=(20_000, 2)), np.sort(rng.integers(0, 20, size=20_000))
    days[0] = 0
    members, got, want, plain = kernels.members_of(x, 5, days), x[:5], x[:5], 0
    for day in range(days[-1] + 1):
        known = x[days <= day]
        want, rounds = plain_fit(known, want)
        got, *_ = kernels.fit(members, got, 400, 0.001, day)
        plain += rounds * len(known)
        assert np.allclose(got, want, atol=1e-9)
    assert 2 * sum(assigned) < plain
