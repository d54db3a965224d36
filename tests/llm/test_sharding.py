"""The draws behind a uniform shuffle."""

from math import comb

import numpy as np
import pytest

from usagelens.llm.sharding import communication_matrix, hypergeometric, shard_sizes


@pytest.mark.parametrize("good, bad, taken", [(7, 12, 6), (30, 5, 12), (9, 11, 17), (0, 9, 4), (6, 0, 4)])
def test_accepted_draws_follow_the_law_without_replacement(good, bad, taken):
    draw, n = np.random.default_rng(5), 40_000
    seen = np.bincount([hypergeometric(draw, good, bad, taken, most=0) for _ in range(n)], minlength=taken + 1) / n
    law = np.array([comb(good, x) * comb(bad, taken - x) / comb(good + bad, taken) for x in range(taken + 1)])
    assert np.abs(seen - law).max() < 5 * (0.25 / n) ** 0.5
    assert not seen[law == 0].any()


def test_counts_are_exact_for_billions_of_rows():
    blocks = [3_000_000_000, 50_000, 0, 50_001, 7_000_000_000]
    sent = np.array(communication_matrix(blocks, 7, seed=3))
    assert (sent >= 0).all() and sent.sum(axis=1).tolist() == blocks
    assert sent.sum(axis=0).tolist() == shard_sizes(sum(blocks), 7)
