"""The tests for chance that strings must pass to count as keys. All strings are made up."""

import numpy as np
import pytest

from revlens.llm.secret_spans import ENCODINGS, LEAST_CHANCE, battery_p, find_secrets


@pytest.mark.parametrize("size", [10, 16, 36, 64])
def test_random_places_pass(size):
    rng = np.random.default_rng(size)
    failed = [np.mean([battery_p(rng.integers(0, size, n), size) < LEAST_CHANCE for _ in range(1000)]) for n in (20, 40, 400)]
    assert max(failed) < 0.02


def test_each_test_finds_its_own_fault():
    rng, size, n = np.random.default_rng(1), 64, 200
    uneven = rng.choice([3, 17, 40, 60], n)
    few_runs = np.concatenate((rng.integers(0, 32, n // 2), rng.integers(32, 64, n // 2)))
    counting = np.arange(n) % size
    alternating = rng.integers(0, 32, n) + 32 * (np.arange(n) % 2)
    one_half = rng.integers(0, 32, n)
    for ranks in (uneven, few_runs, counting, alternating, one_half, np.zeros(n, int)):
        assert battery_p(ranks, size) < LEAST_CHANCE


def test_rare_but_regular_strings_are_no_keys():
    # Unlike ordinary text, and not random either: every third letter of the alphabet in turn.
    letters = ENCODINGS["base64"]
    regular = "".join(letters[3 * i % 64] for i in range(60))
    assert find_secrets(f"see {regular} there") == []
