"""The label model on made-up votes whose accuracies are known."""

import numpy as np
from blockmart.llm import quality

SIDES = quality._patterns()


def vote_counts(n, good_votes, opinion=0.8):
    """Expected texts per pattern, when each heuristic votes 'good' with the given chance."""
    chance = np.stack([opinion * (1 - good_votes), np.full(len(good_votes), 1 - opinion), opinion * good_votes], axis=1)
    return n * np.prod(chance[np.arange(len(good_votes)), SIDES], axis=1)


def share_right(called_good, good, poor):
    return (good[called_good].sum() + poor[~called_good].sum()) / (good.sum() + poor.sum())


def test_one_reliable_heuristic_outweighs_five_weak_ones():
    accuracy = np.array([0.95, 0.6, 0.6, 0.6, 0.6, 0.55])
    good, poor = vote_counts(70_000, accuracy), vote_counts(30_000, 1 - accuracy)
    posterior, estimated = quality.label_model(good + poor)
    majority, no_veto = (SIDES == 2).sum(axis=1) >= (SIDES == 0).sum(axis=1), ~(SIDES == 0).any(axis=1)
    best = share_right(good >= poor, good, poor)
    assert share_right(posterior >= 0.5, good, poor) > best - 0.005
    assert max(share_right(majority, good, poor), share_right(no_veto, good, poor)) < best - 0.1
    assert np.abs(estimated - accuracy).max() < 0.05


def test_texts_that_are_poor_in_a_way_only_two_heuristics_see():
    clean = np.array([0.995, 0.99, 0.995, 0.99, 0.99, 0.99])
    symbols, repeats = clean.copy(), clean.copy()
    symbols[[0, 4]], repeats[[2, 3]] = 0.02, 0.02
    good, poor = vote_counts(9_000, clean), vote_counts(600, symbols) + vote_counts(400, repeats)
    posterior, _ = quality.label_model(good + poor)
    assert share_right(posterior >= 0.5, good, poor) > share_right(good >= poor, good, poor) - 0.005
    majority = (SIDES == 2).sum(axis=1) >= (SIDES == 0).sum(axis=1)
    assert poor[majority].sum() > 0.8 * poor.sum() and poor[posterior >= 0.5].sum() < 0.15 * poor.sum()


def test_no_votes_at_all():
    posterior, accuracy = quality.label_model(np.zeros(len(SIDES)))
    assert np.isfinite(posterior).all() and np.isfinite(accuracy).all()
