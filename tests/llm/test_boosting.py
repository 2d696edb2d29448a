import numpy as np
import pytest

from ordermill.llm.boosting import BoostingParams, fit_forest, sigmoid


@pytest.fixture(scope="module")
def examples():
    """Training data whose labels trend up with feature 0 and down with feature 1, with non-monotonic sine terms."""
    rng = np.random.default_rng(0)
    samples = rng.uniform(-1, 1, (3000, 3))
    logits = (
        4 * samples[:, 0]
        - 4 * samples[:, 1]
        + 2 * np.sin(9 * samples[:, :2]).sum(axis=1)
        + 6 * (np.abs(samples[:, 2]) - 0.5)
    )
    return samples, (rng.random(len(samples)) < sigmoid(logits)).astype(float)


def logit_diffs_along_feature(forest, samples, feature_index):
    grid = np.repeat(samples[:50, None], 60, axis=1)
    grid[:, :, feature_index] = np.linspace(-1.2, 1.2, 60)
    return np.diff(forest.logits(grid.reshape(-1, 3)).reshape(50, 60))


def test_holdout_accuracy_exceeds_threshold(examples):
    samples, labels = examples
    assert (
        np.mean(
            (fit_forest(samples[:2000], labels[:2000]).logits(samples[2000:]) > 0)
            == labels[2000:]
        )
        > 0.82
    )


def test_monotonic_constraints_hold_on_non_monotonic_data(examples):
    samples, labels = examples
    assert (
        logit_diffs_along_feature(fit_forest(samples, labels), samples, 0).min() < -0.1
    )
    forest = fit_forest(samples, labels, [1, -1, 0])
    assert (
        logit_diffs_along_feature(forest, samples, 0).min()
        >= -1e-12
        < logit_diffs_along_feature(forest, samples, 0).max()
    )
    assert logit_diffs_along_feature(forest, samples, 1).max() <= 1e-12
    assert (
        logit_diffs_along_feature(forest, samples, 2).min()
        < 0
        < logit_diffs_along_feature(forest, samples, 2).max()
    )


def test_vectorized_scoring_matches_tree_traversal(examples):
    samples, labels = examples
    forest = fit_forest(samples, labels, settings=BoostingParams(trees=5, depth=3))

    def traverse_tree(row, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    trees = list(zip(forest.features, forest.thresholds, forest.leaves, strict=True))
    expected = [
        forest.prior + sum(traverse_tree(row, *tree) for tree in trees)
        for row in samples[:100]
    ]
    assert forest.logits(samples[:100]) == pytest.approx(expected)


def test_fit_handles_empty_and_single_class_data():
    assert fit_forest(np.zeros((0, 2)), np.zeros(0)).logits(
        np.ones((1, 2))
    ).tolist() == [0]
    assert fit_forest(np.ones((5, 2)), np.ones(5)).logits(np.zeros((1, 2)))[0] > 1
