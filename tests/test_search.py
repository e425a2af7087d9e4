"""Test the hyperparameter search space and trial proposals."""

import numpy as np

from riskframe.models.search import SEARCH_SPACE, decode_parameters, propose_position

N_PARAMETERS = len(SEARCH_SPACE)


def test_unit_cube_corners_decode_to_parameter_bounds():
    assert decode_parameters(np.zeros(N_PARAMETERS)) == {
        n: r.low for n, r in SEARCH_SPACE.items()
    }
    assert decode_parameters(np.ones(N_PARAMETERS)) == {
        n: r.high for n, r in SEARCH_SPACE.items()
    }


def test_discrete_parameters_cover_all_steps():
    values = {
        SEARCH_SPACE["n_estimators"].at(position) for position in np.linspace(0, 1, 200)
    }
    assert values == set(range(300, 1501, 50))


def test_proposals_outperform_random_search():
    def objective(positions):
        return -((positions[:, :4] - [0.2, 0.9, 0.5, 0.1]) ** 2).sum(axis=1)

    n_wins = 0
    for seed in range(20):
        rng = np.random.default_rng(seed)
        random_trials = rng.random((60, N_PARAMETERS))
        proposals = random_trials[:10]
        while len(proposals) < len(random_trials):
            proposals = np.vstack(
                [proposals, propose_position(proposals, objective(proposals), rng)]
            )
        assert 0 <= proposals.min() and proposals.max() <= 1
        n_wins += objective(proposals).max() > objective(random_trials).max()
    assert n_wins >= 16


def test_cost_aware_search_prefers_cheap_trials_and_still_finds_optimum():
    def objective(positions):
        return -((positions[:, 0] - 0.8) ** 2)

    def cost(positions):
        return np.exp(positions[:, 0] + 3 * positions[:, 1])

    for seed in range(5):
        rng = np.random.default_rng(seed)
        trials = rng.random((10, N_PARAMETERS))
        while len(trials) < 100:
            trials = np.vstack(
                [trials, propose_position(trials, objective(trials), rng, cost(trials))]
            )
        assert trials[50:, 1].mean() < 0.2
        assert abs(trials[objective(trials).argmax(), 0] - 0.8) < 0.02
