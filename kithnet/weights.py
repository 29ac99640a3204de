"""Ranking model parameters: four weights for each experiment arm."""

import random
from typing import NamedTuple

CONTROL, TREATMENT = "control", "treatment"


class Weights(NamedTuple):
    """Recommendation score weights for mutual friends, influence, activity and recency."""

    w_mutual: float = 0.5
    w_influence: float = 0.3
    w_activity: float = 0.1
    w_recency: float = 0.1


class ArmWeights(NamedTuple):
    """Weights for the control and treatment arms. The default treatment gives influence more weight."""

    control: Weights = Weights()
    treatment: Weights = Weights(0.4, 0.4, 0.1, 0.1)

    @classmethod
    def of(cls, weights: "ArmWeights | Weights") -> "ArmWeights":
        """Coerce `weights` to `ArmWeights`, applying a single weight vector to both arms."""
        return weights if isinstance(weights, cls) else cls(weights, weights)


# Sampling range for each weight during tuning, before the weights are normalized to sum to 1.
SEARCH_RANGES = {
    "w_mutual": (0.1, 0.8),
    "w_influence": (0.1, 0.8),
    "w_activity": (0.0, 0.5),
    "w_recency": (0.0, 0.5),
}


def random_trials(num_trials: int = 5, seed: int = 42) -> dict[int, Weights]:
    """Return candidate weights by trial ID: the defaults, then seeded random samples rounded to two decimals."""
    rng = random.Random(seed)

    def sample_weights() -> Weights:
        values = [rng.uniform(*SEARCH_RANGES[name]) for name in Weights._fields]
        return Weights(*(round(value / sum(values), 2) for value in values))

    return {
        trial_id: Weights() if trial_id == 1 else sample_weights()
        for trial_id in range(1, num_trials + 1)
    }
