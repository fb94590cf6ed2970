"""Adam (Kingma and Ba, 2015) for the small neural networks in this package."""

import numpy as np

Weights = dict[str, np.ndarray]

_BETA1 = 0.9
_BETA2 = 0.99


class Adam:
    """Adam optimiser that updates the given weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights = weights
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._n_steps = 0

    def step(
        self,
        gradients: Weights,
        learning_rate: float,
        sparse_rows: dict[str, np.ndarray] | None = None,
    ) -> None:
        """Apply one update. For a weight in ``sparse_rows``, the gradient and update cover only the listed rows."""
        self._n_steps += 1
        learning_rate *= (1 - _BETA2**self._n_steps) ** 0.5 / (
            1 - _BETA1**self._n_steps
        )
        for name, gradient in gradients.items():
            states, indices = (
                self._weights[name],
                self._means[name],
                self._squares[name],
            ), (sparse_rows or {}).get(name)
            values, mean, mean_sq = slices = (
                states
                if indices is None
                else [state.take(indices, axis=0) for state in states]
            )
            mean += (1 - _BETA1) * (gradient - mean)
            mean_sq += (1 - _BETA2) * (gradient * gradient - mean_sq)
            values -= learning_rate * mean / (np.sqrt(mean_sq) + 1e-8)
            if indices is not None:
                for state, updated in zip(states, slices):
                    state[indices] = updated
