"""A linear-chain conditional random field with two tags, clean and toxic, on NumPy arrays.

The score of a tag sequence is the sum of its toxic tokens' emissions, plus a transition score for
each pair of adjacent toxic tokens. Sequences start and end in the clean state, and any two-tag
transition matrix can be reparameterized into this form.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_SCORE = 30.0
_LBFGS_HISTORY_SIZE = 8


class Posterior(NamedTuple):
    """Per-token marginals: P(token is toxic) and P(token and its predecessor are both toxic)."""

    toxic: np.ndarray
    toxic_after_toxic: np.ndarray
    log_partition: float


def _clip_scores(scores: np.ndarray | float) -> np.ndarray:
    return np.clip(scores, -_MAX_SCORE, _MAX_SCORE)


def _prefix_scan_states(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Apply the maps x -> (a x + b) / (c x + 1) in order from x = 1, and return each map's input.

    These maps are closed under composition, so the chain is halved recursively and the number of
    array operations is logarithmic in the sequence length.
    """
    if len(a) <= 1:
        return np.ones(len(a))
    size = len(a)
    if size % 2:
        a = np.append(a, 1)
        b = np.append(b, 0)
        c = np.append(c, 0)
    a1 = a[::2]
    b1 = b[::2]
    c1 = c[::2]
    a2 = a[1::2]
    b2 = b[1::2]
    c2 = c[1::2]
    scale = 1 / (c2 * b1 + 1)
    composed = (a2 * a1 + b2 * c1, a2 * b1 + b2, c2 * a1 + c1)
    even = _prefix_scan_states(*(coefficient * scale for coefficient in composed))
    return np.column_stack([even, (a1 * even + b1) / (c1 * even + 1)]).ravel()[:size]


def forward_backward(
    emissions: np.ndarray, transition: float, offsets: np.ndarray
) -> Posterior:
    """Compute exact marginals for concatenated sequences delimited by `offsets`.

    Messages are toxic-to-clean odds. A separator token with zero odds of being toxic is inserted
    between sequences to keep them independent.
    """
    separator_indices = offsets + np.arange(len(offsets))
    odds = np.insert(np.exp(_clip_scores(emissions)), offsets, 0)
    transition_weight = np.exp(_clip_scores(transition))
    ones = np.ones(len(odds))
    forward = odds * _prefix_scan_states(transition_weight * odds, ones, odds)
    posterior_odds = (
        forward
        * _prefix_scan_states(transition_weight * odds[::-1], ones, odds[::-1])[::-1]
    )
    toxic = posterior_odds / (1 + posterior_odds)
    prev_odds = transition_weight * np.roll(forward, 1)
    return Posterior(
        toxic=np.delete(toxic, separator_indices),
        toxic_after_toxic=np.delete(
            toxic * prev_odds / (1 + prev_odds), separator_indices
        ),
        log_partition=np.log1p(forward).sum(),
    )


def tagging_loss(
    emissions: np.ndarray, transition: float, offsets: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, float]:
    """Return the negative log-likelihood of `tags` and its emission and transition gradients."""
    emissions = _clip_scores(emissions)
    transition = _clip_scores(transition)
    posterior = forward_backward(emissions, transition, offsets)
    padded_tags = np.insert(tags, offsets, 0)
    toxic_pairs = (padded_tags[1:] * padded_tags[:-1]).sum()
    loss = posterior.log_partition - (emissions * tags).sum() - transition * toxic_pairs
    return loss, posterior.toxic - tags, posterior.toxic_after_toxic.sum() - toxic_pairs


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_iterations: int = 60,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. `objective` returns a loss and its gradient."""
    params, history = initial_params, []
    loss, gradient = objective(params)
    for _ in range(max_iterations):
        if np.abs(gradient).max() < 1e-4:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= np.linalg.norm(gradient)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step

        while (trial := objective(params + direction))[
            0
        ] > loss + gradient @ direction / 1e4:
            direction /= 2
            if np.abs(direction).max() < 1e-9:
                return params
        if direction @ (trial[1] - gradient) > 0:
            history = [*history, (direction, trial[1] - gradient)][
                -_LBFGS_HISTORY_SIZE:
            ]
        params, (loss, gradient) = params + direction, trial
    return params
