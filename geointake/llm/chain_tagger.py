"""A linear-chain conditional random field over short sequences of tokens, as NumPy passes over all sequences at once.

States are outside, begin and inside; inside follows only begin or inside.  A token has one value of each
feature, given as its row in one table of weights.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)
ROUNDS = 150
STEP = 0.3
SHRINK = 1e-3  # of weights, per token of the sample
_ALLOWED = np.array([[1, 1, 0], [1, 1, 1], [1, 1, 1]], bool)
_NEVER = -1e9


class Tagger(NamedTuple):
    weights: np.ndarray  # of each feature value for each state
    moves: np.ndarray  # of each pair of following states


def _by_length(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """First tokens of the sequences, longest first, and how many sequences have a token at each position."""
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    reach = np.bincount(lengths, minlength=1)[::-1].cumsum()[::-1][1:]
    return starts[order], reach.tolist()


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def _scores(tagger: Tagger, features: np.ndarray) -> np.ndarray:
    total = np.zeros((len(features), 3), tagger.weights.dtype)
    for column in features.T:
        total += tagger.weights[column]
    return total


def learn(features: np.ndarray, size: int, states: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> Tagger:
    """Fit the weights of ``size`` feature values; ``counts`` says for how many sequences each one stands."""
    tagger = Tagger(np.zeros((size, 3)), np.zeros((3, 3)))
    firsts, reach = _by_length(starts, ends)
    count = np.zeros(len(features))
    for start, end, n in zip(starts, ends, counts):
        count[start:end] = n
    total = max(count.sum(), 1)
    past = [np.full((size, 3), 1e-8), np.full((3, 3), 1e-8)]
    follows = np.setdiff1d(np.arange(len(features)), starts)
    seen_moves = np.zeros((3, 3))
    np.add.at(seen_moves, (states[follows - 1], states[follows]), count[follows])
    for _ in range(ROUNDS):
        moves = np.where(_ALLOWED, tagger.moves, _NEVER)
        score = _scores(tagger, features)
        score[firsts, INSIDE] = _NEVER
        ahead, behind = score.copy(), np.zeros_like(score)
        for i, n in enumerate(reach[1:], 1):
            at = firsts[:n] + i
            ahead[at] += _log_sum(ahead[at - 1][:, :, None] + moves, 1)
        for i, n in reversed(list(enumerate(reach[1:], 1))):
            at = firsts[:n] + i
            behind[at - 1] = _log_sum(moves + (score[at] + behind[at])[:, None, :], 2)
        both = ahead + behind
        norm = _log_sum(both, 1)
        wrong = np.exp(both - norm[:, None])
        wrong[np.arange(len(states)), states] -= 1
        wrong *= count[:, None]
        slope = np.zeros((size, 3))
        for column in features.T:
            for state in range(3):
                slope[:, state] += np.bincount(column, wrong[:, state], minlength=size)
        pairs = np.exp(ahead[follows - 1][:, :, None] + moves + (score[follows] + behind[follows])[:, None, :] - norm[follows][:, None, None])
        slopes = [slope / total + SHRINK * tagger.weights / size, ((pairs * count[follows][:, None, None]).sum(0) - seen_moves) / total]
        for weights, change, square in zip(tagger, slopes, past):
            square += change**2
            weights -= STEP * change / np.sqrt(square)
    return Tagger(tagger.weights.astype(np.float32), tagger.moves.astype(np.float32))


def decode(tagger: Tagger, features: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The states of the likeliest path through each sequence, by the Viterbi algorithm."""
    states = np.zeros(len(features), np.int8)
    if not len(starts):
        return states
    score = _scores(tagger, features)
    moves = np.where(_ALLOWED, tagger.moves, _NEVER)
    # A sequence stays outside if no token gains by a secret, even with the best moves before and after it.
    gain = score[:, 1:].max(1) - score[:, OUTSIDE] + 2 * (moves.max() - tagger.moves[OUTSIDE, OUTSIDE]).clip(0)
    open_ = np.maximum.reduceat(gain, starts) >= 0
    firsts, reach = _by_length(starts[open_], ends[open_])
    score[firsts, INSIDE] = _NEVER
    came = np.zeros((len(features), 3), np.int8)
    for i, n in enumerate(reach[1:], 1):
        at = firsts[:n] + i
        ways = score[at - 1][:, :, None] + moves
        came[at] = ways.argmax(1)
        score[at] += ways.max(1)
    lasts = np.sort(ends[open_]) - 1
    states[lasts] = score[lasts].argmax(1)
    for i, n in reversed(list(enumerate(reach[1:], 1))):
        at = firsts[:n] + i
        states[at - 1] = came[at, states[at]]
    return states
