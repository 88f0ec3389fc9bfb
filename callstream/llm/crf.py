"""A linear-chain conditional random field in numpy: training by gradient ascent, batched Viterbi decoding."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass
class ChainModel:
    """Weights of a trained field. Label 0 holds before and after every sequence."""

    labels: list[str]
    features: dict[str, int]
    weights: np.ndarray  # (features, labels)
    transitions: np.ndarray  # (from label, to label)

    def scores(self, features: Sequence[str]) -> np.ndarray:
        """The label scores of one position; features unseen in training add nothing."""
        known = [self.features[name] for name in features if name in self.features]
        return self.weights[known].sum(axis=0)

    def decode(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """The best labels of each sequence of position scores; sequences of one length go through together."""
        by_length: dict[int, list[int]] = defaultdict(list)
        for at, sequence in enumerate(sequences):
            by_length[len(sequence)].append(at)
        decoded: list[np.ndarray] = [np.zeros(0, np.int64)] * len(sequences)
        for length, members in by_length.items():
            if not length:
                continue
            batch = np.stack([sequences[at] for at in members])
            total = batch[:, 0] + self.transitions[0]
            back = np.zeros((length, *total.shape), np.int64)
            for step in range(1, length):
                paths = total[:, :, None] + self.transitions
                back[step] = paths.argmax(axis=1)
                total = paths.max(axis=1) + batch[:, step]
            labels = np.zeros((len(members), length), np.int64)
            labels[:, -1] = (total + self.transitions[:, 0]).argmax(axis=1)
            for step in range(length - 1, 0, -1):
                labels[:, step - 1] = back[step, np.arange(len(members)), labels[:, step]]
            for at, path in zip(members, labels):
                decoded[at] = path
        return decoded


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def train(
    sequences: list[list[Sequence[str]]], tags: list[list[str]], outside: str, steps: int = 150, rate: float = 0.3, decay: float = 0.01
) -> ChainModel:
    """Fit to labelled sequences: per position its feature names and its label; ``outside`` becomes label 0."""
    labels = [outside, *sorted({tag for row in tags for tag in row} - {outside})]
    features = {name: at for at, name in enumerate(sorted({name for row in sequences for names in row for name in names}))}
    weights = np.zeros((len(features), len(labels)))
    transitions = np.zeros((len(labels), len(labels)))
    coded = [[np.array([features[name] for name in names], np.int64) for names in row] for row in sequences]
    gold = [[labels.index(tag) for tag in row] for row in tags]
    speed = [np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)]
    for _ in range(steps):
        slope, flow = -decay * weights, -decay * transitions
        for row, truth in zip(coded, gold):
            scores = np.stack([weights[names].sum(axis=0) for names in row])
            forward, backward = np.empty_like(scores), np.empty_like(scores)
            forward[0], backward[-1] = scores[0] + transitions[0], transitions[:, 0]
            for at in range(1, len(row)):
                forward[at] = scores[at] + _log_sum(forward[at - 1][:, None] + transitions, 0)
            for at in range(len(row) - 2, -1, -1):
                backward[at] = _log_sum(transitions + scores[at + 1] + backward[at + 1], 1)
            whole = _log_sum(forward[-1] + transitions[:, 0], 0)
            chance = np.exp(forward + backward - whole)
            for at, names in enumerate(row):
                slope[names] -= chance[at]
                slope[names, truth[at]] += 1
            for at in range(1, len(row)):
                flow -= np.exp(forward[at - 1][:, None] + transitions + scores[at] + backward[at] - whole)
                flow[truth[at - 1], truth[at]] += 1
            flow[0] -= chance[0]
            flow[0, truth[0]] += 1
            flow[:, 0] -= chance[-1]
            flow[truth[-1], 0] += 1
        for table, gradient, sums in ((weights, slope, speed[0]), (transitions, flow, speed[1])):
            sums += gradient**2
            table += rate * gradient / np.sqrt(sums)
    return ChainModel(labels, features, weights, transitions)
