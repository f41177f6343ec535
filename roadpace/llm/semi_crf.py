"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over candidate segments.

A labelling selects non-overlapping candidates and assigns each a type; the remaining text gets `OUTSIDE_LABEL`. Its
score is the sum of each selected segment's feature weights for its type, plus the transition weights between
consecutive labels. Unlike in a token-level model, features can describe an entire segment.
"""

import random
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

OUTSIDE_LABEL = 0
_ROUNDING_TOLERANCE = 1e-9


class Segment(NamedTuple):
    """A token span from `start` to `end` (exclusive) and the names of its active features."""

    start: int
    end: int
    features: Sequence[str]


class Example(NamedTuple):
    """A training example: a text's candidate segments and its entity labels, keyed by index in `segments`."""

    segments: Sequence[Segment]
    labels: Mapping[int, int]


@dataclass(frozen=True)
class SemiCRF:
    """A semi-CRF model. `weights` is indexed by (feature, label) and `transitions` by (previous label, next label)."""

    rows: Mapping[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, segments: Sequence[Segment]) -> dict[int, int]:
        """Run Viterbi decoding and return the label of each selected segment, keyed by segment index."""
        if len(segments) == 1:
            # Fast path: most candidates are isolated, with `OUTSIDE_LABEL` on both sides, and need no lattice.
            scores = self.weights.take(self.rows_of(segments[0]), 0).sum(axis=0)
            scores[OUTSIDE_LABEL] = 0
            label = int(
                (
                    scores
                    + self.transitions[OUTSIDE_LABEL]
                    + self.transitions[:, OUTSIDE_LABEL]
                ).argmax()
            )
            return {} if label == OUTSIDE_LABEL else {0: label}
        lattice = _Lattice(self, segments)
        end_scores, start_scores = lattice.forward(np.maximum)
        labels, node = {}, len(end_scores) - 1
        label = int(np.argmax(end_scores[node] + self.transitions[:, OUTSIDE_LABEL]))
        while node:
            arc = max(
                lattice.arriving[node],
                key=lambda arc: start_scores[arc.start, label] + arc.scores[label],
            )
            if label != OUTSIDE_LABEL:
                labels[arc.segment] = label
            node, label = arc.start, int(
                np.argmax(end_scores[arc.start] + self.transitions[:, label])
            )
        return labels

    def may_hold_entities(
        self, groups: Sequence[Sequence], scores: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a boolean mask of the groups in which `decode` could select at least one segment.

        A labelling can outscore the empty one only if some segment has a net gain under its best-case incoming and
        outgoing transitions. If `scores` (one row of summed weights per segment) is given, only group sizes are used.
        """
        if self.transitions[OUTSIDE_LABEL, OUTSIDE_LABEL]:
            return np.ones(len(groups), bool)
        if scores is None:
            weight_sums = [
                self.weights[self.rows_of(segment)].sum(axis=0)
                for group in groups
                for segment in group
            ]
            scores = np.reshape(weight_sums, (-1, len(self.transitions)))
        best_transitions = self.transitions.max(axis=0) + np.maximum(
            self.transitions[:, OUTSIDE_LABEL], 0
        )
        gains = (scores + best_transitions)[:, OUTSIDE_LABEL + 1 :].max(axis=1)
        group_ids = np.repeat(np.arange(len(groups)), list(map(len, groups)))
        return (
            np.bincount(group_ids[gains > -_ROUNDING_TOLERANCE], minlength=len(groups))
            > 0
        )

    def marginals(self, segments: Sequence[Segment]) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward and return per-segment label probabilities and expected transition counts."""
        lattice = _Lattice(self, segments)
        end_scores, start_scores = lattice.forward(np.logaddexp)
        backward_scores = np.full_like(end_scores, -np.inf)
        backward_scores[-1, OUTSIDE_LABEL] = -start_scores[-1, OUTSIDE_LABEL]
        probs = np.zeros((len(segments), len(self.transitions)))
        for node in range(len(end_scores) - 1, 0, -1):
            suffix_scores = np.logaddexp.reduce(
                self.transitions + backward_scores[node], axis=1
            )
            for arc in lattice.arriving[node]:
                backward_scores[arc.start] = np.logaddexp(
                    backward_scores[arc.start], arc.scores + suffix_scores
                )
                if arc.segment is not None:
                    probs[arc.segment] = np.exp(
                        start_scores[arc.start] + arc.scores + suffix_scores
                    )
        return probs, np.exp(
            end_scores[:, :, None] + self.transitions + backward_scores[:, None, :]
        ).sum(axis=0)

    def rows_of(self, segment: Segment) -> list[int]:
        """Return the `weights` row indices of the segment's features, skipping features not seen in training."""
        return [row for row in map(self.rows.get, segment.features) if row is not None]


class _Arc(NamedTuple):
    start: int
    segment: int | None
    scores: np.ndarray


class _Lattice:
    """A lattice with one node per candidate start or end boundary, and one arc per candidate and per gap."""

    def __init__(self, model: SemiCRF, segments: Sequence[Segment]) -> None:
        self._transitions = model.transitions
        nodes = {
            pos: node
            for node, pos in enumerate(
                sorted({pos for segment in segments for pos in segment[:2]} or {0})
            )
        }
        self._outside = np.where(
            np.arange(len(model.transitions)) == OUTSIDE_LABEL, 0.0, -np.inf
        )
        self.arriving = [[]] + [
            [_Arc(node, None, self._outside)] for node in range(len(nodes) - 1)
        ]
        for segment_idx, segment in enumerate(segments):
            scores = model.weights[model.rows_of(segment)].sum(axis=0)
            scores[OUTSIDE_LABEL] = -np.inf
            self.arriving[nodes[segment.end]].append(
                _Arc(nodes[segment.start], segment_idx, scores)
            )

    def forward(self, combine: np.ufunc) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward scores per (node, label) for ending that label at the node and for starting it there."""
        end_scores = np.tile(self._outside, (len(self.arriving), 1))
        start_scores = np.empty_like(end_scores)
        for node, arcs in enumerate(self.arriving):
            if arcs:
                end_scores[node] = combine.reduce(
                    [start_scores[arc.start] + arc.scores for arc in arcs]
                )
            start_scores[node] = combine.reduce(
                end_scores[node][:, None] + self._transitions
            )
        return end_scores, start_scores


def fit(
    examples: Sequence[Example],
    n_labels: int,
    epochs: int = 4,
    learning_rate: float = 0.3,
    weight_decay: float = 1e-3,
) -> SemiCRF:
    """Maximise conditional likelihood with AdaGrad, applying weight decay only to each step's active features."""
    feature_index = defaultdict(lambda: len(feature_index))
    features = [
        [
            [feature_index[name] for name in segment.features]
            for segment in example.segments
        ]
        for example in examples
    ]
    model = SemiCRF(
        dict(feature_index),
        np.zeros((len(feature_index), n_labels)),
        np.zeros((n_labels, n_labels)),
    )
    weight_sq_grads = np.full_like(model.weights, 0.1)
    transition_sq_grads = np.full_like(model.transitions, 0.1)
    order = [i for i, example in enumerate(examples) if example.segments] * epochs
    random.Random(0).shuffle(order)
    for i in order:
        segment_grads, transition_grads = _compute_gradients(model, examples[i])
        active_rows, inverse = np.unique(
            np.concatenate(features[i]), return_inverse=True
        )
        weight_grads = weight_decay * model.weights[active_rows]
        np.add.at(
            weight_grads,
            inverse,
            np.repeat(segment_grads, list(map(len, features[i])), axis=0),
        )
        weight_sq_grads[active_rows] += weight_grads**2
        model.weights[active_rows] -= (
            learning_rate * weight_grads / np.sqrt(weight_sq_grads[active_rows])
        )
        transition_sq_grads += transition_grads**2
        model.transitions[:] -= (
            learning_rate * transition_grads / np.sqrt(transition_sq_grads)
        )
    return model


def _compute_gradients(
    model: SemiCRF, example: Example
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment and transition gradients as expected minus observed counts.

    The outside-to-outside transition weight stays at zero, so scores do not depend on how gaps are split.
    """
    segment_grads, transition_grads = model.marginals(example.segments)
    entities = sorted(
        (*example.segments[segment_idx][:2], label)
        for segment_idx, label in example.labels.items()
    )
    for segment_idx, label in example.labels.items():
        segment_grads[segment_idx, label] -= 1
    sentinel = (None, None, OUTSIDE_LABEL)
    for (_, end, prev_label), (start, _, next_label) in pairwise(
        [sentinel, *entities, sentinel]
    ):
        for transition in (
            [(prev_label, next_label)]
            if end == start
            else [(prev_label, OUTSIDE_LABEL), (OUTSIDE_LABEL, next_label)]
        ):
            transition_grads[transition] -= 1
    transition_grads[OUTSIDE_LABEL, OUTSIDE_LABEL] = 0
    return segment_grads, transition_grads
