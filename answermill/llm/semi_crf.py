"""A semi-Markov conditional random field (Sarawagi and Cohen 2004) over all segments of a line.

A labelling segments a line into entities of bounded length and single non-entity tokens. Its score is the sum of each
entity's feature weights, plus a transition weight for each pair of adjacent entities. Non-entity tokens score zero.
"""

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from answermill.llm.pii_patterns import Span
from answermill.llm.pii_segments import (
    FEATURE_BITS,
    MAX_TOKENS,
    Segments,
    candidate_segments,
)

_IMPOSSIBLE_SCORE = -1e9
_BATCH_SIZE = 32

# Exceeds any floating-point error between a score and its upper bound.
_ROUNDING_TOLERANCE = 0.01

# Added to the scores of false entities during training. Real text has far fewer entities than the annotated lines, so
# the model must reject false positives by a margin.
_FALSE_POSITIVE_MARGIN = 2.0


class _Path(NamedTuple):
    """A partial labelling ending at an entity, with backpointers to the start of the line."""

    score: float = 0.0
    kind: int | None = None
    span: Span | None = None
    previous: "_Path | None" = None


@dataclass(frozen=True)
class SpanModel:
    """Semi-CRF parameters. `weights` is indexed by (feature, kind) and `transitions` by (previous kind, next kind)."""

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    @cached_property
    def _ceilings(self) -> np.ndarray:
        return self.weights.max(axis=1)

    def scores(self, segments: Segments) -> np.ndarray:
        """Return a score for each segment and entity kind."""
        return self.weights.take(segments.features.T, axis=0).sum(axis=0)

    def best_spans(self, text: str) -> list[Span]:
        """Return the entities of the best labelling, choosing boundaries and kinds jointly by Viterbi decoding.

        A segment that scores below zero even with the best transitions on both sides is worse than non-entity tokens,
        so it can be pruned safely. The sum of each feature's maximum weight is an upper bound on any kind's score, so
        per-kind scores are computed only for segments whose bound passes the pruning threshold.
        """
        min_score = -2 * max(self.transitions.max(), 0)
        entities = []
        for batch in candidate_segments(
            text, self._ceilings, min_score - _ROUNDING_TOLERANCE
        ):
            scores = self.scores(batch)
            idx, kind = np.nonzero(scores > min_score)
            first, length, start, end = (column[idx] for column in batch[:4])
            entities += zip(
                *(
                    array.tolist()
                    for array in (
                        first + length,
                        first,
                        kind,
                        scores[idx, kind],
                        start,
                        end,
                    )
                )
            )

        paths_by_stop: dict[int, dict[int, _Path]] = {}
        stops, best_paths = [-1], [_Path()]
        for stop, first, kind, score, start, end in sorted(entities):
            best_nonadjacent = best_paths[bisect_left(stops, first) - 1]
            candidates = [(best_nonadjacent.score, best_nonadjacent)]
            candidates += [
                (p.score + self.transitions[p.kind, kind], p)
                for p in paths_by_stop.get(first, {}).values()
            ]
            prefix_score, previous = max(candidates, key=lambda candidate: candidate[0])
            path = _Path(
                prefix_score + score, kind, Span(self.kinds[kind], start, end), previous
            )
            best_by_kind = paths_by_stop.setdefault(stop, {})
            if kind not in best_by_kind or path.score > best_by_kind[kind].score:
                best_by_kind[kind] = path
            if path.score > best_paths[-1].score:
                stops.append(stop)
                best_paths.append(path)

        path, spans = best_paths[-1], []
        while path.span:
            spans.append(path.span)
            path = path.previous
        return spans[::-1]


def fit_span_model(
    examples: Iterable[tuple[str, Sequence[Span]]],
    kinds: Sequence[str],
    epochs: int = 4,
    learning_rate: float = 0.3,
) -> SpanModel:
    """Maximise the conditional likelihood of annotated lines with AdaGrad. Training is deterministic.

    Annotations that do not match a candidate segment cannot be predicted and are ignored.
    """
    lines = _label_segments(list(examples), kinds)
    shapes = (1 << FEATURE_BITS, len(kinds)), (len(kinds), len(kinds))
    parameters = [np.zeros(shape, np.float32) for shape in shapes]
    model = SpanModel(tuple(kinds), *parameters)
    accumulators = [np.full(shape, 0.1, np.float32) for shape in shapes]
    rng = np.random.RandomState(0)
    for _ in range(epochs):
        shuffled = [lines[idx] for idx in rng.permutation(len(lines))]
        for batch_start in range(0, len(lines), _BATCH_SIZE):
            features, *gradients = likelihood_gradient(
                model, shuffled[batch_start : batch_start + _BATCH_SIZE]
            )
            for param, accumulator, rows, gradient in zip(
                parameters, accumulators, (features, slice(None)), gradients
            ):
                accumulator[rows] += gradient**2
                param[rows] += learning_rate * gradient / np.sqrt(accumulator[rows])
    return model


def _label_segments(
    examples: list[tuple[str, Sequence[Span]]], kinds: Sequence[str]
) -> list[tuple[Segments, np.ndarray]]:
    """Return each line's segments and a (segment, kind) mask of gold entities, skipping lines without segments."""
    columns = [
        np.concatenate(parts)
        for parts in zip(*candidate_segments("\n".join(line for line, _ in examples)))
    ]
    if not columns:
        return []
    offsets = np.cumsum([0, *(len(line) + 1 for line, _ in examples)])
    bounds = np.searchsorted(Segments(*columns).start, offsets)
    lines = []
    for (_, spans), offset, low, high in zip(examples, offsets, bounds, bounds[1:]):
        if low < high:
            segments = Segments(*(col[low:high] for col in columns))
            gold = np.zeros((high - low, len(kinds)), bool)
            for kind, start, end in spans:
                gold[
                    (segments.start - offset == start) & (segments.end - offset == end),
                    kinds.index(kind),
                ] = True
            lines.append(
                (segments._replace(first=segments.first - segments.first[0]), gold)
            )
    return lines


def likelihood_gradient(
    model: SpanModel, lines: Sequence[tuple[Segments, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the active feature ids, their gradient and the transition gradient (observed minus expected counts)."""
    segments = Segments(*map(np.concatenate, zip(*(segments for segments, _ in lines))))
    gold = np.concatenate([gold for _, gold in lines])
    line_ids = np.repeat(np.arange(len(lines)), [len(gold) for _, gold in lines])
    stop = segments.first + segments.length

    lattice = np.full(
        (stop.max(), MAX_TOKENS, len(lines), len(model.kinds) + 1),
        _IMPOSSIBLE_SCORE,
        np.float32,
    )
    lattice[:, 0, :, -1] = 0
    lattice[segments.first, segments.length - 1, line_ids, :-1] = (
        model.scores(segments) + _FALSE_POSITIVE_MARGIN * ~gold
    )
    expected, expected_transitions = marginals(
        lattice, np.pad(model.transitions, (0, 1))
    )

    error = gold - expected[segments.first, segments.length - 1, line_ids, :-1]
    idx, kind = np.nonzero(np.abs(error) > 1e-4)
    features, feature_idx = np.unique(segments.features[idx], return_inverse=True)
    weight_gradient = np.zeros((len(features), len(model.kinds)), np.float32)
    np.add.at(weight_gradient, (feature_idx, kind[:, None]), error[idx, kind, None])

    transition_gradient = -expected_transitions[:-1, :-1]
    entities = list(zip(*np.nonzero(gold)))
    kind_by_stop = {(line_ids[idx], stop[idx]): kind for idx, kind in entities}
    for idx, kind in entities:
        if (line_ids[idx], segments.first[idx]) in kind_by_stop:
            transition_gradient[
                kind_by_stop[line_ids[idx], segments.first[idx]], kind
            ] += 1
    return features, weight_gradient, transition_gradient


def marginals(
    lattice: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward over a score lattice indexed by (first token, length, line, label).

    Returns each segment's marginal probability in the same layout, and the expected count of each transition.
    """
    num_tokens, max_length, *state_shape = lattice.shape
    forward, backward = np.full(
        (2, num_tokens + max_length + 1, *state_shape), _IMPOSSIBLE_SCORE, lattice.dtype
    )
    forward[0, :, -1] = backward[num_tokens] = 0
    prefix_scores = np.empty((num_tokens, *state_shape), lattice.dtype)
    for pos in range(num_tokens):
        prefix_scores[pos] = _logsumexp(forward[pos, :, :, None] + transitions, axis=1)
        starts = np.arange(max(pos + 1 - max_length, 0), pos + 1)
        forward[pos + 1] = _logsumexp(
            prefix_scores[starts] + lattice[starts, pos - starts], axis=0
        )
    log_partition = _logsumexp(forward[num_tokens], axis=1)[:, None]

    probabilities = np.empty_like(lattice)
    expected_transitions = np.zeros_like(transitions)
    for pos in reversed(range(num_tokens)):
        suffix_scores = lattice[pos] + backward[pos + 1 : pos + 1 + max_length]
        probabilities[pos] = np.exp(prefix_scores[pos] + suffix_scores - log_partition)
        transition_scores = transitions + _logsumexp(suffix_scores, axis=0)[:, None, :]
        backward[pos] = _logsumexp(transition_scores, axis=2)
        expected_transitions += np.exp(
            (forward[pos] - log_partition)[:, :, None] + transition_scores
        ).sum(axis=0)
    return probabilities, expected_transitions


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_value = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - max_value).sum(axis=axis)) + max_value.squeeze(axis)
