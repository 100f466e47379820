"""Linear-chain conditional random field over many token sequences at once.

Sequences of different lengths are laid out step by step: the first tokens of all of
them, then the second tokens, and so on, longest sequence first.  One step is then one
array operation for all sequences that reach it.
"""

from __future__ import annotations

import dataclasses
from typing import NamedTuple

import numpy as np

# Forward-backward works on pieces of at most so many tokens of a long sequence at once.
PIECE = 1024


class Steps(NamedTuple):
    """Layout of sequences by step. ``order`` lists the tokens step by step."""

    order: np.ndarray
    bounds: list[int]  # where each step begins in ``order``, and its end

    @classmethod
    def of(cls, first: np.ndarray) -> "Steps":
        """``first[i]:first[i + 1]`` are the tokens of sequence i."""
        counts = np.diff(first)
        longest = np.argsort(-counts, kind="stable")
        lengths = counts[longest]
        steps = int(lengths[0]) if len(lengths) else 0
        active = np.searchsorted(-lengths, -np.arange(steps), "left")
        bounds = np.concatenate([[0], np.cumsum(active)])
        step_of = np.repeat(np.arange(steps), active)
        sequence = np.arange(bounds[-1]) - bounds[step_of]
        return cls(first[longest[sequence]] + step_of, bounds.tolist())

    def slices(self):
        """For each step but the first: (tokens of the step before, tokens of the step)."""
        b = self.bounds
        for t in range(1, len(b) - 1):
            yield slice(b[t - 1], b[t - 1] + b[t + 1] - b[t]), slice(b[t], b[t + 1])


class Pieces(NamedTuple):
    """Sequences cut into pieces: ``bounds`` separates them, ``goes_on`` marks those that
    continue the piece before."""

    bounds: np.ndarray
    goes_on: np.ndarray

    @classmethod
    def of_sequences(cls, first: np.ndarray, size: int) -> "Pieces":
        counts = -(-np.diff(first) // size)
        number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return cls(np.append(np.repeat(first[:-1], counts) + number * size, first[-1]), number > 0)

    def of(self, tokens: np.ndarray) -> np.ndarray:
        """The piece that each token belongs to."""
        return np.searchsorted(self.bounds, tokens, "right") - 1


@dataclasses.dataclass
class Chain:
    """Weights of a field: of each hashed feature for each tag, and of tag changes."""

    emit: np.ndarray  # features x tags
    move: np.ndarray  # tag before x tag
    begin: np.ndarray  # tags of the first token

    def scores(self, features: np.ndarray) -> np.ndarray:
        total = self.emit[features[:, 0]].copy()
        for column in features.T[1:]:
            total += self.emit[column]
        return total

    def _passes(self, scores: np.ndarray, steps: Steps, pieces: "Pieces | None" = None):
        """Forward and backward messages, scaled at every token, in step order.

        Where sequences are ``pieces`` of longer ones, each starts from the messages that
        its neighbours send.
        """
        local = scores[steps.order]
        local = np.exp(local - local.max(axis=1, keepdims=True))
        change = np.exp(self.move).astype(local.dtype)
        ahead, back = local.copy(), np.ones_like(local)
        first = slice(0, steps.bounds[1] if len(steps.bounds) > 1 else 0)
        pairs = list(steps.slices())
        if pieces is not None and pieces.goes_on.any():
            enter, leave = self._messages(local, change, steps, pieces)
            ahead[first] *= enter[pieces.of(steps.order[first])]
            ends = np.isin(steps.order, pieces.bounds[1:][np.diff(pieces.bounds) > 0] - 1)
            back[ends] = leave[pieces.of(steps.order[ends])]
        else:
            ahead[first] *= np.exp(self.begin)
        ahead[first] /= ahead[first].sum(axis=1, keepdims=True)
        for before, now in pairs:
            step = ahead[now]
            step *= ahead[before] @ change
            step /= step.sum(axis=1, keepdims=True)
        for before, now in reversed(pairs):
            step = (local[now] * back[now]) @ change.T
            step /= step.sum(axis=1, keepdims=True)
            back[before] = step
        return local, ahead, back, change, pairs

    def _messages(self, local: np.ndarray, change: np.ndarray, steps: Steps, pieces: "Pieces") -> tuple[np.ndarray, np.ndarray]:
        """What each piece receives from the piece before it, and from the one after it.

        All pieces multiply their tokens' small transition matrices at the same time; the
        products then pass messages along the pieces of each sequence.
        """
        begins = pieces.of(steps.order[:steps.bounds[1]])
        passed = np.eye(local.shape[1], dtype=local.dtype) * local[:steps.bounds[1], None, :]
        passed[pieces.goes_on[begins]] = change * local[:steps.bounds[1]][pieces.goes_on[begins]][:, None, :]
        for _, now in steps.slices():
            step = passed[:now.stop - now.start] @ change * local[now][:, None, :]
            passed[:now.stop - now.start] = step / step.sum(axis=(1, 2), keepdims=True)
        through = np.empty((len(pieces.goes_on), *passed.shape[1:]), local.dtype)
        through[begins] = passed
        before = np.tile(np.exp(self.begin).astype(local.dtype), (len(through), 1))
        leave = np.ones_like(before)
        joints = np.flatnonzero(pieces.goes_on)
        for piece in joints:
            message = before[piece - 1] @ through[piece - 1]
            before[piece] = message / message.sum()
        for piece in joints[::-1]:
            message = through[piece] @ leave[piece]
            leave[piece - 1] = message / message.sum()
        return np.where(pieces.goes_on[:, None], before @ change, before), leave

    def marginals(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of every tag at every token (forward-backward)."""
        return self.marginals_of(self.scores(features), first)

    def marginals_of(self, scores: np.ndarray, first: np.ndarray, piece: int = PIECE) -> np.ndarray:
        """The same from token scores.  The number of steps follows ``piece``, not the longest sequence."""
        pieces = Pieces.of_sequences(first, piece)
        steps = Steps.of(pieces.bounds)
        _, ahead, back, _, _ = self._passes(scores, steps, pieces)
        both = ahead * back
        both /= both.sum(axis=1, keepdims=True)
        found = np.empty_like(both)
        found[steps.order] = both
        return found

    def decode(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The most probable tags of every sequence (Viterbi)."""
        return viterbi(self.scores(features), self.move, self.begin, first)


def _best_path(scores: np.ndarray, first: np.ndarray, enter) -> np.ndarray:
    """Best tag of every token.  ``enter`` maps the totals of one step's tags to the best tag
    before each tag of the next step, and the total that it brings."""
    steps = Steps.of(first)
    best = scores[steps.order]
    kind = np.min_scalar_type(-max(best.shape[1], 1))  # the smallest signed type for all tags
    came = np.zeros(best.shape, kind)
    pairs = list(steps.slices())
    for before, now in pairs:
        came[now], total = enter(best[before])
        best[now] += total
        best[now] -= best[now].max(axis=1, keepdims=True)
    chosen = best.argmax(axis=1).astype(kind) if len(best) else np.zeros(0, kind)
    for before, now in reversed(pairs):
        chosen[before] = came[now][np.arange(now.stop - now.start), chosen[now]]
    found = np.empty(len(chosen), kind)
    found[steps.order] = chosen
    return found


def viterbi(scores: np.ndarray, move: np.ndarray, begin: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Best tag of every token: highest sum of token scores and tag changes."""
    def enter(earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        came, total = np.empty(earlier.shape, np.int64), np.empty_like(earlier)
        for tag in range(earlier.shape[1]):
            both = earlier + move[:, tag]
            came[:, tag], total[:, tag] = both.argmax(axis=1), both.max(axis=1)
        return came, total

    scores = scores.copy()
    scores[first[:-1][np.diff(first) > 0]] += begin
    return _best_path(scores, first, enter)


def viterbi_with_penalty(scores: np.ndarray, penalty: float, first: np.ndarray) -> np.ndarray:
    """The same if every change of tag costs ``penalty``: a tag is kept, or the best one left."""
    tags = np.arange(scores.shape[1])

    def enter(earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        leave = earlier.max(axis=1, keepdims=True) - earlier.dtype.type(penalty)
        return np.where(earlier >= leave, tags, earlier.argmax(axis=1)[:, None]), np.maximum(earlier, leave)

    return _best_path(scores, first, enter)


class PieceSample:
    """Pieces of ``length`` tokens to learn from: at most ``most`` of each kind, drawn from all.

    Every piece draws a number, and the lowest ones stay, so neither the order of the texts
    nor their lengths favour any.  The draws are the same whenever the texts are.
    """

    def __init__(self, length: int, most: int, kinds: int):
        self.length, self.most = length, most
        self.random = np.random.default_rng(20230301)
        self.kept: list[list[tuple[float, np.ndarray, np.ndarray]]] = [[] for _ in range(kinds)]

    def offer(self, features: np.ndarray, tags: np.ndarray, first: np.ndarray, kind: np.ndarray) -> None:
        """Add the pieces of some sequences.  A piece is of the highest ``kind`` among its tokens."""
        bounds = Pieces.of_sequences(first, self.length).bounds
        kinds = np.maximum.reduceat(kind.astype(np.int64), bounds[:-1])
        draw = self.random.random(len(kinds))
        for number, kept in enumerate(self.kept):
            limit = kept[-1][0] if len(kept) == self.most else 1.0
            for piece in np.flatnonzero((kinds == number) & (draw < limit)):
                token = slice(bounds[piece], bounds[piece + 1])
                kept.append((draw[piece], features[token].copy(), tags[token].copy()))
            kept.sort(key=lambda drawn: drawn[0])
            del kept[self.most:]

    def drawn(self, columns: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Features (``columns`` for each token), tags and bounds of the pieces."""
        pieces = [piece for kept in self.kept for piece in kept]
        return (np.concatenate([np.zeros((0, columns), np.int32), *(p[1] for p in pieces)]),
                np.concatenate([np.zeros(0, np.int64), *(p[2] for p in pieces)]),
                np.cumsum([0, *(len(p[2]) for p in pieces)]))


def fit(features: np.ndarray, tags: np.ndarray, first: np.ndarray, size: int, n_tags: int,
        rounds: int = 60, rate: float = 0.3, decay: float = 1e-5, unseen: int | None = None) -> Chain:
    """Fit the weights to tagged sequences: likelihood with Adam over the whole sample.

    The feature ``unseen`` keeps a weight of 0, as those have that the sample lacks.
    """
    whole = np.zeros((size, n_tags), np.float32)
    # Features that the sample lacks keep a weight of 0.
    used, place = np.unique(features, return_inverse=True)
    features = place.reshape(features.shape)
    chain = Chain(np.zeros((len(used), n_tags)), np.zeros((n_tags, n_tags)), np.zeros(n_tags))
    if not len(tags):
        return dataclasses.replace(chain, emit=whole)
    steps = Steps.of(first)
    given = np.eye(n_tags)[tags]
    starts = first[:-1][np.diff(first) > 0]
    inner = np.ones(len(tags), bool)
    inner[starts] = False
    wanted = np.zeros((n_tags, n_tags))
    np.add.at(wanted, (tags[:-1][inner[1:]], tags[1:][inner[1:]]), 1)
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (chain.emit, chain.move, chain.begin)]
    for turn in range(1, rounds + 1):
        local, ahead, back, change, pairs = chain._passes(chain.scores(features), steps)
        both = ahead * back
        both /= both.sum(axis=1, keepdims=True)
        gap = np.empty_like(both)
        gap[steps.order] = both
        gap -= given
        emit = np.stack([sum(np.bincount(column, gap[:, tag], len(used)) for column in features.T)
                         for tag in range(n_tags)], axis=1)
        emit[used == unseen] = 0
        found = np.zeros_like(wanted)
        if pairs:
            now = slice(steps.bounds[1], None)
            before = np.concatenate([np.arange(b.start, b.stop) for b, _ in pairs])
            joint = ahead[before][:, :, None] * change * (local[now] * back[now])[:, None, :]
            found = (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        slopes = (emit / len(tags) + decay * chain.emit, (found - wanted) / len(tags), gap[starts].sum(axis=0) / len(tags))
        for weight, slope, moment in zip((chain.emit, chain.move, chain.begin), slopes, moments):
            moment[0] = 0.9 * moment[0] + 0.1 * slope
            moment[1] = 0.99 * moment[1] + 0.01 * slope ** 2
            weight -= rate * (moment[0] / (1 - 0.9 ** turn)) / (np.sqrt(moment[1] / (1 - 0.99 ** turn)) + 1e-9)
    whole[used] = chain.emit
    return Chain(whole, chain.move.astype(np.float32), chain.begin.astype(np.float32))
