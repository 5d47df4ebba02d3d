"""A small causal self-attention language model over subword ids, in numpy.

What comes next is told in two steps, both from what stands before: first the class of the next id, then
the id within its class. Ids are numbered by falling frequency and a class is a range of them, small for
frequent ids, so that neither step looks at many. The class depends on the class of the last id by counted
pairs, and both steps depend on up to 32 ids before by an attention head trained by gradient descent.
A text is cut into blocks; each block attends to itself and the block before it, so the windows overlap
and every id is scored once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BLOCK = 16
WIDTH = 16
HIDDEN = np.float32(-1e4)
LATER = np.triu(np.ones((BLOCK, 2 * BLOCK), dtype=bool), BLOCK + 1)  # what a place may not see yet


@dataclass
class Vocabulary:
    """Number and class of each id, and the logarithm of its share of its class.

    Class c holds the numbers from starts[c] up to starts[c + 1]. Ids that never occurred share the last
    number, as nothing tells them apart.
    """

    number: np.ndarray
    class_of: np.ndarray
    within: np.ndarray
    starts: np.ndarray

    @property
    def classes(self) -> int:
        return len(self.starts) - 1

    @classmethod
    def from_counts(cls, counts: np.ndarray, classes: int | None = None) -> Vocabulary:
        """The number of classes is the one that needs the least work per id of a text, if none is given."""
        order = np.argsort(-counts, kind="stable")
        known, sizes = np.count_nonzero(counts), counts[order] + 0.1
        # for any number of classes, equal sums of square roots of frequencies need the least work
        upto = np.append(0, np.cumsum(np.sqrt(counts[order[:known]] / max(counts.sum(), 1))))
        classes = classes or int(upto[-1]) + 2
        starts = np.searchsorted(upto, upto[-1] * np.arange(classes - 1) / (classes - 1))
        starts = np.unique(np.concatenate([[0], starts, [known, len(counts)]]))
        sums = np.diff(np.append(0, np.cumsum(sizes))[starts])
        of_number = np.repeat(np.arange(len(sums)), np.diff(starts))
        number, class_of, within = (np.empty(len(counts), t) for t in (np.int32, np.int32, np.float32))
        number[order], class_of[order] = np.minimum(np.arange(len(counts)), known), of_number
        within[order] = np.log(sizes / sums[of_number])
        return cls(number, class_of, within, np.minimum(starts, known + 1))


def grow(x: np.ndarray) -> np.ndarray:
    """Nearly exp(x), never zero: exact at powers of two and straight between them. Changes x.

    Shares of a sum of such values still add up to one, at a fraction of the time that exp takes.
    """
    x *= np.float32(2**23 / np.log(2))
    x += np.float32(127 * 2**23)
    return np.clip(x, np.float32(2**23), np.float32(254 * 2**23), out=x).astype(np.int32).view(np.float32)


def to_blocks(texts: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What each block sees, what it must predict, and the text it belongs to.

    Texts are arrays of numbers below `size`. Inputs are the text shifted by one behind a start sign
    (number `size`), with the previous block in front; `size` + 1 fills up. Targets of -1 don't count.
    """
    rooms = [-(-len(t) // BLOCK) for t in texts]
    owner = np.repeat(np.arange(len(texts)), rooms)
    seen = np.full((len(owner) + 1) * BLOCK, size + 1, dtype=np.int64)
    wanted = np.full(len(owner) * BLOCK, -1, dtype=np.int64)
    at = 0
    for text, room in zip(texts, rooms):
        seen[BLOCK + at] = size
        seen[BLOCK + at + 1 : BLOCK + at + len(text)] = text[:-1]
        wanted[at : at + len(text)] = text
        at += room * BLOCK
    seen = seen.reshape(-1, BLOCK)
    before = seen[:-1].copy()
    before[np.flatnonzero(np.diff(owner, prepend=-1))] = size + 1
    return np.hstack([before, seen[1:]]), wanted.reshape(-1, BLOCK), owner


@dataclass
class Attention:
    """pairs: log-probability of a class after another; parts: weights of inputs (query, key and value of
    each number), of places, of classes and of numbers within their class."""

    pairs: np.ndarray
    parts: list[np.ndarray]
    starts: np.ndarray
    class_of: np.ndarray  # by number, start and filling included
    within: np.ndarray  # by number
    slopes: list[np.ndarray] = field(default_factory=list)  # sums of squares, one for each of the parts

    @classmethod
    def from_pairs(cls, counts: np.ndarray, vocabulary: Vocabulary | None = None, seed: int = 11) -> Attention:
        """Start from counts of (last class, next class); rows `classes` and up are start and filling.

        Without a vocabulary each class is a single number.
        """
        rng, (rows, classes) = np.random.default_rng(seed), counts.shape
        share = (counts.sum(axis=0) + 0.1) / (counts.sum() + 0.1 * classes)
        pairs = np.log((counts + 5 * share) / (counts.sum(axis=1, keepdims=True) + 5))
        starts, within = np.arange(classes + 1), np.zeros(classes, np.float32)
        if vocabulary:
            starts, within = vocabulary.starts, np.zeros(vocabulary.starts[-1], np.float32)
            within[vocabulary.number] = vocabulary.within
        size = len(within)
        class_of = np.append(np.repeat(np.arange(classes), np.diff(starts)), [classes, classes + 1])
        inputs = rng.normal(0, 0.3, (size + 2, 3 * WIDTH)).astype(np.float32)
        parts = [inputs, *(np.zeros(x, np.float32) for x in [(BLOCK, 2 * BLOCK), (WIDTH, classes), (size, WIDTH)])]
        return cls(pairs.astype(np.float32), parts, starts, class_of, within)

    @property
    def size(self) -> int:
        return len(self.within)

    def forward(self, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Inputs, attention weights, gathered values, and unscaled log-odds of the next class, by place."""
        inputs, place, out, _ = self.parts
        found = inputs.take(seen, 0)
        query, key, value = found[:, BLOCK:, :WIDTH], found[:, :, WIDTH : 2 * WIDTH], found[:, :, 2 * WIDTH :]
        weights = query @ np.ascontiguousarray(key.transpose(0, 2, 1))
        weights += np.where(LATER, HIDDEN, place)
        weights += np.where(seen == self.size + 1, HIDDEN, np.float32(0))[:, None, :]
        np.minimum(weights, np.float32(30), out=weights)
        weights = grow(weights)
        weights /= (weights @ np.ones(2 * BLOCK, np.float32) + np.float32(1e-9))[:, :, None]  # filled-up places see nothing
        gathered = (weights @ value).reshape(-1, WIDTH)
        logits = gathered @ out
        logits += self.pairs.take(self.class_of.take(seen[:, BLOCK:].ravel()), 0)
        return found, weights, gathered, logits

    def by_class(self, wanted: np.ndarray, gathered: np.ndarray):
        """For each class of several numbers: its range, the places that want one of them, which one, and all their odds."""
        classes = np.where(wanted >= 0, self.class_of.take(wanted), -1).astype(np.int16)
        order = np.argsort(classes, kind="stable")
        ends = np.searchsorted(classes[order], np.arange(len(self.starts)))
        for c in np.flatnonzero((np.diff(ends) > 0) & (np.diff(self.starts) > 1)):
            own, at = slice(self.starts[c], self.starts[c + 1]), order[ends[c] : ends[c + 1]]
            odds = gathered.take(at, 0) @ self.parts[3][own].T
            odds += self.within[own]
            yield own, at, wanted.take(at) - own.start, grow(odds)

    def score_blocks(self, seen: np.ndarray, wanted: np.ndarray, step: int = 1024) -> np.ndarray:
        """Natural log-probability of each block's numbers."""
        total = np.zeros(len(seen))
        alone = np.where(np.repeat(np.diff(self.starts) == 1, np.diff(self.starts)), self.within, 0)
        for first in range(0, len(seen), step):
            want = wanted[first : first + step].ravel()
            _, _, gathered, logits = self.forward(seen[first : first + step])
            odds = grow(logits)
            got = np.log(odds[np.arange(len(want)), self.class_of[np.maximum(want, 0)]] / (odds @ np.ones(odds.shape[1], np.float32)))
            got += alone[np.maximum(want, 0)]
            for _, at, which, odds in self.by_class(want, gathered):
                got[at] += np.log(odds[np.arange(len(at)), which] / (odds @ np.ones(odds.shape[1], dtype=np.float32)))
            total[first : first + step] = np.where(want >= 0, got, 0).reshape(-1, BLOCK).sum(axis=1)
        return total

    def gradients(self, seen: np.ndarray, wanted: np.ndarray) -> list[tuple[int, np.ndarray | slice, np.ndarray]]:
        """Of the mean loss per predicted number: which of the parts, the rows concerned, and their slopes."""
        _, _, out, numbers = self.parts
        found, weights, gathered, error = self.forward(seen)
        wanted = wanted.ravel()
        share = (wanted >= 0).astype(np.float32) / max(np.count_nonzero(wanted >= 0), 1)
        error = grow(error)
        error *= (share / (error @ np.ones(error.shape[1], np.float32)))[:, None]
        error[np.arange(len(wanted)), self.class_of[np.maximum(wanted, 0)]] -= share
        back, slopes_found = error @ out.T, [(2, slice(None), gathered.T @ error)]
        for own, at, which, odds in self.by_class(wanted, gathered):
            odds *= (share[at] / (odds @ np.ones(odds.shape[1], np.float32)))[:, None]
            odds[np.arange(len(at)), which] -= share[at]
            back[at] += odds @ numbers[own]
            slopes_found.append((3, own, odds.T @ gathered.take(at, 0)))

        back = back.reshape(-1, BLOCK, WIDTH)
        query, key, value = found[:, BLOCK:, :WIDTH], found[:, :, WIDTH : 2 * WIDTH], found[:, :, 2 * WIDTH :]
        push = back @ np.ascontiguousarray(value.transpose(0, 2, 1))
        push -= (push * weights).sum(axis=2, keepdims=True)
        push *= weights
        # a block is seen by itself and by the next one: both slopes belong to the same rows
        of_inputs = np.zeros((len(seen) + 1, BLOCK, 3 * WIDTH), np.float32)
        of_inputs[1:, :, :WIDTH] = push @ key
        for columns, slopes in [
            (slice(WIDTH, 2 * WIDTH), push.transpose(0, 2, 1) @ query),
            (slice(2 * WIDTH, None), weights.transpose(0, 2, 1) @ back),
        ]:
            of_inputs[1:, :, columns] = slopes[:, BLOCK:]
            of_inputs[:-1, :, columns] += slopes[:, :BLOCK]
        rows = np.append(seen[0, :BLOCK], seen[:, BLOCK:])
        order = np.argsort(rows, kind="stable")
        rows = rows[order]
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        of_inputs = np.add.reduceat(of_inputs.reshape(-1, 3 * WIDTH).take(order, 0), first, axis=0)
        return [(0, rows[first], of_inputs), (1, slice(None), push.sum(axis=0)), *slopes_found]

    def train(self, seen: np.ndarray, wanted: np.ndarray, rate: float = 0.2, batch: int = 512) -> None:
        """One pass over the blocks; each weight's steps get smaller the more it has been moved."""
        self.slopes = self.slopes or [np.full_like(p, 1e-12) for p in self.parts]
        for at in range(0, len(seen), batch):
            for i, rows, g in self.gradients(seen[at : at + batch], wanted[at : at + batch]):
                self.slopes[i][rows] += g * g
                self.parts[i][rows] -= np.float32(rate) * g / np.sqrt(self.slopes[i][rows])
