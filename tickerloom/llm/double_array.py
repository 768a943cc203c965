"""A double-array trie (Aoe, 1989) of equal-length sequences, built and traversed level by level.

State ``s`` transitions on digit ``d`` to ``t = base[s] + d``, provided that ``check[t] == s``.
Symbols are encoded as hexadecimal digits, so a state's children form one of 65,536 bitmasks.
States with the same bitmask are interleaved at a fixed stride, which avoids searching for free
slots.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tickerloom.llm import ragged

_DIGIT_BITS = 4
_RADIX = 1 << _DIGIT_BITS
DEAD, ROOT = 0, 1


class Trie(NamedTuple):
    """A double-array trie whose last ``len(accepts)`` states are terminal.

    ``accepts`` maps each terminal state to its sequence index, or -1 if the slot is unused.
    """

    base: np.ndarray
    check: np.ndarray
    accepts: np.ndarray
    n_digits: int

    @classmethod
    def of(cls, sequences: np.ndarray) -> "Trie":
        """Build a trie from the distinct rows of a matrix of zero-based symbols."""
        # The symbol -1 encodes to the highest digits, so keep that value out of the valid range.
        n_digits = -(-int(sequences.max() + 1).bit_length() // _DIGIT_BITS)
        bases = []
        checks = [np.full(_RADIX, -1, np.int32)]
        level_start = 0
        states = np.full(len(sequences), ROOT, np.int32)
        for symbols in sequences.T:
            for digits in _split_into_digits(symbols, n_digits):
                child_masks = np.zeros(len(checks[-1]), np.int32)
                np.bitwise_or.at(
                    child_masks, states - level_start, np.int32(1) << digits
                )
                base_offsets, n_slots = _assign_base_offsets(child_masks)
                slots = base_offsets[states - level_start] + digits
                level_start += len(child_masks)
                bases.append(base_offsets + level_start)
                checks.append(np.full(n_slots, -1, np.int32))
                checks[-1][slots] = states
                states = slots + level_start
        accepts = np.full(len(checks[-1]), -1, np.int32)
        accepts[states - level_start] = np.arange(len(sequences))
        return cls(np.concatenate(bases), np.concatenate(checks), accepts, n_digits)

    def advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by one symbol. Missing transitions and symbol -1 yield ``DEAD``."""
        for digits in _split_into_digits(symbols, self.n_digits):
            targets = self.base.take(states) + digits
            states = targets * (self.check.take(targets) == states)
        return states

    def accepted(self, states: np.ndarray) -> np.ndarray:
        """Return the sequence index for each terminal state."""
        return self.accepts.take(states - len(self.base))


def _split_into_digits(symbols: np.ndarray, n_digits: int) -> Iterator[np.ndarray]:
    for position in reversed(range(n_digits)):
        yield symbols.astype(
            np.int32, copy=False
        ) >> position * _DIGIT_BITS & _RADIX - 1


def _assign_base_offsets(child_masks: np.ndarray) -> tuple[np.ndarray, int]:
    """Return a collision-free base offset for each state and the total number of slots needed."""
    parents = np.flatnonzero(child_masks)
    parents = parents[np.argsort(child_masks[parents], kind="stable")]
    runs = ragged.run_offsets(child_masks[parents])
    run_masks = child_masks[parents[runs[:-1]]]
    strides = np.full(len(run_masks), _RADIX)
    for stride in reversed(range(1, _RADIX)):
        collisions = [
            run_masks & run_masks >> shift for shift in range(stride, _RADIX, stride)
        ]
        strides[~np.any(collisions, axis=0)] = stride
    steps = np.repeat(strides, np.diff(runs))
    steps[runs[1:] - 1] = _RADIX
    offsets = ragged.sizes_to_offsets(steps)
    base_offsets = np.zeros(len(child_masks), np.int32)
    base_offsets[parents] = offsets[:-1]
    return base_offsets, int(offsets[-1])
