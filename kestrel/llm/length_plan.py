"""Plan how pieces of given lengths fill windows exactly: non-negative least squares over the length histogram.

A pattern is one to three lengths that add up to a full window. The fit finds
how often to repeat each pattern so that together they use up the histogram;
the repeats are then rounded, and greedily topped up with what is left. All of
this works on one count per length, whatever the size of the corpus.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

if TYPE_CHECKING:
    import numpy as np


def window_patterns(histogram: np.ndarray) -> np.ndarray:
    """Every set of one to three lengths in the histogram that fills a window: one row each, longest first, 0 for none.

    The histogram has a count for each length from 0 to the window's.
    """
    import numpy as np

    window = len(histogram) - 1
    present = histogram > 0
    present[0] = True
    lengths = np.flatnonzero(present)
    first, second = np.meshgrid(lengths, lengths, indexing="ij")
    third = window - first - second
    fits = (first >= second) & (third >= 0) & (second >= third)
    fits[fits] = present[third[fits]]
    return np.stack([first[fits], second[fits], third[fits]], axis=1)


def _lengths_used(patterns: np.ndarray, repeats: np.ndarray, sizes: int) -> np.ndarray:
    """How many pieces of each length the repeated patterns hold."""
    import numpy as np

    used = np.bincount(patterns.ravel(), np.repeat(repeats, 3), sizes)
    used[0] = 0.0
    return used


def _least_squares(patterns: np.ndarray, target: np.ndarray, start: np.ndarray, steps: int = 300) -> np.ndarray:
    """Repeats, of either sign, that bring the lengths used closest to the target: conjugate gradients from `start`."""
    sizes, found = len(target), start.copy()
    left = target - _lengths_used(patterns, found, sizes)
    slope = left[patterns].sum(axis=1)
    direction, size = slope, float(slope @ slope)
    for _ in range(steps):
        if size < 1e-14:
            break
        change = _lengths_used(patterns, direction, sizes)
        step = size / float(change @ change)
        found += step * direction
        left -= step * change
        slope = left[patterns].sum(axis=1)
        before, size = size, float(slope @ slope)
        direction = slope + (size / before) * direction
    return found


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Non-negative repeats of the patterns that use up the histogram as closely as least squares find.

    An active-set method: each round takes in patterns that would lower the
    error, of which no two share a length, solves for all patterns in use, and
    drops those that would have to be negative. It ends when no pattern helps.
    """
    import numpy as np

    sizes = len(histogram)
    scale = max(1.0, float(histogram[1:].max(initial=0)))
    target = histogram / scale
    target[0] = 0.0
    in_use, repeats = np.zeros(0, np.int64), np.zeros(0)
    open_to = np.ones(len(patterns), bool)
    left = target
    for _ in range(rounds):
        gain = np.where(open_to, left[patterns].sum(axis=1), 0.0)
        taken, new = {0}, []
        for number in np.argsort(-gain, kind="stable")[: 4 * sizes].tolist():
            parts = set(patterns[number].tolist()) - {0}
            if gain[number] > 1e-6 and not parts & taken:
                taken |= parts
                new.append(number)
        if not new:
            break
        open_to[new] = False
        in_use, repeats = np.append(in_use, new), np.append(repeats, np.zeros(len(new)))
        while len(in_use):
            wanted = _least_squares(patterns[in_use], target, repeats)
            falling = wanted <= 0
            if not falling.any():
                repeats = wanted
                break
            # Go towards the solution until a repeat reaches zero, and drop what has.
            step = float(np.min(repeats[falling] / (repeats[falling] - wanted[falling] + 1e-300)))
            repeats = repeats + step * (wanted - repeats)
            stays = ~falling | (repeats > 1e-12)
            in_use, repeats = in_use[stays], repeats[stays]
        left = target - _lengths_used(patterns[in_use], repeats, sizes)
    out = np.zeros(len(patterns))
    out[in_use] = repeats * scale
    return out


def whole_repeats(patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeats as whole numbers that the histogram can supply, and the counts they leave over.

    Fitted patterns come first, the most repeated ones ahead; then every pattern
    takes, longest piece first, what is still there for it.
    """
    import numpy as np

    left = histogram.tolist()
    whole = np.zeros(len(patterns), np.int64)
    fitted = np.argsort(-repeats, kind="stable")[: int((repeats > 0).sum())]
    wanted = {int(n): int(repeats[n] + 0.5) for n in fitted}
    order = [*wanted, *range(len(patterns) - 1, -1, -1)]
    for place, number in enumerate(order):
        parts = [p for p in patterns[number].tolist() if p]
        most = min(left[p] // parts.count(p) for p in parts)
        if place < len(wanted):
            most = min(most, wanted[number])
        if most:
            whole[number] += most
            for part in parts:
                left[part] -= most
    return whole, np.array(left, np.int64)
