"""Range coder for token ids that mixes predictions of order 0 to 2.

A block holds up to BLOCK ids and starts without guesses, so it can be read
alone. The blocks of one call are coded side by side as the lanes of numpy
arrays: step i handles id i of every block.

For each id there are two guesses: the id that last followed the last two ids
in this block, and the one that last followed the last id. What they weigh
depends on how often either held lately and whether they agree: the coder counts
how often guesses in each such state hold in the whole call. What is left of the
probability is spread by how frequent each id is among all ids of the call. Both
tables are stored with the blocks. The coder narrows its range by the share of
what came.
"""

from __future__ import annotations

import numpy as np

BLOCK = 4096
SLOTS = 1024
SCALE = 11
SHARE_BITS = 20
TOTAL_BITS = np.uint64(SCALE + SHARE_BITS)
SURE_BITS = 3
SUREST = (1 << SURE_BITS) - 1
STATES = 2 << 2 * SURE_BITS
HALF = np.uint64(32)
LOW_HALF = np.uint64((1 << 32) - 1)
WHOLE = np.uint64((1 << 64) - 1)


class Guesses:
    """What last followed the last two ids and the last id, for all lanes; coder and decoder drive it alike.

    An entry is an id's place in the table of ids and, in its lowest bits, how
    sure it is: 0 if nothing followed yet, 1 if new, and one more each time it held.
    """

    def __init__(self, lanes: int):
        self.lanes, self.lane = np.int32(lanes), np.arange(lanes, dtype=np.int32)
        self.last = np.zeros(lanes, np.int32)
        self.slots = self.lane, self.lane
        self.followers = np.zeros(lanes * SLOTS, np.int32), np.zeros(lanes * SLOTS, np.int32)

    def next(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The guesses of order 2 and 1 for the next id, and the state that decides what they weigh."""
        second, first = (followers[slots] for followers, slots in zip(self.followers, self.slots))
        self.sure = second & SUREST, first & SUREST
        second, first = second >> SURE_BITS, first >> SURE_BITS
        state = (((second == first).astype(np.int32) << SURE_BITS) + self.sure[0] << SURE_BITS) + self.sure[1]
        return second, first, state

    def learn(self, places: np.ndarray, held: tuple[np.ndarray, np.ndarray]) -> None:
        """Takes in the ids that came, and which guesses of order 2 and 1 held."""
        entries = (places << SURE_BITS) + 1
        for followers, slots, sure, hit in zip(self.followers, self.slots, self.sure, held):
            followers[slots] = entries + np.minimum(sure, SUREST - 1) * hit.astype(np.int32)
        # Slots of all lanes lie together, so those of common ids stay in the processor's cache.
        keys = places * 7 + self.last * 31, places
        self.slots = tuple(((key & SLOTS - 1) * self.lanes + self.lane).astype(np.int64) for key in keys)
        self.last = places


def id_shares(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids, each one's share of 2**SHARE_BITS by frequency (1 at least), and the place of every id among them."""
    import pyarrow as pa

    coded = pa.array(ids).dictionary_encode()
    known, places = coded.dictionary.to_numpy(), coded.indices.to_numpy()
    if len(known) > 1 << SHARE_BITS:
        raise ValueError(f"more than {1 << SHARE_BITS} different ids in one group of blocks")
    counts = np.bincount(places, minlength=len(known))
    shares = 1 + counts * ((1 << SHARE_BITS) - len(known)) // max(1, len(ids))
    if len(known):
        shares[np.argmax(shares)] += (1 << SHARE_BITS) - shares.sum()
    return known, shares, places


def _cases(steps: np.ndarray) -> np.ndarray:
    """For every id three times the state of its guesses, plus 0 if that of order 2 held, else 1 if that of order 1 did, else 2."""
    cases, guesses = np.empty(steps.shape, np.int16), Guesses(steps.shape[1])
    for now, case in zip(steps, cases):
        second, first, state = guesses.next()
        held = now == second, now == first
        case[:] = state * 3 + 2 - np.maximum(held[0].view(np.int8) << 1, held[1].view(np.int8))
        guesses.learn(now, held)
    return cases


def _case_weights(cases: np.ndarray) -> np.ndarray:
    """Per state, the weights out of 2**SCALE of its three cases: by frequency, at least 1 for each that occurs and for the last."""
    counts = sum((np.bincount(part, minlength=3 * STATES) for part in cases), np.zeros(3 * STATES, np.int64)).reshape(-1, 3)
    weights = (counts > 0) + counts * ((1 << SCALE) - 3) // np.maximum(1, counts.sum(1, keepdims=True))
    weights[:, 2] = (1 << SCALE) - weights[:, 0] - weights[:, 1]
    return weights


def _add_carries(words: np.ndarray, carries: np.ndarray) -> np.ndarray:
    """The words with 1 added where it was carried to them; a word that overflows carries to the one before."""
    while carries.any():
        words = words + carries
        carries = np.append((words == 0)[1:] & carries[1:], False)
    return words


def encode_blocks(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code ids in blocks of BLOCK.

    Returns the distinct ids, their shares, the weights of guesses, the number of 16-bit words of each block, and all words.
    """
    known, shares, places = id_shares(ids)
    lanes, length = max(1, -(-len(ids) // BLOCK)), min(len(ids), BLOCK)
    padded = np.zeros(lanes * BLOCK, np.int32)
    padded[: len(ids)] = places
    steps = np.ascontiguousarray(padded.reshape(lanes, BLOCK)[:, :length].T)
    cases = _cases(steps)
    weights = _case_weights(cases)
    # A guess that held takes its whole weight: its id becomes one that starts at 0 and is 1 wide.
    steps[cases % 3 < 2] = len(known)
    begins = np.append(np.cumsum(shares) - shares, 0).astype(np.uint64)
    widths = np.append(shares, 1).astype(np.uint64)
    case_begins = (np.cumsum(weights, 1) - weights << SHARE_BITS).astype(np.uint64).ravel()
    case_units = (weights << np.array([SHARE_BITS, SHARE_BITS, 0])).astype(np.uint64).ravel()

    low, span = np.zeros(lanes, np.uint64), np.full(lanes, WHOLE)
    out, carries = np.empty(lanes * (length + 2), np.uint32), np.zeros(lanes * (length + 2), bool)
    first = np.arange(lanes) * (length + 2)
    end = first.copy()
    for now, case in zip(steps, cases):
        now, case = now.astype(np.int64), case.astype(np.int64)
        unit, part = span >> TOTAL_BITS, case_units[case]
        added = unit * (case_begins[case] + begins[now] * part)
        span = unit * (part * widths[now])
        low += added
        carries[end[low < added] - 1] = True
        ready = np.flatnonzero(span <= LOW_HALF)
        own, at = low[ready], end[ready]
        out[at] = own >> HALF
        end[ready] = at + 1
        low[ready] = own << HALF
        span[ready] <<= HALF
    out[end], out[end + 1] = low >> HALF, low & LOW_HALF
    sizes = end + 2 - first
    kept = (np.arange(length + 2) < sizes[:, None]).ravel()
    return known, shares, weights.ravel(), sizes * 2, _add_carries(out[kept], carries[kept]).view(np.uint16)


def decode_blocks(
    known: np.ndarray, shares: np.ndarray, weights: np.ndarray, sizes: np.ndarray, words: np.ndarray, count: int
) -> np.ndarray:
    """The `count` ids that `encode_blocks` coded."""
    owner = np.repeat(np.arange(len(shares), dtype=np.int32), shares)
    begins, widths = (np.cumsum(shares) - shares).astype(np.uint64), shares.astype(np.uint64)
    second_weight, first_weight, rest = weights.reshape(-1, 3).T.astype(np.uint64)
    second_end = second_weight << np.uint64(SHARE_BITS)
    first_end = second_end + (first_weight << np.uint64(SHARE_BITS))
    lanes, words = len(sizes), words.view(np.uint32).astype(np.uint64)
    place = (np.cumsum(sizes) - sizes) // 2
    code, span = words[place] << HALF | words[place + 1], np.full(lanes, WHOLE)
    place += 2
    steps, guesses = np.empty((min(count, BLOCK), lanes), np.int32), Guesses(lanes)
    for now in steps:
        second, first, state = guesses.next()
        state = state.astype(np.int64)
        unit = span >> TOTAL_BITS
        at, start, guessed = code // unit, second_end[state], first_end[state]
        is_second = at < start
        now[:] = first + (second - first) * is_second
        width = np.where(is_second, start, guessed - start)
        start *= ~is_second
        other = np.flatnonzero(at >= guessed)
        behind, part = guessed[other], rest[state[other]]
        found = owner[((at[other] - behind) // part).astype(np.int64)]
        now[other], start[other], width[other] = found, behind + begins[found] * part, widths[found] * part
        code -= unit * start
        span = unit * width
        ready = np.flatnonzero(span <= LOW_HALF)
        at = place[ready]
        code[ready] = code[ready] << HALF | words[at]
        span[ready] <<= HALF
        place[ready] = at + 1
        guesses.learn(now, (now == second, now == first))
    padded = np.zeros((lanes, BLOCK), np.int32)
    padded[:, : len(steps)] = steps.T
    return known[padded.ravel()[:count]]
