"""Suffix arrays of byte strings in numpy: sorting, common prefixes, repeated windows."""

from __future__ import annotations

import numpy as np

from indicata.llm.shingles import mixed

# A sort key holds two ranks and a position, each of 21 bits.
MOST_BYTES = (1 << 21) - 8
_U = np.uint64


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as a little-endian integer (zeros after the end)."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded.data, strides=(1,)).copy()


def _ranked(keys: np.ndarray) -> np.ndarray:
    """For sorted keys the place of the first equal key."""
    places = np.arange(len(keys), dtype=np.int32)
    return np.maximum.accumulate(np.where(np.append(True, keys[1:] != keys[:-1]), places, 0))


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``data`` in the order of their first ``depth`` bytes at least.

    Larsson and Sadakane's refinement: suffixes sorted by h bytes are sorted by 2h bytes
    through the ranks of the suffixes h places later; only groups of still equal suffixes
    are sorted again.
    """
    n, bits = len(data), _U(21)
    if n > MOST_BYTES:
        raise ValueError(f"at most {MOST_BYTES} bytes can be sorted at once")
    low = (1 << 21) - 1
    first = words_at(data).byteswap() >> _U(24)
    keys = np.sort(first << bits | np.arange(n, dtype=_U))
    order = (keys & _U(low)).astype(np.int32)
    group = _ranked(keys >> bits)
    rank = np.zeros(n + 1, np.int32)
    rank[order] = group + 1
    h, open_at = 5, np.arange(n, dtype=np.int32)
    while h < depth:
        own = group[open_at]
        equal = np.append(False, own[1:] == own[:-1])
        open_at = open_at[equal | np.append(equal[1:], False)]
        if not len(open_at):
            break
        suffix, own = order[open_at], group[open_at]
        later = rank[np.minimum(suffix + h, n)]
        keys = np.sort(own.astype(_U) << _U(42) | later.astype(_U) << bits | suffix.astype(_U))
        suffix = (keys & _U(low)).astype(np.int32)
        order[open_at] = suffix
        pair = keys >> bits
        group[open_at] = np.maximum.accumulate(np.where(np.append(True, pair[1:] != pair[:-1]), open_at, 0))
        rank[suffix] = group[open_at] + 1
        h *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, starts: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """Per place in ``order`` the common prefix with the suffix before it, up to ``most``.

    ``order`` has the first ``counts`` suffixes of each string that begins at ``starts``. Kasai's
    walk: from one suffix to the next of the text, the common prefix shrinks by one byte at
    most, if the next of the suffix it was shared with still comes before. All strings are
    walked side by side.
    """
    n = len(data)
    words = np.concatenate([words_at(data), np.zeros(most + 8, _U)])
    before = np.full(n + 1, -1, np.int32)
    before[order[1:]] = order[:-1]
    place = np.full(n + 1, n, np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    walk = np.argsort(-counts, kind="stable")
    at, counts = starts[walk], counts[walk]
    common, so_far = np.zeros(n, np.int32), np.zeros(len(at), np.int32)
    for step in range(int(counts[0]) if len(counts) else 0):
        live = int(np.searchsorted(-counts, -step, "left"))
        i = at[:live] + step
        other = before[i]
        h = np.maximum(so_far[:live] - 1, 0)
        going = np.flatnonzero((other >= 0) & (h < most))
        while len(going):
            differ = words[i[going] + h[going]] ^ words[other[going] + h[going]]
            same = differ == 0
            lowest = differ & (~differ + _U(1))
            h[going] += np.where(same, 8, (np.frexp(lowest.astype(np.float64))[1] - 1) >> 3)
            going = going[same]
            going = going[h[going] < most]
        h[other < 0] = 0
        common[i] = h
        so_far[:live] = np.where(place[other + 1] < place[i + 1], h, 0)
    return np.minimum(common, most)[order]


def repeated_windows(strings: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``length`` bytes that occur more than once in ``strings``.

    Returns, for each place at which a window fits: the number of its string, its start there,
    and whether an equal window starts elsewhere.
    """
    data = np.frombuffer(b"".join(strings), np.uint8)
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    starts = np.cumsum(sizes) - sizes
    counts = np.maximum(sizes - length + 1, 0)
    fits = np.zeros(len(data), bool)
    fits[np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())] = True
    order = suffix_array(data, length)
    order = order[fits[order]]
    differs = common_prefixes(data, order, starts, counts, length) < length
    repeated = ~differs | np.append(~differs[1:], False)
    owner = np.repeat(np.arange(len(strings), dtype=np.int32), sizes)[order]
    return owner, order - starts[owner], repeated


def prints_at(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit fingerprint of the ``length`` bytes from each place in ``at``; ``words`` comes from
    :func:`words_at`."""
    out = np.zeros(len(at), _U)
    for k in [*range(0, length - 7, 8), length - 8]:
        out = mixed(out ^ words[at + k]) + _U(k)
    return out


def window_prints(strings: list[bytes], owner: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit fingerprint of the window of ``length`` bytes at each given place."""
    data = np.frombuffer(b"".join(strings), np.uint8)
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    return prints_at(words_at(data), (np.cumsum(sizes) - sizes)[owner] + start, length)
