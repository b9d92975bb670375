"""Word shingles of whole texts as 64-bit hashes, computed for many documents at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The arrays over a piece take up to seventy times its bytes.
PIECE_BYTES = 1 << 20
_U = np.uint64


def _constants() -> tuple[np.ndarray, np.ndarray, int, int]:
    """A random value per byte (A-Z as a-z), which bytes belong to words, and an odd base
    with its inverse modulo 2**64."""
    values = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=np.int64).astype(_U) * _U(2) + _U(1)
    values[65:91] = values[97:123]
    in_word = np.ones(256, bool)
    in_word[[0x20, *range(0x09, 0x0E)]] = False
    base = 0x9E3779B97F4A7C15 | 3
    return values, in_word, base, pow(base, -1, 1 << 64)


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, _U(base))
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _shingle_hashes(data: np.ndarray, starts: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of the documents that begin at ``starts`` in ``data``, and the
    number of shingles of each document."""
    values, in_word, base, inverse = _constants()
    size = 1 << max(16, int(len(data)).bit_length())
    inside = in_word[data]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    begins = starts[starts < len(data)]
    before[0] = False
    before[begins] = False
    first = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    after[-1] = False
    after[begins[begins > 0] - 1] = False
    last = np.flatnonzero(inside & ~after) + 1
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(values[data] * _powers(base, size)[: len(data)], out=sums[1:])
    word = mixed((sums[last] - sums[first]) * _powers(inverse, size)[first] + (last - first).astype(_U))
    bounds = np.searchsorted(first, np.append(starts, len(data)))
    n_words = np.diff(bounds)
    per = np.where(n_words >= words, n_words - words + 1, np.minimum(n_words, 1))
    odd = mixed(np.arange(1, words + 1, dtype=_U)) | _U(1)
    joined = np.zeros(len(word), _U)
    for k in range(words):
        joined[: len(word) - k] += word[k:] * odd[k]
    short = np.flatnonzero((n_words > 0) & (n_words < words))
    for i in short:
        own = word[bounds[i] : bounds[i + 1]]
        joined[bounds[i]] = (own * odd[: len(own)]).sum(dtype=_U) + _U(len(own))
    keep = np.ones(len(word), bool)
    tails = np.flatnonzero(n_words >= words)
    for k in range(1, words):
        keep[bounds[tails + 1] - k] = False
    for i in short:
        keep[bounds[i] + 1 : bounds[i + 1]] = False
    return mixed(joined[keep]), per


def text_pieces(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of whole documents of about PIECE_BYTES: first row,
    end row, bytes, and where each document starts. NULL counts as an empty text."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES)) - 1)
        end = min(end, len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row:end] - offsets[row]
        row = end


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles of ``words`` words.

    Words are runs of anything but blanks, with A-Z in lower case. A text of fewer words is
    one shingle; one without words has none.
    """
    for row, end, data, starts in text_pieces(column):
        if not len(data):
            yield from [np.empty(0, _U)] * (end - row)
            continue
        hashes, per = _shingle_hashes(data, starts, words)
        for own in np.split(hashes, np.cumsum(per)[:-1]):
            own = np.sort(own)
            yield own[np.append(True, own[1:] != own[:-1])] if len(own) else own
