"""NumPy views of Arrow batches, for the steps that run inside Python tasks."""

import io
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split ``sizes`` into index ranges that each sum to less than ``limit``, excluding their last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    return pairwise([*run_starts(chunk_ids).tolist(), len(sizes)])


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``texts`` of about ``max_bytes`` each."""
    for start, stop in split_by_size(pc.binary_length(texts).to_numpy(), max_bytes):
        yield texts[start:stop]
    _release_unused_memory()


def slices(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``max_bytes`` in ``column``, to bound a task's working memory."""
    for batch in batches:
        for start, stop in split_by_size(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[start:stop]
    _release_unused_memory()


def _release_unused_memory() -> None:
    """Release unused Arrow memory. Workers outlive their tasks and would otherwise hold memory the executor needs."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build one binary value per segment of ``data``. Offsets count items, which may be wider than a byte."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_bytes(array: np.ndarray) -> bytes:
    """Serialize a numeric array, including its dtype and shape."""
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def from_bytes(value: bytes) -> np.ndarray:
    """Deserialize an array written by :func:`to_bytes`."""
    return np.load(io.BytesIO(value))


def compress_uint32(values: np.ndarray) -> bytes:
    """Compress unsigned 32-bit integers, splitting them into byte planes first since most high bytes are similar."""
    planes = np.ascontiguousarray(values, "<u4").view(np.uint8).reshape(-1, 4).T
    return len(values).to_bytes(8) + pa.compress(
        np.concatenate(list(planes)), "zstd", asbytes=True
    )


def decompress_uint32(value: bytes) -> np.ndarray:
    """Decompress integers written by :func:`compress_uint32`."""
    planes = pa.decompress(
        memoryview(value)[8:], 4 * int.from_bytes(value[:8]), "zstd", asbytes=True
    )
    return (
        np.stack(np.frombuffer(planes, np.uint8).reshape(4, -1), axis=1)
        .view("<u4")
        .ravel()
    )


def compress_floats(matrix: np.ndarray) -> bytes:
    """Losslessly encode 32-bit floats in row-major order. Only high bytes are compressed, as the rest are near-random."""
    bits = np.ascontiguousarray(matrix, "<f4").view("<u4").ravel()
    high_bytes = pa.compress((bits >> 24).astype(np.uint8), "zstd")
    return b"".join(
        [
            len(bits).to_bytes(8),
            bits.astype("<u2"),
            (bits >> 16).astype(np.uint8),
            high_bytes,
        ]
    )


def decompress_floats(value: pa.BinaryScalar, width: int) -> np.ndarray:
    """Decompress the output of :func:`compress_floats` into a matrix with ``width`` columns."""
    data = np.frombuffer(value.as_buffer(), np.uint8)
    n_floats = int.from_bytes(data[:8])
    low_bytes, mid_bytes, high_bytes = np.split(data[8:], [2 * n_floats, 3 * n_floats])
    bits = np.frombuffer(pa.decompress(high_bytes, n_floats, "zstd"), np.uint8).astype(
        "<u4"
    )
    for part in (mid_bytes, low_bytes.view("<u2")):
        bits <<= 8 * part.itemsize
        bits |= part
    return bits.view("<f4").reshape(-1, width)


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert ``matrix`` to an Arrow list array with one list per row."""
    return lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert numeric lists of length ``width`` to a matrix with one row per list."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), width)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def invert_permutation(permutation: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``permutation``."""
    inverse = np.empty(len(permutation), np.uint32)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return index 0 and every index at which any of ``keys`` differs from its previous value."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers, with its published constants."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase ASCII letters, then tokenize with :func:`split_words_preserving_case`."""
    return split_words_preserving_case(pc.ascii_lower(texts))


def split_words_preserving_case(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize ``texts`` into a flat array of words and per-text offsets.

    A word is a run of characters other than ASCII whitespace (space and U+0009 to U+000D).
    """
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = word_lists.offsets.to_numpy()
    return words.filter(non_empty), offsets - np.searchsorted(
        np.flatnonzero(~non_empty), offsets
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word. Each distinct word is hashed once."""
    words = words.cast(pa.binary()).dictionary_encode()
    vocab = words.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
        words.indices.to_numpy()
    ]
