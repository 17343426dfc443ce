"""One shard of an n-gram model, stored as a trie of Elias-Fano sequences (Pibiri and Venturini, 2017).

Level k has one node per k-gram and consists of these arrays:

- `pointers`: the offset of the first child of each node in the previous level.
- `grams`: each node's last word, added to the value preceding its first sibling. This keeps the
  level sorted, so a child can be found by a successor search for that base value plus the word.
- `shares`: each node's discounted probability given its parent, quantised to one byte.
- `weights`: each parent's backoff weight, quantised to one byte.

Each shard is an Arrow file, memory-mapped on mounted file systems and read into memory otherwise.
"""

from collections.abc import Iterator
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs

from reelmart.llm.support import elias_fano
from reelmart.llm.support.arrays import to_list_array, sizes_to_offsets

# Code c decodes to 10 ** (-14 * (c / 254) ** 2), so precision is highest near 1. Code 255 decodes to 0.
_DECADES, _LAST_CODE = 14, 254
PROBABILITIES = np.append(
    10 ** (-_DECADES * (np.arange(_LAST_CODE + 1) / _LAST_CODE) ** 2), 0
)
CERTAIN, IMPOSSIBLE = 0, 255

_TABLE_SIZE = 1 << 18


def quantise(probabilities: np.ndarray) -> np.ndarray:
    neg_log_probs = -np.log10(np.clip(probabilities, 10.0**-_DECADES, 1))
    codes = np.rint(_LAST_CODE * np.sqrt(neg_log_probs / _DECADES))
    return np.where(probabilities > 0, codes, IMPOSSIBLE).astype(np.uint8)


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Faster equivalent of `np.unique(values, return_inverse=True)` for non-negative integers.

    If the values have enough spare bits, each is packed with its index before sorting. Otherwise,
    small values (most word IDs) go through a lookup table and the rest fall back to `np.unique`.
    """
    index_bits = len(values).bit_length()
    if values.max(initial=0) >> 63 - index_bits:
        large_indices = np.flatnonzero(values >= _TABLE_SIZE)
        clipped = np.minimum(values, _TABLE_SIZE)
        present = np.bincount(clipped, minlength=_TABLE_SIZE)[:_TABLE_SIZE] > 0
        inverse = sizes_to_offsets(present)[clipped]
        large_unique, large_inverse = np.unique(
            values[large_indices], return_inverse=True
        )
        inverse[large_indices] += large_inverse
        return np.append(np.flatnonzero(present), large_unique), inverse
    packed = np.sort(values << index_bits | np.arange(len(values)))
    is_new = np.diff(packed >> index_bits, prepend=-1) > 0
    inverse = np.empty(len(values), np.int64)
    inverse[packed & (1 << index_bits) - 1] = np.cumsum(is_new) - 1
    return packed[np.flatnonzero(is_new)] >> index_bits, inverse


def _file(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and path."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


class NgramTrie:
    def __init__(self, arrays: dict[str, np.ndarray]) -> None:
        self._arrays = arrays

    @classmethod
    def build(
        cls, ngrams: np.ndarray, counts: np.ndarray, discount: float
    ) -> "NgramTrie":
        """Build a trie from `ngrams` (one per column), smoothed by absolute discounting."""
        words, local_ids = _unique_with_inverse(ngrams.ravel())
        arrays = {"words": elias_fano.encode(words)}
        nodes = np.zeros(len(counts), np.int64)
        parent_counts = np.array([counts.sum()])
        for level, last_words in enumerate(local_ids.reshape(ngrams.shape), 1):
            keys, nodes = _unique_with_inverse(nodes * len(words) + last_words)
            parent, word = np.divmod(keys, max(1, len(words)))
            node_counts = np.bincount(nodes, counts, len(keys)).astype(np.int64)
            n_children = np.bincount(parent, minlength=len(parent_counts))
            deltas = np.where(
                np.diff(parent, prepend=-1) > 0, word + 1, np.diff(word, prepend=0)
            )
            arrays[f"pointers{level}"] = elias_fano.encode(sizes_to_offsets(n_children))
            arrays[f"grams{level}"] = elias_fano.encode(sizes_to_offsets(deltas))
            if level == 1:
                arrays["counts"] = elias_fano.encode(sizes_to_offsets(node_counts))
            else:
                arrays[f"shares{level}"] = quantise(
                    (node_counts - discount) / parent_counts[parent]
                )
                arrays[f"weights{level}"] = quantise(
                    discount * n_children / parent_counts
                )
            parent_counts = node_counts
        return cls(arrays)

    def save(self, location: str) -> None:
        """Write the shard atomically so that task retries are safe."""
        filesystem, path = _file(location)
        table = pa.table(
            {
                name: to_list_array(array, [0, len(array)])
                for name, array in self._arrays.items()
            }
        )
        temp_path = f"{path}.{uuid4().hex}.draft"
        with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, table.schema
        ) as writer:
            writer.write_table(table)
        filesystem.move(temp_path, path)

    @classmethod
    def open(cls, location: str) -> "NgramTrie":
        filesystem, path = _file(location)
        with filesystem.open_input_file(path) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        return cls({name: batch[name].values.to_numpy() for name in batch.schema.names})

    def walk(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """For each level, yield the node index of each n-gram's prefix, or -1 if it is not in the trie."""
        words = self._sequence("words")
        unique_words, inverse = _unique_with_inverse(ngrams.ravel())
        positions, found = words.successor(unique_words)
        nodes = np.zeros(ngrams.shape[1], np.int64)
        for level, local_ids in enumerate(
            np.where(found, positions, -1)[inverse].reshape(ngrams.shape), 1
        ):
            active_indices = np.flatnonzero((nodes >= 0) & (local_ids >= 0))
            keys, inverse = _unique_with_inverse(
                nodes[active_indices] * len(words) + local_ids[active_indices]
            )
            nodes = np.full(len(nodes), -1)
            nodes[active_indices] = self._children(
                level, *np.divmod(keys, max(1, len(words)))
            )[inverse]
            yield nodes

    def _children(
        self, level: int, parents: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        pointers = self._sequence(f"pointers{level}")
        grams = self._sequence(f"grams{level}")
        contexts, repeats = np.unique(parents, return_counts=True)
        positions, found = grams.successor(
            np.repeat(grams[pointers[contexts]], repeats) + words + 1
        )
        return np.where(
            found & (positions <= np.repeat(pointers[contexts + 1], repeats)),
            positions - 1,
            -1,
        )

    def word_counts(self, nodes: np.ndarray) -> np.ndarray:
        """Return the exact count of each unigram node, or 0 for missing nodes (-1)."""
        return self._differences("counts", nodes)

    def n_successors(self, nodes: np.ndarray) -> np.ndarray:
        """Return the number of children of each unigram node, or 0 for missing nodes (-1)."""
        return self._differences("pointers2", nodes)

    def codes(self, name: str, nodes: np.ndarray, default: int) -> np.ndarray:
        """Return each node's quantised value from array `name`, or `default` for missing nodes (-1)."""
        stored_codes = self._arrays[name]
        return np.where(
            nodes >= 0, stored_codes[nodes] if len(stored_codes) else 0, default
        ).astype(np.uint8)

    def _differences(self, name: str, nodes: np.ndarray) -> np.ndarray:
        prefix_sums = self._sequence(name)
        ends, inverse = _unique_with_inverse(nodes + 1)
        return (prefix_sums[ends] - prefix_sums[np.maximum(ends - 1, 0)])[inverse]

    def _sequence(self, name: str) -> elias_fano.EliasFanoSequence:
        return elias_fano.EliasFanoSequence(self._arrays[name])
