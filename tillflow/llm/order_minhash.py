"""Order MinHash sketches of texts (Marçais, DeBlasio, Pandey and Kingsford, 2019)."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

_ASCII_NON_ALNUM = bytes(code for code in range(128) if not chr(code).isalnum())
_NON_ALNUM_TO_SPACES = bytes.maketrans(_ASCII_NON_ALNUM, b" " * len(_ASCII_NON_ALNUM))

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Limit on k-mer ranks held in memory at once, to bound memory use on long texts.
_MAX_RANKS = 4_000_000


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(29))


@dataclass(frozen=True)
class OrderMinHash:
    """Sketch a text using ``n_vectors`` random permutations of its k-mers.

    Each vector lists a permutation's ``order`` lowest-ranked k-mers in text order, so two texts match
    on a vector only if they share those k-mers in the same order. With the defaults and an edit
    similarity of 0.8, about 30% of vectors match, and about 1 pair in 70,000 has no matching vector.
    """

    kmer_words: int = 5
    order: int = 3
    n_vectors: int = 32

    def __post_init__(self):
        if min(self.kmer_words, self.order, self.n_vectors) < 1:
            raise ValueError("kmer_words, order and n_vectors must be positive")

    @cached_property
    def _multipliers(self) -> np.ndarray:
        seeds = np.arange(1, self.n_vectors + 1, dtype=np.uint64) * _GOLDEN_RATIO_64
        return _mix_hashes(seeds).astype(np.uint32)[:, None] | np.uint32(1)

    def kmers(self, text: str) -> np.ndarray:
        """Hash every window of ``kmer_words`` consecutive words, ignoring case and ASCII punctuation.

        A shorter text produces one k-mer. A text with no words is hashed verbatim as a single word.
        """
        words = text.lower().encode().translate(_NON_ALNUM_TO_SPACES).split() or [
            text.encode()
        ]
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        width = min(self.kmer_words, len(words))
        kmers = hashes[: len(words) - width + 1]
        for offset in range(1, width):
            kmers = kmers * _GOLDEN_RATIO_64 + hashes[offset : offset + len(kmers)]
        return kmers

    def vectors(self, kmers: np.ndarray) -> np.ndarray:
        """Return one hash per sketch vector, seeded with the vector's index."""
        occurrence_hashes = with_occurrences(kmers)
        hashes32 = occurrence_hashes.astype(np.uint32)
        batch_size = max(1, _MAX_RANKS // len(kmers))
        rank_batches = (
            self._multipliers[i : i + batch_size] * hashes32
            for i in range(0, self.n_vectors, batch_size)
        )
        min_positions = list(map(self._first, rank_batches))
        hashes = np.arange(self.n_vectors, dtype=np.uint64)
        for selected_kmers in occurrence_hashes[
            np.sort(np.hstack(min_positions), axis=0)
        ]:
            hashes = hashes * _GOLDEN_RATIO_64 + selected_kmers
        return hashes.view(np.int64)

    def _first(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the ``order`` lowest ranks, with one column per permutation."""
        row_indices = np.arange(len(ranks))
        min_positions = []
        for _ in range(min(self.order, ranks.shape[1])):
            min_positions.append(ranks.argmin(axis=1))
            ranks[row_indices, min_positions[-1]] = np.iinfo(np.uint32).max
        return np.array(min_positions)


def with_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Hash each k-mer with its occurrence index, so repeated k-mers get distinct hashes."""
    order = np.argsort(kmers, kind="stable")
    positions = np.arange(len(kmers), dtype=np.uint64)
    sorted_kmers = kmers[order]
    group_starts = positions.copy()
    group_starts[1:] *= sorted_kmers[1:] != sorted_kmers[:-1]
    occurrence_hashes = np.empty_like(kmers)
    occurrence_hashes[order] = _mix_hashes(
        _mix_hashes(sorted_kmers) + positions - np.maximum.accumulate(group_starts)
    )
    return occurrence_hashes
