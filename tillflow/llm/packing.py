"""Bin-pack document pieces into as few training sequences as possible using exact subset sums.

Pieces of equal length are interchangeable, so the plan is built from a histogram of piece lengths.
It is a list of patterns with repeat counts, whose size depends on the sequence length rather than
the corpus size. Spark counts the pieces, sorts them by length and assigns them to the patterns.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.dealing import LabelRun, RangePartitionedRows


class PackingPattern(NamedTuple):
    """A layout shared by ``n_sequences`` sequences, each holding one piece per entry of ``lengths``."""

    lengths: tuple[int, ...]
    n_sequences: int


def pack_pieces(pieces: DataFrame, max_tokens: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (doc_id, piece, length).

    Sequences are numbered from 0, hold at most ``max_tokens`` and are filled contiguously from offset
    0. Pieces of equal length are assigned in id order, nulls first, and each duplicate row gets its
    own slot. A length that is null or outside 1 to ``max_tokens`` raises ``ValueError``. Empty input
    returns no rows. Other columns are preserved; existing columns with the added names are replaced.
    """
    by_length = RangePartitionedRows(pieces, ["length", "doc_id", "piece"])
    counts = by_length.counts(
        F.when(F.col("length").between(1, max_tokens), F.col("length"))
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {max_tokens}")
    runs_by_length = defaultdict(list)
    next_sequence_id = 0
    for lengths, n_sequences in plan_patterns(counts, max_tokens):
        offset = 0
        for length in lengths:
            runs_by_length[length].append(
                LabelRun(n_sequences, offset, next_sequence_id)
            )
            offset += length
        next_sequence_id += n_sequences
    runs = [run for length in sorted(runs_by_length) for run in runs_by_length[length]]
    return by_length.deal(runs, label="offset", number="sequence_id")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the token ``ids`` of packed pieces into one row per sequence.

    ``doc_ids`` and ``offsets`` record where each piece begins, for attention masks. A sequence has at
    most as many pieces as tokens.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces.alias("pieces")
    )
    return grouped.select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


class SubsetSumIndex:
    """Track available pieces, with O(1) lookups of whether one, two or three lengths sum to a target."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.stock = np.zeros(capacity + 1, dtype=np.int64)
        self.stock[list(counts)] = list(counts.values())
        # _ways[k][total] counts the ordered k-tuples of available lengths that sum to total.
        self._ways = np.zeros((4, capacity + 1), dtype=np.int64)
        self._ways[0, 0] = 1
        for size in (1, 2, 3):
            self._ways[size] = np.convolve(self._ways[size - 1], self.stock > 0)[
                : capacity + 1
            ]

    def longest(self, limit: int) -> int:
        """Return the longest available length up to ``limit``, or 0 if there is none."""
        return int(np.flatnonzero(self.stock[: limit + 1]).max(initial=0))

    def exact_fill(self, target: int) -> list[int]:
        """Return available lengths that sum to ``target``, including the longest one that fits.

        Greedily adds the longest length that fits until at most three more fill the remainder.
        Returns an empty list if the search fails.
        """
        available, selected = self.stock.copy(), []
        while target and (candidates := np.flatnonzero(available[: target + 1])).size:
            selected.append(length := int(candidates[-1]))
            available[length] -= 1
            target -= length
            for size in (1, 2, 3):
                if complement := self._complement(target, size, available):
                    return selected + complement
        return [] if target else selected

    def _complement(self, target: int, size: int, available: np.ndarray) -> list[int]:
        """Find ``size`` available lengths that sum to ``target``, trying frequent ones first to save rare ones."""
        if not self._ways[size, target]:
            return []
        if size == 1:
            return [target] if available[target] else []
        complement_counts = (
            available[target::-1] if size == 2 else self._ways[2, target::-1]
        )
        scores = available[: target + 1] * complement_counts.astype(float)
        candidates = np.flatnonzero(scores)
        for length in candidates[
            np.argsort(-scores[candidates], kind="stable")
        ].tolist():
            available[length] -= 1
            rest = self._complement(target - length, size - 1, available)
            available[length] += 1
            if rest:
                return [length, *rest]
        return []

    def take(self, lengths: list[int]) -> PackingPattern:
        """Consume pieces for as many repeats of ``lengths`` as possible and return the pattern."""
        required_counts = Counter(lengths)
        n_sequences = int(
            min(self.stock[length] // n for length, n in required_counts.items())
        )
        for length, n in required_counts.items():
            self.stock[length] -= n * n_sequences
            if not self.stock[length]:
                self._forget(length)
        return PackingPattern(tuple(lengths), n_sequences)

    def _forget(self, length: int) -> None:
        """Remove a length from the index by subtracting the tuples that contain it one to three times."""
        for size, coefficients in ((1, (1,)), (2, (2, 1)), (3, (3, 3, 1))):
            for multiplicity, coefficient in enumerate(coefficients, 1):
                affected = self._ways[size, multiplicity * length :]
                affected -= (
                    coefficient * self._ways[size - multiplicity, : len(affected)]
                )


def plan_patterns(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Plan patterns that use every piece once: exact fills, longest first, then best fit for the rest."""
    index = SubsetSumIndex(counts, capacity)
    exact_patterns = []
    leftover_counts = {}
    while longest := index.longest(capacity):
        if lengths := index.exact_fill(capacity):
            exact_patterns.append(index.take(lengths))
        else:
            leftover_counts[longest] = index.take([longest]).n_sequences
    return exact_patterns + best_fit_decreasing(leftover_counts, capacity)


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces with best-fit decreasing, processing sequences that share a pattern in bulk."""
    bins: list[tuple[int, PackingPattern]] = [
        (capacity, PackingPattern((), sum(counts.values())))
    ]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, best_fit = bins.pop(bisect_left(bins, (length,)))
            per_sequence = min(free_space // length, remaining)
            n_used = min(best_fit.n_sequences, remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    PackingPattern(best_fit.lengths + (length,) * per_sequence, n_used),
                ),
            )
            if n_used < best_fit.n_sequences:
                insort(
                    bins,
                    (
                        free_space,
                        PackingPattern(best_fit.lengths, best_fit.n_sequences - n_used),
                    ),
                )
            remaining -= n_used * per_sequence
    return [pattern for _, pattern in bins if pattern.lengths]
