"""Build the suffix array and LCP (longest common prefix) array of a shard by external-memory induced sorting.

The algorithm follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory".
A suffix is *S-type* if it is smaller than the next one, and *L-type* otherwise. An *LMS* (leftmost S-type)
suffix, or valley, is an S-type suffix preceded by an L-type one. Given the sorted LMS suffixes, an ascending
pass over a priority queue sorts the L-type suffixes, and a descending pass sorts the S-type ones. The LMS
suffixes are sorted by recursing on a reduced text of at most half the length.

Suffix tuples only pass through queues and stacks, which use sequential I/O. The text at each recursion
level needs random access, and is memory-mapped if it is large.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from worthcast.llm.arrays import stable_argsort
from worthcast.llm.spilling import PriorityQueue, SpillConfig

# A suffix's key is twice its first symbol, plus one if it is S-type. `before` is the key of the suffix that starts
# one symbol earlier, and `lcp` is the length of the prefix shared with the previous suffix in sort order.
SUFFIX_DTYPE = np.dtype(
    [("key", np.int32), ("before", np.int32), ("lcp", np.int32), ("position", np.int32)]
)
MAX_SYMBOLS = (1 << 31) - 16

_UNKNOWN = -1
_BUCKETS = 40
_SMALL_BUCKET = 8192
_COMPARISONS_PER_BATCH = 2048

Suffixes = Iterator[np.ndarray]


def sorted_suffixes(
    text: np.ndarray, alphabet_size: int, max_lcp: int, spill: SpillConfig
) -> Suffixes:
    """Return all suffixes in descending order as `SUFFIX_DTYPE` batches, with LCP values capped at `max_lcp`.

    All symbols must be less than `alphabet_size`. The text must end with a zero sentinel and contain no other zero.
    """
    if len(text) > MAX_SYMBOLS:
        raise ValueError(f"A shard has more than {MAX_SYMBOLS:,} symbols")
    if len(text) == 1:
        return iter([np.zeros(1, SUFFIX_DTYPE)])
    level = _RecursionLevel(text, alphabet_size, spill)
    reduced_text, num_distinct = level.name_valleys()
    if num_distinct == len(reduced_text):
        reduced_suffixes = _suffixes_of_permutation(reduced_text, spill)
    else:
        # Each reduced symbol covers at least two original symbols, so the LCP cap can be halved.
        reduced_suffixes = _reverse(
            sorted_suffixes(reduced_text, num_distinct, (max_lcp + 1) // 2, spill),
            spill,
        )
    return level.induce(
        (level.lift(batch, max_lcp) for batch in reduced_suffixes), max_lcp
    )


class _RecursionLevel:
    """The text at one recursion level, stored as suffix keys."""

    def __init__(self, text: np.ndarray, alphabet_size: int, spill: SpillConfig):
        self.spill = spill
        self.top = 2 * alphabet_size - 1
        padded = _suffix_keys(text, self.top, spill)
        self.keys = padded[: len(text)]
        self.words = padded.view(np.uint64)
        self.bounds = self._bucket_bounds()
        types = (
            (block.start, padded[block.start : block.stop + 1] & 1)
            for block in spill.blocks(len(text))
        )
        self.valleys = spill.joined(
            (start + 1 + np.flatnonzero(is_s[1:] > is_s[:-1]) for start, is_s in types),
            np.int32,
        )

    def name_valleys(self) -> tuple[np.ndarray, int]:
        """Return the lexicographic name (dense rank) of each LMS substring and the number of distinct names."""
        return (
            self._name_by_sorting()
            if self.keys.nbytes <= self.spill.share
            else self._name_by_inducing()
        )

    def _name_by_sorting(self) -> tuple[np.ndarray, int]:
        # Duplicate each LMS key so the substrings do not overlap, and encode big-endian so they sort bytewise.
        packed = np.insert(
            self.keys, self.valleys, self.keys.take(self.valleys)
        ).astype(f">i{self.keys.itemsize}")
        offsets = (
            np.append(self.valleys + np.arange(len(self.valleys)) + 1, len(packed))
            * packed.itemsize
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(packed)]
        substrings = pa.Array.from_buffers(
            pa.large_binary(), len(self.valleys), buffers
        ).dictionary_encode()
        ranks = pc.rank(substrings.dictionary).to_numpy().astype(np.int32) - 1
        return ranks.take(substrings.indices.to_numpy()), len(ranks)

    def _name_by_inducing(self) -> tuple[np.ndarray, int]:
        lms = self.valleys
        blocks = self.spill.blocks(len(self.valleys))
        # LMS positions are never adjacent, so position // 2 is a unique slot. It holds the length, then the name.
        slots = self.spill.zeros(len(self.keys) // 2 + 1, np.int32)
        for block in self.spill.blocks(len(lms) - 1):
            slots[lms[block] >> 1] = np.diff(lms[block.start : block.stop + 1]) + 1

        num_distinct, starts, lengths = 0, [0], [-1]
        for batch in self.induce(
            (self._suffixes_at(lms[block]) for block in blocks), 0
        ):
            starts = np.append(
                starts[-1],
                batch["position"].compress(~batch["key"] & batch["before"] & 1 == 1),
            )
            lengths = np.append(lengths[-1], slots[starts[1:] >> 1])
            lcp = self._common_prefix(starts[:-1], starts[1:], lengths[1:])
            ranks = num_distinct + np.cumsum(
                (lengths[1:] != lengths[:-1]) | (lcp < lengths[1:])
            )
            slots[starts[1:] >> 1] = ranks
            num_distinct = int(ranks.max(initial=num_distinct))
        return (
            self.spill.joined(
                (num_distinct - slots[lms[block] >> 1] for block in blocks), np.int32
            ),
            num_distinct,
        )

    def lift(self, reduced_batch: np.ndarray, max_lcp: int) -> np.ndarray:
        """Map sorted suffixes of the reduced text to sorted LMS suffixes, converting LCPs to this level's symbols."""
        index = reduced_batch["position"].astype(np.int64)
        reduced_lcp = reduced_batch["lcp"][1:]
        batch = self._suffixes_at(self.valleys[index])
        curr_pos = self.valleys[index[1:] + reduced_lcp]
        prev_pos = self.valleys[index[:-1] + reduced_lcp]
        lcp = np.minimum(curr_pos - batch["position"][1:], max_lcp)
        active = np.flatnonzero(lcp < max_lcp)
        lcp[active] += self._common_prefix(
            curr_pos.take(active), prev_pos.take(active), max_lcp - lcp.take(active)
        )
        batch["lcp"][1:] = lcp
        return batch

    def induce(self, lms_batches: Iterable[np.ndarray], max_lcp: int) -> Suffixes:
        """Induce the descending order of all suffixes from LMS suffixes given in ascending order."""
        ascending = self._sweep(lms_batches, max_lcp, descending=False)
        # The sentinel has key 1. No suffix induces it, so it is passed on with the L-type suffixes.
        l_type_batches = (
            batch.compress((batch["key"] & 1 == 0) | (batch["key"] == 1))
            for batch in ascending
        )
        return self._sweep(
            _reverse(l_type_batches, self.spill), max_lcp, descending=True
        )

    def _sweep(
        self, seeds: Iterable[np.ndarray], max_lcp: int, descending: bool
    ) -> Suffixes:
        """Merge the seed suffixes with the suffixes that they induce.

        A descending pass inverts the keys, so induced suffixes have even keys in either direction.
        """
        queue = PriorityQueue(
            self.top + 1 - self.bounds[::-1] if descending else self.bounds,
            SUFFIX_DTYPE,
            self.spill,
        )
        for batch in seeds:
            batch = self._mirrored(batch) if descending else batch
            keys = batch["key"]
            queue.push(
                batch
                if np.all(keys[1:] >= keys[:-1])
                else batch.take(stable_argsort(keys))
            )

        prev_pos = None
        for batch, open_key in queue.drain():
            batch = (
                self._with_chains(batch, open_key, descending)
                if open_key > batch["key"][0]
                else batch
            )
            ranks = _inducer_mask(batch, open_key, self.top + 1)
            ranks = ranks.take(stable_argsort(batch["before"].take(ranks)))
            induced = self._step_back(batch.take(ranks), descending)
            if max_lcp:
                self._fill_seams(batch, prev_pos, max_lcp)
                same_key = induced["key"][1:] == induced["key"][:-1]
                min_lcp = _range_minima(
                    batch["lcp"],
                    np.where(same_key, ranks[:-1] + 1, ranks[1:]),
                    ranks[1:] + 1,
                )
                # Only the first symbol of a batch can also have induced suffixes in an earlier batch.
                first_symbol_end = np.searchsorted(
                    batch["key"], batch["key"][0] | 1, "right"
                )
                induced["lcp"] = np.where(ranks < first_symbol_end, _UNKNOWN, 1)
                np.copyto(
                    induced["lcp"][1:], np.minimum(min_lcp + 1, max_lcp), where=same_key
                )
            queue.push(induced)
            prev_pos = batch["position"][-1]
            yield batch

    def _suffixes_at(self, positions: np.ndarray) -> np.ndarray:
        batch = np.empty(len(positions), SUFFIX_DTYPE)
        batch["key"], batch["before"] = self.keys.take(positions), self.keys.take(
            positions - 1
        )
        batch["lcp"], batch["position"] = _UNKNOWN, positions
        return batch

    def _mirrored(self, batch: np.ndarray) -> np.ndarray:
        batch["key"], batch["before"] = (
            self.top - batch["key"],
            self.top - batch["before"],
        )
        return batch

    def _step_back(self, batch: np.ndarray, descending: bool) -> np.ndarray:
        """Replace each suffix with the one starting a symbol earlier. Position 0 gets its own key as `before`."""
        positions = batch["position"] - 1
        prev_keys = self.keys.take(positions - 1, mode="clip")
        batch["key"], batch["lcp"], batch["position"] = (
            batch["before"].copy(),
            _UNKNOWN,
            positions,
        )
        batch["before"] = self.top - prev_keys if descending else prev_keys
        return batch

    def _with_chains(
        self, batch: np.ndarray, open_key: int, descending: bool
    ) -> np.ndarray:
        """Merge in induced suffixes with keys below `open_key`. They sort within this batch and bypass the queue."""
        inducers = [_inducer_mask(batch, 0, open_key)]
        offset = len(batch)
        layers = [batch["position"].take(inducers[0]).astype(np.int64) - 1]
        while len(positions := layers[-1]):
            prev_keys = self.keys[positions - 1]
            prev_keys = self.top - prev_keys if descending else prev_keys
            (ranks,) = (
                (prev_keys & 1 == 0) & (prev_keys < open_key) & (positions > 0)
            ).nonzero()
            inducers.append(offset + ranks)
            layers.append(positions[ranks] - 1)
            offset += len(positions)
        if offset == len(batch):
            return batch

        induced = self._suffixes_at(np.concatenate(layers))
        inducer = np.concatenate(inducers)
        induced = self._mirrored(induced) if descending else induced
        merged = np.frombuffer(b"".join([batch, induced]), SUFFIX_DTYPE)
        keys = induced["key"].astype(np.int64)
        slots = np.searchsorted(batch["key"], keys, "right")
        parents = np.maximum(inducer - len(batch), 0)
        # Sort by key, then by the inducer's rank. Remaining ties are broken further up the induction chain.
        order = _prefix_doubling_order(
            keys << 32
            | np.where(inducer < len(batch), 2 * inducer + 1, 2 * slots[parents]),
            parents,
        )
        return merged.take(
            np.insert(np.arange(len(batch)), slots[order], len(batch) + order)
        )

    def _fill_seams(
        self, batch: np.ndarray, prev_pos: int | None, max_lcp: int
    ) -> None:
        """Fill in the missing LCP values of adjacent suffixes that were not enqueued together."""
        keys = batch["key"].copy()
        lcp = batch["lcp"]
        positions = batch["position"]
        same_symbol = keys[1:] >> 1 == keys[:-1] >> 1
        missing = np.flatnonzero(
            ((keys[1:] != keys[:-1]) | (lcp[1:] == _UNKNOWN)) & same_symbol
        )
        lcp[1:] *= same_symbol
        lcp[missing + 1] = self._common_prefix(
            positions[missing], positions[missing + 1], np.full(len(missing), max_lcp)
        )
        lcp[:1] = (
            0
            if prev_pos is None
            else self._common_prefix(
                np.array([prev_pos]), positions[:1], np.array([max_lcp])
            )
        )

    def _common_prefix(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Compute pairwise LCPs up to `limit`, one machine word at a time, or several when few pairs remain."""
        keys_per_word = 8 // self.keys.itemsize
        lcp = self._common_in_word(left, right).astype(np.int32)
        active, depth = (
            np.flatnonzero((lcp == keys_per_word) & (limit > keys_per_word)),
            keys_per_word,
        )
        while len(active):
            offsets = (
                depth
                + keys_per_word
                * np.arange(min(_COMPARISONS_PER_BATCH // len(active) + 1, 32))[:, None]
            )
            positions = (
                np.minimum(starts[active] + offsets, len(self.keys) - 1)
                for starts in (left, right)
            )
            word_lcp = self._common_in_word(*positions)
            depth += keys_per_word * len(offsets)
            lcp[active] = match_lengths = np.where(
                word_lcp < keys_per_word, offsets + word_lcp, depth
            ).min(axis=0)
            active = active.compress((match_lengths == depth) & (limit[active] > depth))
        return np.minimum(lcp, limit)

    def _common_in_word(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        symbol_mask = np.full(8 // self.keys.itemsize, -2, self.keys.dtype).view(
            np.uint64
        )[0]
        diff_bits = (self._word_at(left) ^ self._word_at(right)) & symbol_mask
        return np.bitwise_count((diff_bits - np.uint64(1)) & ~diff_bits) // (
            8 * self.keys.itemsize
        )

    def _word_at(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions.astype(np.int64) * (8 * self.keys.itemsize)
        index = bit_offsets >> 6
        shift = (bit_offsets & 63).view(np.uint64)
        return (
            self.words.take(index) >> shift | self.words[1:].take(index) << 64 - shift
        )

    def _bucket_bounds(self) -> np.ndarray:
        """Range-partition the keys into buckets of at most about one batch. Each frequent key gets its own bucket."""
        counts = self.spill.zeros(self.top + 1, np.int64)
        for block in self.spill.blocks(len(self.keys)):
            np.add.at(counts, self.keys[block], 1)
        bucket_size = min(
            max(len(self.keys) // _BUCKETS, _SMALL_BUCKET), self.spill.batch
        )
        boundaries = [np.array([0, len(counts)])]
        prev_total = 0
        for block in self.spill.blocks(len(counts)):
            totals = prev_total + np.cumsum(counts[block])
            frequent_keys = block.start + np.flatnonzero(
                counts[block] > bucket_size // 4
            )
            end_keys = block.start + np.flatnonzero(
                np.diff(totals // bucket_size, prepend=prev_total // bucket_size)
            )
            boundaries += [frequent_keys, frequent_keys + 1, end_keys + 1]
            prev_total = totals[-1]
        return np.unique(np.concatenate(boundaries)).astype(np.int32)


def _suffix_keys(text: np.ndarray, max_key: int, spill: SpillConfig) -> np.ndarray:
    """Return the key of each suffix, zero-padded so that a full machine word can be read at the last position."""
    keys = spill.zeros(
        len(text) // 4 * 4 + 8, np.int16 if max_key < (1 << 15) - 1 else np.int32
    )
    keys[len(text) - 1] = 1
    for block in reversed(spill.blocks(len(text) - 1)):
        symbols = text[block]
        next_symbols = text[block.start + 1 : block.stop + 1]
        is_s = np.append(symbols < next_symbols, keys[block.stop] & 1 == 1)
        # Every position in a run of equal symbols has the same suffix type as the last one.
        ties = np.flatnonzero(symbols == next_symbols)
        run_ends = ties[np.diff(ties, append=-1) != 1] + 1
        is_s[ties] = is_s[run_ends[np.searchsorted(run_ends, ties)]]
        keys[block] = 2 * symbols.astype(keys.dtype) + is_s[:-1]
    return keys


def _inducer_mask(batch: np.ndarray, low: int, high: int) -> np.ndarray:
    """Return the indices of the suffixes that induce a suffix with a key in `[low, high)`."""
    prev_keys = batch["before"].copy()
    return np.flatnonzero(
        (prev_keys & 1 == 0)
        & (prev_keys >= low)
        & (prev_keys < high)
        & (batch["position"] > 0)
    )


def _reverse(batches: Iterable[np.ndarray], spill: SpillConfig) -> Suffixes:
    """Yield the suffixes in reverse order, shifting LCP values so that each still refers to the previous suffix."""
    carry_lcp = 0
    for batch in spill.backwards(batch for batch in batches if len(batch)):
        reversed_batch = batch.take(np.arange(len(batch) - 1, -1, -1))
        reversed_batch["lcp"][0], reversed_batch["lcp"][1:], carry_lcp = (
            carry_lcp,
            batch["lcp"][:0:-1],
            batch["lcp"][0],
        )
        yield reversed_batch


def _suffixes_of_permutation(text: np.ndarray, spill: SpillConfig) -> Suffixes:
    positions = spill.zeros(len(text), np.int32)
    for block in spill.blocks(len(text)):
        positions[text[block]] = np.arange(block.start, block.stop)
    for block in spill.blocks(len(text)):
        batch = np.zeros(block.stop - block.start, SUFFIX_DTYPE)
        batch["position"] = positions[block]
        yield batch


def _prefix_doubling_order(values: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Argsort `values`, using prefix doubling to break ties by the rank of each entry's parent."""
    rank = np.sort(values).searchsorted(values)
    while len(tied := np.flatnonzero(np.bincount(rank).take(rank) > 1)):
        pairs = rank[tied] << 32 | rank[parents[tied]]
        sorted_pairs = np.sort(pairs)
        rank[tied] += sorted_pairs.searchsorted(pairs) - sorted_pairs.searchsorted(
            rank[tied] << 32
        )
        parents[tied] = parents[parents[tied]]
    return stable_argsort(rank)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries over non-empty ranges using a sparse table."""
    levels = np.frexp(stops - starts)[1].astype(np.int64) - 1
    table = np.empty(
        (levels.max(initial=0) + 1, len(values)), np.min_scalar_type(values.max())
    )
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    offsets = levels * len(values)
    return np.minimum(
        table.take(offsets + starts), table.take(offsets + stops - (1 << levels))
    ).astype(np.int32)
