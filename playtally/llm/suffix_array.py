"""Non-recursive suffix array construction by Lyndon prefix grouping (GSACA).

Implements Baier, "Linear-time suffix sorting - a new approach for suffix array construction", 2016.
Suffixes are initially grouped by their first byte. Phase 1 processes the groups in descending
order. Each member points to its previous smaller suffix, whose prefix is extended by the member's
prefix, moving that suffix to a new group directly after its old one. Afterwards, each group holds
the suffixes that share the same longest Lyndon prefix. Phase 2 processes the groups in ascending
order and sorts each by the suffixes that follow that prefix, which are smaller and therefore
already ranked.

Multiple texts are sorted in one batch: each step processes the next group of every text. Every
position is visited once per phase, and the members in a step are ordered by integer sorting, as in
Bertram, Ellert and Fischer, "Lyndon words accelerate suffix sorting", 2021.
"""

import numpy as np

from playtally.llm.arrays import find_equal_runs, concat_ranges, runs_from_breaks


class _SuffixGroups:
    """Suffix groups in their final relative order, each identified by its first slot."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray) -> None:
        offsets = np.arange(len(data), dtype=np.int32)
        keys = (
            np.arange(len(bounds) - 1).repeat(np.diff(bounds)) << 8 | data
        ) << 32 | offsets
        keys.sort()
        starts, sizes = find_equal_runs(keys >> 32)
        self.suffix_at = keys.astype(np.int32)
        self.slot_of, self.group_of, self._end_of = (
            np.empty_like(offsets) for _ in range(3)
        )
        self.slot_of[self.suffix_at] = offsets
        self.group_of[self.suffix_at] = starts.repeat(sizes)
        self._end_of[starts] = starts + sizes

    def lift(self, suffixes: np.ndarray, repeat_counts: np.ndarray) -> None:
        """Move `suffixes` to new groups after their old ones, ordered by ascending `repeat_counts`."""
        keys = self.group_of[suffixes].astype(np.int64) << 32 | repeat_counts
        order = keys.argsort()
        suffixes, keys = suffixes[order], keys[order]
        starts, sizes = find_equal_runs(keys >> 32)
        old_groups = keys[starts] >> 32
        self._end_of[old_groups] = split_points = self._end_of[old_groups] - sizes
        target_slots = concat_ranges(split_points, sizes)

        # Swap non-moving suffixes in the target slots with moving ones before the split point.
        freed_slots = self.slot_of[suffixes]
        displaced = self.suffix_at[target_slots]
        self.slot_of[suffixes] = -1
        freed_slots = freed_slots[freed_slots < split_points.repeat(sizes)]
        displaced = displaced[self.slot_of[displaced] >= 0]
        self.suffix_at[freed_slots], self.slot_of[displaced] = displaced, freed_slots
        self.suffix_at[target_slots], self.slot_of[suffixes] = suffixes, target_slots

        starts, sizes = find_equal_runs(keys)
        new_groups = target_slots[starts]
        self.group_of[suffixes], self._end_of[new_groups] = (
            new_groups.repeat(sizes),
            new_groups + sizes,
        )


def suffix_arrays(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the suffix array of each text delimited by `bounds`, as offsets into `data`."""
    groups = _SuffixGroups(data, bounds)
    sentinel = len(data)
    (non_empty,) = np.diff(bounds).nonzero()
    lower_bounds = bounds[non_empty]
    upper_bounds = bounds[non_empty + 1]
    # Unprocessed suffixes form a doubly linked list, so a member's neighbours are its previous and
    # next smaller suffixes, unless they belong to the same group.
    prev_suffix = np.arange(-1, sentinel, dtype=np.int32)
    next_suffix = np.arange(1, sentinel + 2, dtype=np.int32)
    prev_suffix[lower_bounds] = next_suffix[upper_bounds - 1] = sentinel
    remaining_repeats = np.empty(sentinel, np.int32)
    slots_by_step = []

    while len(upper_bounds):
        group_starts = groups.group_of[groups.suffix_at[upper_bounds - 1]]
        slots = concat_ranges(group_starts, upper_bounds - group_starts)
        members = np.sort(groups.suffix_at[slots]).astype(np.intp)
        predecessors = prev_suffix[members]
        run_starts, repeat_counts = runs_from_breaks(predecessors[1:] != members[:-1])
        run_tails = run_starts + repeat_counts - 1
        parents = predecessors[run_starts].astype(np.intp)
        successors = next_suffix[members[run_tails]]
        next_suffix[parents], prev_suffix[successors] = successors, parents
        next_suffix[members] = successors.repeat(repeat_counts)
        remaining_repeats[members] = run_tails.repeat(repeat_counts) - np.arange(
            len(members)
        )
        has_parent = parents != sentinel
        groups.lift(parents[has_parent], repeat_counts[has_parent])
        slots_by_step.append(slots)
        has_more_groups = group_starts > lower_bounds
        lower_bounds = lower_bounds[has_more_groups]
        upper_bounds = group_starts[has_more_groups]

    # Suffixes with more consecutive repeats of the prefix sort later; the next suffix breaks ties.
    order = groups.suffix_at
    rank = np.full(sentinel + 1, -1, np.int32)
    remaining_repeats += groups.group_of
    for slots in reversed(slots_by_step):
        members = order[slots].astype(np.intp)
        keys = (remaining_repeats[members].astype(np.int64) << 32) + rank[
            next_suffix[members]
        ]
        order[slots] = members = members[keys.argsort()]
        rank[members] = slots
    return order
