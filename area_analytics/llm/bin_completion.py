"""Bin packing by bin completion, on counts of items by length.

Items of one length are interchangeable, so a problem is a table of at most ``capacity``
counts however many items there are, and a solution is a list of fillings, each with the
number of bins filled that way.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

Filling = tuple[int, ...]
Packing = list[tuple[Filling, int]]


def pack_counts(counts: dict[int, int], capacity: int, max_nodes: int | None = None) -> Packing:
    """Fills as few bins as it can with ``counts[length]`` items of each length.

    The best-fit-decreasing packing is the first incumbent. If it needs more bins than a
    lower bound, bins are filled as full as possible around the longest items. If that isn't
    enough either, a branch-and-bound search takes the longest item left, tries every
    undominated filling around it (least waste first, in as many bins as the counts allow
    and then in fewer), and packs the rest by best fit: a better packing becomes the
    incumbent. Fillings whose waste leaves no room for a better packing are cut. A search
    that ends by itself has proved its incumbent the best there is. It looks at
    ``max_nodes`` nodes at most, by default 1,000 and one for each length, and keeps the
    incumbent then.
    """
    counts = {length: n for length, n in counts.items() if n > 0}
    total = sum(length * n for length, n in counts.items())
    bound = fewest_possible(counts, capacity)
    best = best_fit_decreasing(counts, capacity)
    for by_amount in (False, True):
        if _bins(best) > bound:
            best = min(best, fill_evenly(counts, capacity, by_amount), key=_bins)
    best_bins = _bins(best)

    # The nodes from the root to the one at hand: what is left there, what is packed, its
    # waste, and the fillings to try next.
    path = [(counts, [], 0, _options(counts, capacity))]
    for _ in range(1000 + len(counts) if max_nodes is None else max_nodes):
        if best_bins <= bound or not path:
            break
        left, done, waste, options = path[-1]
        spare = (best_bins - 1) * capacity - total - waste
        filling, times = next(options, ((), 0))
        # Later fillings waste no less than this one.
        if not times or capacity - sum(filling) > spare:
            path.pop()
            continue
        added = times * (capacity - sum(filling))
        if added > spare or dominated(filling, capacity, left):
            continue
        left, done, waste = _without(left, filling, times), [*done, (filling, times)], waste + added
        packed = best_fit_decreasing(left, capacity)
        if _bins(done) + _bins(packed) < best_bins:
            best = [*done, *packed]
            best_bins = _bins(best)
        if left:
            path.append((left, done, waste, _options(left, capacity)))
    return best


def _options(counts: dict[int, int], capacity: int) -> Iterator[tuple[Filling, int]]:
    """Each filling around the longest item, in as many bins as possible and then in fewer."""
    for filling in fillings_around(max(counts), counts, capacity):
        for times in range(_most_bins(counts, filling), 0, -1):
            yield filling, times


def fewest_possible(counts: dict[int, int], capacity: int) -> int:
    """A lower bound for the bins: by total length, and by how many long items share one.

    For each k, an item counts as many k-th parts of a bin as (k + 1)-th parts fit into it,
    which never makes a filling longer than its bin.
    """
    bound = -(-sum(length * n for length, n in counts.items()) // capacity)
    for k in range(1, 51):
        parts = 0
        for length, n in counts.items():
            whole, rest = divmod((k + 1) * length, capacity)
            parts += n * (whole * capacity if rest else k * length)
        bound = max(bound, -(-parts // (k * capacity)))
    return bound


def _most_bins(counts: dict[int, int], filling: Filling) -> int:
    """How many bins can be filled this way."""
    return min(counts[length] // n for length, n in Counter(filling).items())


def _without(counts: dict[int, int], filling: Filling, times: int) -> dict[int, int]:
    """What is left when ``times`` bins are filled this way."""
    need = Counter(filling)
    rest = {length: n - times * need[length] for length, n in counts.items()}
    return {length: n for length, n in rest.items() if n}


def _reached(sums: int, length: int, most: int, room: int) -> int:
    """The sums, as bits of a number, that up to ``most`` more items of a length make of ``sums``."""
    step = 1
    while most > 0:
        taken = min(step, most)
        sums |= sums << (taken * length) & (1 << (room + 1)) - 1
        most -= taken
        step *= 2
    return sums


def fill_evenly(counts: dict[int, int], capacity: int, by_amount: bool) -> Packing:
    """Fills one kind of bin after the other, each as full as the items left allow.

    Each holds the longest item left, as often as an even spread over the bins still needed
    asks for. The others are the longest that fill the bin or, ``by_amount``, those that
    take the most room in total, so that none is left over without others to go with it.
    """
    packing: Packing = []
    total = sum(length * n for length, n in counts.items())
    while counts:
        length = max(counts)
        share = min(-(-counts[length] // -(-total // capacity)), capacity // length)
        filling = fullest(counts, capacity, (length,) * share, by_amount)
        times = _most_bins(counts, filling)
        counts = _without(counts, filling, times)
        packing.append((filling, times))
        total -= times * sum(filling)
    return packing


def fullest(counts: dict[int, int], capacity: int, start: Filling, by_amount: bool = False) -> Filling:
    """``start`` and the items that leave the least room beside it.

    Long items are preferred or, ``by_amount``, lengths that take the most room in total. The sums
    that can be reached with the lengths before each one are the bits of a number.
    """
    room = capacity - sum(start)
    reached, sums = 1, []
    fitting = [length for length in counts if length <= room]
    for length in sorted(fitting, key=lambda length: (counts[length] * length if by_amount else 0, length)):
        most = min(counts[length] - start.count(length), room // length)
        sums.append((length, most, reached))
        reached = _reached(reached, length, most, room)
    left = reached.bit_length() - 1
    filling = start
    for length, most, before in reversed(sums):
        for n in range(min(most, left // length), -1, -1):
            if before >> (left - n * length) & 1:
                filling += (length,) * n
                left -= n * length
                break
    return filling


def _bins(packing: Packing) -> int:
    return sum(times for _, times in packing)


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> Packing:
    """Puts each item, longest first, into the fullest bin that has room for it."""
    by_room: dict[int, list[list]] = defaultdict(list)
    rooms: list[int] = []

    def put(filling: Filling, times: int) -> None:
        room = capacity - sum(filling)
        if not by_room[room]:
            insort(rooms, room)
        by_room[room].append([filling, times])

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = capacity // length
                if left >= each:
                    put((length,) * each, left // each)
                if left % each:
                    put((length,) * (left % each), 1)
                break
            room = rooms[at]
            filling, times = by_room[room].pop()
            if not by_room[room]:
                rooms.pop(at)
            # More of these items fit the same bins, which stay the fullest with room.
            each = min(room // length, left)
            taken = min(times, left // each)
            if taken < times:
                put(filling, times - taken)
            put(filling + (length,) * each, taken)
            left -= taken * each
    return [(filling, times) for classes in by_room.values() for filling, times in classes]


def fillings_around(item: int, counts: dict[int, int], capacity: int) -> Iterator[Filling]:
    """All fillings with an item of length ``item``, least waste first."""
    room = capacity - item
    # Each length that fits, its items, and the sums reached with it and the lengths before it.
    sums, reached = [], 1
    for length in sorted(length for length in counts if length <= room):
        most = min(counts[length] - (length == item), room // length)
        reached = _reached(reached, length, most, room)
        sums.append((length, most, reached))
    for total in range(reached.bit_length() - 1, -1, -1):
        if reached >> total & 1:
            for others in _summing_to(total, sums, len(sums)):
                yield item, *others


def _summing_to(total: int, sums: list[tuple[int, int, int]], upto: int) -> Iterator[Filling]:
    """Every choice among the first ``upto`` lengths with this sum, long items first."""
    if not total:
        yield ()
        return
    for at in range(upto - 1, -1, -1):
        length, most, reached = sums[at]
        if not reached >> total & 1:
            return
        before = sums[at - 1][2] if at else 1
        for n in range(min(most, total // length), 0, -1):
            if before >> (total - n * length) & 1:
                for others in _summing_to(total - n * length, sums, at):
                    yield (length,) * n + others


def dominated(filling: Filling, capacity: int, counts: dict[int, int]) -> bool:
    """Whether an item left outside fits better than some beside the first one, or than none.

    It does if the bin then is fuller, or as full with fewer items. Swapping the two never
    costs a bin, so there is no need to try such a filling.
    """
    waste, used = capacity - sum(filling), Counter(filling)
    # The sums of at most one and of several of the other items.
    few, several = 1, 0
    for length in filling[1:]:
        several |= (several | few & ~1) << length
        few |= 1 << length
    for length, n in counts.items():
        if n > used[length]:
            least = max(length - waste, 0)
            # Sums from ``least`` up to the length itself, which one item of that length equals.
            shorter = (1 << (length - least)) - 1
            if several >> least & (shorter << 1 | 1) or few >> least & shorter:
                return True
    return False
