"""K-way merge using a loser tree (Knuth, volume 3, section 5.4.1)."""

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

Item = TypeVar("Item")

_EXHAUSTED = object()


def merge(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs into one sorted iterator. The merge is stable: ties go to the earlier run.

    Only the head of each run is held in memory. Each internal node stores the loser of its
    comparison, so replacing the winner takes one comparison per tree level.
    """
    iterators = list(map(iter, runs))
    heads = [next(iterator, _EXHAUSTED) for iterator in iterators]
    n_leaves = len(iterators)
    losers = [0] * n_leaves

    def precedes(i: int, j: int) -> bool:
        if heads[i] is _EXHAUSTED or heads[j] is _EXHAUSTED:
            return heads[j] is _EXHAUSTED
        return heads[i] <= heads[j] if i < j else heads[i] < heads[j]

    def build_subtree(node: int) -> int:
        if node >= n_leaves:
            return node - n_leaves
        left = build_subtree(2 * node)
        right = build_subtree(2 * node + 1)
        winner, losers[node] = (left, right) if precedes(left, right) else (right, left)
        return winner

    if not n_leaves:
        return
    winner = build_subtree(1)
    while heads[winner] is not _EXHAUSTED:
        yield heads[winner]
        heads[winner] = next(iterators[winner], _EXHAUSTED)
        node = (winner + n_leaves) // 2
        while node:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
