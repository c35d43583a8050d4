"""Suffix automaton over sequences of words, for matching statistics."""

from __future__ import annotations


class SuffixAutomaton:
    """Accepts every run of consecutive words of the sequences added so far."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, moves: dict, length: int, link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, p: int, word, q: int) -> int:
        """State for the runs of q that are one word longer than those of p."""
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._state(dict(self.next[q]), self.length[p] + 1, self.link[q])
        self.link[q] = copy
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = copy
            p = self.link[p]
        return copy

    def add(self, words) -> None:
        """Add one sequence; runs don't reach from one sequence into another."""
        last = 0
        for word in words:
            known = self.next[last].get(word)
            if known is not None:
                last = self._split(last, word, known)
                continue
            new, p = self._state({}, self.length[last] + 1, 0), last
            while p >= 0 and word not in self.next[p]:
                self.next[p][word] = new
                p = self.link[p]
            if p >= 0:
                self.link[new] = self._split(p, word, self.next[p][word])
            last = new

    def matches(self, words) -> list[int]:
        """For each word, how many words that end there form a known run."""
        at, length, found = 0, 0, []
        for word in words:
            while at and word not in self.next[at]:
                at = self.link[at]
                length = self.length[at]
            to = self.next[at].get(word)
            at, length = (to, length + 1) if to is not None else (0, 0)
            found.append(length)
        return found
