"""A word-level suffix automaton (Blumer et al., 1985) for one reference shard of bounded size."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognises every word-level substring of a set of passages and tracks the first document containing it.

    Passages are ``(doc_id, words)`` pairs in ascending ``doc_id`` order. Each state represents the substrings
    that share the same end positions: ``_longest`` holds their maximum length, ``_links`` the suffix link and
    ``_first_owners`` the id of the first document containing them.
    """

    def __init__(self, passages: Iterable[tuple[int, Sequence[Hashable]]]):
        self._edges: list[dict[Hashable, int]] = [{}]
        self._longest = [0]
        self._links = [-1]
        self._first_owners = [None]
        vocabulary, state = {}, 0
        for doc_id, words in passages:
            # None acts as a separator, so matches cannot cross passage boundaries.
            for word in [*words, None]:
                state = self._extend(state, vocabulary.setdefault(word, word), doc_id)

    def matching_statistics(
        self, words: Iterable[Hashable], max_length: int
    ) -> Iterator[tuple[int, int | None]]:
        """Yield ``(length, first_doc_id)`` for the longest match ending at each word, capped at ``max_length``."""
        edges = self._edges
        longest = self._longest
        links = self._links
        state = length = 0
        for word in words:
            while state and word not in edges[state]:
                state = links[state]
                length = longest[state]
            if word in edges[state]:
                state = edges[state][word]
                if length < max_length:
                    length += 1
                elif longest[links[state]] == max_length:
                    state = links[state]
            yield length, self._first_owners[state]

    def _extend(self, last_state: int, word: Hashable, doc_id: int) -> int:
        edges = self._edges
        longest = self._longest
        links = self._links
        new_state = self._add_state({}, longest[last_state] + 1, 0, doc_id)
        state = last_state
        while state >= 0 and word not in edges[state]:
            edges[state][word] = new_state
            state = links[state]
        if state < 0:
            return new_state
        target = links[new_state] = edges[state][word]
        if longest[target] > longest[state] + 1:
            clone = self._add_state(
                edges[target].copy(),
                longest[state] + 1,
                links[target],
                self._first_owners[target],
            )
            links[target] = links[new_state] = clone
            while state >= 0 and edges[state][word] == target:
                edges[state][word] = clone
                state = links[state]
        return new_state

    def _add_state(
        self,
        edges: dict[Hashable, int],
        longest: int,
        suffix_link: int,
        first_doc_id: int,
    ) -> int:
        self._edges.append(edges)
        self._longest.append(longest)
        self._links.append(suffix_link)
        self._first_owners.append(first_doc_id)
        return len(self._edges) - 1
