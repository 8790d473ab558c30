"""Generalised suffix automaton, based on Blumer et al., "The smallest automaton recognizing the
subwords of a text" (1985)."""

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """Index of all substrings of a set of integer sequences, using space linear in their length.

    Each state represents substrings with the same end positions. State 0 is the empty substring.

    Attributes:
        moves: Transition table mapping each state and symbol to the next state.
        length: Length of each state's longest substring.
        link: Suffix links, each pointing to the longest suffix that has more end positions.
        repeated: Whether each state's substrings occur at least twice.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.length = [0]
        self.link = [-1]
        self.repeated = [True]
        for symbols in sequences:
            self._add(symbols)

    def _add(self, symbols: Iterable[int]) -> None:
        transitions = self.moves
        length = self.length
        link = self.link
        last = 0
        for symbol in symbols:
            if symbol in transitions[last]:
                last = self._revisit(last, symbol)
                continue
            state, last = last, len(transitions)
            transitions.append({})
            length.append(length[state] + 1)
            link.append(0)
            self.repeated.append(False)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = link[state]
            if state >= 0:
                link[last] = self._revisit(state, symbol)

    def _revisit(self, state: int, symbol: int) -> int:
        """Mark an existing substring as repeated and return its state.

        The state is cloned first if it also represents longer substrings.
        """
        transitions = self.moves
        length = self.length
        link = self.link
        target = transitions[state][symbol]
        if length[target] == length[state] + 1:
            self.repeated[target] = True
            return target
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        length.append(length[state] + 1)
        link.append(link[target])
        self.repeated.append(True)
        link[target] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = link[state]
        return clone

    def matches(
        self, symbols: Iterable[int], min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Compute matching statistics: the longest match ending at each position of `symbols`.

        Yields (exclusive end, length, state) for each match of at least `min_length` symbols.
        """
        transitions = self.moves
        length = self.length
        link = self.link
        state = match_length = 0
        for end, symbol in enumerate(symbols, 1):
            while state and symbol not in transitions[state]:
                state = link[state]
                match_length = length[state]
            state = transitions[state].get(symbol, 0)
            match_length = match_length + 1 if state else 0
            if match_length >= min_length:
                yield end, match_length, state

    def window_states(self, symbols: Iterable[int], window_size: int) -> Iterator[int]:
        """Yield the state of each sliding window over `symbols`, which must already be indexed."""
        state = 0
        for end, symbol in enumerate(symbols, 1):
            state = self.moves[state][symbol]
            while self.length[self.link[state]] >= window_size:
                state = self.link[state]
            if end >= window_size:
                yield state
