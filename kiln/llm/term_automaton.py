"""Lexicon terms in any spelling that is a few typing errors away, and stems with any
ending.

The lexicon is a trie. A state is a set of places in the trie, each with the
errors made on the way there: the Levenshtein automata of all terms, run through
the trie at once. States and moves are worked out when a word first needs them, so
that a word costs one look-up a letter and most words end after a few.
"""

from __future__ import annotations

from collections.abc import Sequence

# Ends a stem, which stands for all longer words that start with it.
ANY_ENDING = "*"


def allowed_errors(term: str) -> int:
    """One error for each five letters: short terms and stems must be spelt right."""
    return 0 if term.endswith(ANY_ENDING) else len(term) // 5


class TermAutomaton:
    """Finds the term that a word spells, with its errors: letters left out, added,
    replaced or swapped with the next one."""

    def __init__(self, terms: Sequence[str]):
        self.terms = list(dict.fromkeys(t for t in terms if t))
        self.children: list[dict[str, int]] = [{}]
        self.term_at: list[int | None] = [None]
        self.most_errors = [0]  # of the terms below each place
        self.ending: dict[int, int] = {}  # the place after a stem, and after any ending of it
        for i, term in enumerate(self.terms):
            node = 0
            for letter in term.removesuffix(ANY_ENDING):
                self.most_errors[node] = max(self.most_errors[node], allowed_errors(term))
                if letter not in self.children[node]:
                    self.children[node][letter] = self._new_place()
                node = self.children[node][letter]
            self.most_errors[node] = max(self.most_errors[node], allowed_errors(term))
            if term.endswith(ANY_ENDING):
                node = self.ending.setdefault(node, self._new_place())
                self.ending[node] = node
            self.term_at[node] = i
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.found: list[tuple[int, int] | None] = []
        self.nowhere = self._number({})
        self.start = self._number({(0, ""): 0})

    def _new_place(self) -> int:
        self.children.append({})
        self.term_at.append(None)
        self.most_errors.append(0)
        return len(self.children) - 1

    def match(self, word: str) -> tuple[int, int] | None:
        """Errors and number of the term that ``word`` comes closest to, or None."""
        state = self.start
        for letter in word:
            move = self.moves[state].get(letter)
            if move is None:
                move = self.moves[state][letter] = self._number(self._read(self.states[state], letter))
            if move == self.nowhere:
                return None
            state = move
        return self.found[state]

    def _read(self, state: frozenset, letter: str) -> dict[tuple[int, str], int]:
        """Places after one more letter. A place is a node and, in the middle of two
        swapped letters, the one still to come."""
        places: dict[tuple[int, str], int] = {}

        def reach(node: int, awaited: str, errors: int) -> None:
            if errors <= self.most_errors[node] and errors < places.get((node, awaited), errors + 1):
                places[node, awaited] = errors

        for (node, awaited), errors in state:
            if awaited:
                if letter == awaited:
                    reach(node, "", errors)
                continue
            if node in self.ending:
                reach(self.ending[node], "", errors)
            reach(node, "", errors + 1)  # a letter too many
            for other, child in self.children[node].items():
                reach(child, "", errors + (other != letter))
                if other != letter and letter in self.children[child]:
                    reach(self.children[child][letter], other, errors + 1)
        return places

    def _number(self, places: dict[tuple[int, str], int]) -> int:
        """The state of these places and those that letters left out lead to."""
        places, open_ = dict(places), list(places)
        while open_:
            node, awaited = open_.pop()
            if awaited:
                continue
            errors = places[node, ""] + 1
            for child in self.children[node].values():
                if errors <= self.most_errors[child] and errors < places.get((child, ""), errors + 1):
                    places[child, ""] = errors
                    open_.append((child, ""))
        state = frozenset(places.items())
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            ends = [(errors, self.term_at[node]) for (node, awaited), errors in state if not awaited and self.term_at[node] is not None]
            self.found.append(min((e for e in ends if e[0] <= allowed_errors(self.terms[e[1]])), default=None))
        return self.numbers[state]
