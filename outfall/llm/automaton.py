"""Fuzzy matching of words against a lexicon by edit distance."""

from collections.abc import Sequence

STEM_MARK = "*"
"""Trailing wildcard that makes a term match any word that starts with it."""

Match = tuple[int, int]
"""The edit distance and the term's index in the lexicon."""

_STATE_CACHE_SIZE = 40_000


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance: 0 below five characters to avoid false positives, 1 below nine, else 2."""
    length = len(term.removesuffix(STEM_MARK))
    return 0 if length < 5 else 1 if length < 9 else 2


class LexiconAutomaton:
    """The intersection of a Levenshtein automaton with the trie of a lexicon.

    A state is the set of trie nodes reachable from the input so far, each with its minimum edit distance.
    DFA states are built lazily and cached, so matching soon costs one lookup per character regardless of
    lexicon size, and stops early once no node is reachable. With ``exact``, no edits are allowed.
    """

    def __init__(self, terms: Sequence[str], exact: bool = False):
        self._children: list[dict[str, int]] = [{}]
        self._budgets, self._endings = [0], [[]]
        self._letters = set("".join(terms))
        for term_index, term in enumerate(terms):
            self._insert(term_index, term, 0 if exact else allowed_edits(term))
        self._forget_states()

    def match(self, word: str) -> Match | None:
        """Return the closest match within its term's edit limit, or ``None``. Ties are broken by lexicon order."""
        if len(self._states) > _STATE_CACHE_SIZE:
            self._forget_states()
        matches, state_id = [], self._start
        nodes, transitions, prefix_match, word_match = self._states[state_id]
        for char in word:
            char = char if char in self._letters else ""
            if (state_id := transitions.get(char)) is None:
                state_id = transitions[char] = self._state(self._read(nodes, char))
            nodes, transitions, prefix_match, word_match = self._states[state_id]
            if state_id == self._dead:
                break
            if prefix_match:
                matches.append(prefix_match)
        if word_match:
            matches.append(word_match)
        return min(matches) if matches else None

    def _forget_states(self) -> None:
        self._numbers: dict[frozenset, int] = {}
        self._states: list[
            tuple[dict[int, int], dict[str, int], Match | None, Match | None]
        ] = []
        self._dead, self._start = self._state({}), self._state({0: 0})

    def _insert(self, term_index: int, term: str, max_edits: int) -> None:
        node = 0
        self._budgets[0] = max(self._budgets[0], max_edits)
        for char in term.removesuffix(STEM_MARK):
            node = self._children[node].setdefault(char, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._budgets.append(0)
                self._endings.append([])
            self._budgets[node] = max(self._budgets[node], max_edits)
        self._endings[node].append((term_index, max_edits, term.endswith(STEM_MARK)))

    def _read(self, nodes: dict[int, int], char: str) -> dict[int, int]:
        """Return the nodes reached by consuming a character as an insertion, a match or a substitution."""
        next_nodes = {node: edits + 1 for node, edits in nodes.items()}
        for node, edits in nodes.items():
            for expected, child in self._children[node].items():
                next_nodes[child] = min(
                    edits + (expected != char), next_nodes.get(child, edits + 1)
                )
        return next_nodes

    def _state(self, candidate_nodes: dict[int, int]) -> int:
        """Add nodes reachable by deletions, prune those over their edit limit, and return the cached state's id."""
        nodes, stack = {}, list(candidate_nodes.items())
        while stack:
            node, edits = stack.pop()
            if edits < nodes.get(node, self._budgets[node] + 1):
                nodes[node] = edits
                stack.extend(
                    (child, edits + 1) for child in self._children[node].values()
                )
        state_id = self._numbers.setdefault(frozenset(nodes.items()), len(self._states))
        if state_id == len(self._states):
            matches = [
                ((edits, term_index), is_stem)
                for node, edits in nodes.items()
                for term_index, max_edits, is_stem in self._endings[node]
                if edits <= max_edits
            ]
            prefix_match = min(
                (match for match, is_stem in matches if is_stem), default=None
            )
            self._states.append(
                (
                    nodes,
                    {},
                    prefix_match,
                    min((match for match, _ in matches), default=None),
                )
            )
        return state_id
