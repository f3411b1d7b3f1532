"""Character-level probabilistic automata and their inference from example strings.

``infer_automaton`` implements ALERGIA (Carrasco and Oncina, 1994). It builds a prefix tree from the
examples and merges states whose suffix distributions a Hoeffding test cannot distinguish. The tree
branches on character classes so that random strings share enough paths for the test to have power,
but each state also counts individual characters. A fixed prefix therefore remains a chain of
states, while a random suffix becomes a loop.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np

END = ""

_CHAR_CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    string.ascii_uppercase,
)
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}

# With this many strings or fewer remaining, vectorized scoring is no longer worth the overhead.
_SMALL_SAMPLE_THRESHOLD = 32


class Alphabet:
    """Maps ``END`` and the given characters to ids starting at 1. Unknown characters map to 0."""

    def __init__(self, characters: Iterable[str]):
        self.symbols = sorted({END, *characters})
        code_points = [ord(symbol) for symbol in self.symbols[1:]]
        self._numbers = np.zeros(
            max(code_points, default=0) + 2, np.min_scalar_type(len(self))
        )
        self._numbers[code_points] = 2 + np.arange(len(code_points))

    def __len__(self) -> int:
        return len(self.symbols) + 1

    def number(self, symbol: str) -> int:
        """Return the id of a symbol in ``symbols``."""
        return 1 if symbol == END else int(self._numbers[ord(symbol)])

    def numbers(self, code_points: np.ndarray) -> np.ndarray:
        """Map arbitrary code points to symbol ids."""
        return self._numbers.take(code_points, mode="clip")

    def marks(self, symbols: Iterable[str]) -> np.ndarray:
        """Return a boolean mask, indexed by symbol id, that selects the given symbols."""
        return np.bincount(list(map(self.number, symbols)), minlength=len(self)) > 0


@dataclass(frozen=True)
class Automaton:
    """An automaton whose states map each character or ``END`` to (log-probability, next state)."""

    states: list[dict[str, tuple[float, int]]]

    @cached_property
    def alphabet(self) -> Alphabet:
        """The symbols that the automaton can emit."""
        return Alphabet(symbol for transitions in self.states for symbol in transitions)

    def log_likelihood(
        self, text: Iterable[str], state: int = 0, total: float = 0.0
    ) -> float:
        """Return ``total`` plus the log-probability of emitting exactly ``text`` from ``state``."""
        for symbol in (*text, END):
            if (transition := self.states[state].get(symbol)) is None:
                return -math.inf
            total = total + transition[0]
            state = transition[1]
        return total

    def log_likelihoods(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Compute ``log_likelihood`` for each span of code points, vectorized across spans."""
        log_probs, next_states = self._tables
        totals = np.zeros(len(starts))
        states = np.zeros(len(starts), int)
        active, pos = np.arange(len(starts)), starts
        while len(active) > _SMALL_SAMPLE_THRESHOLD:
            has_next = pos < ends[active]
            symbol_ids = self.alphabet.numbers(code_points.take(pos, mode="clip"))
            symbol_ids[~has_next] = self.alphabet.number(END)
            totals[active] += (step_log_probs := log_probs[states, symbol_ids])
            has_next &= step_log_probs > -np.inf
            active = active[has_next]
            pos = pos[has_next] + 1
            states = next_states[states, symbol_ids][has_next]
        for row, start, state in zip(active, pos, states):
            suffix = map(chr, code_points[start : ends[row]].tolist())
            totals[row] = self.log_likelihood(suffix, state, float(totals[row]))
        return totals

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        log_probs = np.full((len(self.states), len(self.alphabet)), -np.inf)
        next_states = np.zeros(log_probs.shape, int)
        for state, transitions in enumerate(self.states):
            symbol_ids = list(map(self.alphabet.number, transitions))
            log_probs[state, symbol_ids], next_states[state, symbol_ids] = zip(
                *transitions.values()
            )
        return log_probs, next_states


def infer_automaton(examples: Iterable[str], significance: float = 0.05) -> Automaton:
    """Infer an automaton from example strings. A smaller ``significance`` merges more states."""
    root = _State()
    for example in examples:
        root.add(example)
    tolerance = math.sqrt(math.log(2 / significance) / 2)

    state_ids = {root: 0}
    while frontier := [
        (s, key)
        for s in state_ids
        for key, child in s.next.items()
        if child not in state_ids
    ]:
        parent, key = max(frontier, key=lambda edge: edge[0].next[edge[1]].visits)
        state = parent.next[key]
        if compatible := [
            other for other in state_ids if other.is_compatible(state, tolerance)
        ]:
            parent.next[key] = min(compatible, key=state.distance)
            parent.next[key].absorb(state)
        else:
            state_ids[state] = len(state_ids)
    return Automaton([state.steps(state_ids) for state in state_ids])


def build_bigram_automaton(
    counts: Mapping[tuple[str, str], int], alphabet: str
) -> Automaton:
    """Build an automaton from bigram counts, using the previous character as the state.

    ``END`` marks both the start and the end of a string. Counts are smoothed with a unigram prior,
    so transitions from a rare character approach the unigram distribution.
    """
    symbols = [END, *alphabet]
    unigram_counts = [
        1 + sum(counts.get((prev, symbol), 0) for prev in symbols) for symbol in symbols
    ]
    prior = [len(symbols) * n / sum(unigram_counts) for n in unigram_counts]

    def build_transitions(prev: str) -> dict[str, tuple[float, int]]:
        smoothed = [
            counts.get((prev, symbol), 0) + n for symbol, n in zip(symbols, prior)
        ]
        return {
            s: (math.log(smoothed[state] / sum(smoothed)), state)
            for state, s in enumerate(symbols)
        }

    return Automaton([build_transitions(prev) for prev in symbols])


class _State:
    """A prefix tree node with counts per symbol and character class, and transitions by class.

    Branches with only one example are expanded lazily, so long examples need no extra memory.
    """

    def __init__(self, example: str | None = None, pos: int = 0):
        self.visits = 0
        self.symbols: Counter[str] = Counter()
        self.classes: Counter[str] = Counter()
        self._next: dict[str, _State] = {}
        self._folded = None if example is None else (example, pos)
        if example is not None:
            self._count(example[pos : pos + 1])

    @property
    def next(self) -> dict[str, _State]:
        if self._folded:
            (example, pos), self._folded = self._folded, None
            if pos < len(example):
                self._next[_CHAR_TO_CLASS.get(example[pos], example[pos])] = _State(
                    example, pos + 1
                )
        return self._next

    def add(self, example: str, start: int = 0) -> None:
        state = self
        for pos in range(start, len(example) + 1):
            children = state.next
            char_class = state._count(example[pos : pos + 1])
            if char_class not in children:
                if char_class != END:
                    children[char_class] = _State(example, pos + 1)
                return
            state = children[char_class]

    def _count(self, symbol: str) -> str:
        char_class = _CHAR_TO_CLASS.get(symbol, symbol)
        self.visits += 1
        self.symbols[symbol] += 1
        self.classes[char_class] += 1
        return char_class

    def distance(self, other: _State) -> float:
        """Return the maximum difference in relative frequency over all symbols and classes."""
        return max(
            abs(counts[key] / self.visits - other_counts[key] / other.visits)
            for counts, other_counts in (
                (self.symbols, other.symbols),
                (self.classes, other.classes),
            )
            for key in counts.keys() | other_counts.keys()
        )

    def is_compatible(self, subtree: _State, tolerance: float) -> bool:
        """Check whether an unmerged subtree is within the Hoeffding bound at every depth."""
        stack = [(self, subtree)]
        while stack:
            target, source = stack.pop()
            if target.distance(source) > tolerance * (
                target.visits**-0.5 + source.visits**-0.5
            ):
                return False
            # With too few visits, no difference can be significant here or in any descendant.
            if source.visits > tolerance**2:
                shared_keys = (key for key in source.next if key in target.next)
                stack += [(target.next[key], source.next[key]) for key in shared_keys]
        return True

    def absorb(self, subtree: _State) -> None:
        """Merge a subtree's counts into the corresponding states reachable from this state."""
        stack = [(self, subtree)]
        while stack:
            target, source = stack.pop()
            if source._folded:
                target.add(*source._folded)
                continue
            children = target.next
            target.visits += source.visits
            target.symbols.update(source.symbols)
            target.classes.update(source.classes)
            for key, child in source.next.items():
                if children.setdefault(key, child) is not child:
                    stack.append((children[key], child))

    def steps(self, state_ids: Mapping[_State, int]) -> dict[str, tuple[float, int]]:
        """Build this state's transitions, smoothed to allow any character of an observed class."""
        transitions = {}
        for char_class, child in self.next.items():
            for symbol in char_class:
                prob_in_class = (self.symbols[symbol] + 0.5) / (
                    self.classes[char_class] + len(char_class) / 2
                )
                prob = prob_in_class * self.classes[char_class] / self.visits
                transitions[symbol] = math.log(prob), state_ids[child]
        if self.symbols[END]:
            transitions[END] = math.log(self.symbols[END] / self.visits), 0
        return transitions
