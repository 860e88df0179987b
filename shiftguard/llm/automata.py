"""Learn the format of a set of ASCII strings as a probabilistic automaton (ALERGIA; Carrasco and Oncina, 1994).

The examples are inserted into a prefix tree. Starting from the root, each state is merged into an earlier one if
the transition and termination frequencies of both states and all their descendants do not differ significantly.
Edges are labeled with character classes so that random parts of a string still have enough samples; states also
count individual characters, which preserves fixed prefixes.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

_END_SYMBOL = ""
_ALPHABET = [chr(code) for code in range(128)]
_CHAR_CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
)
_CHAR_TO_CLASS = {
    char: next((char_class for char_class in _CHAR_CLASSES if char in char_class), char)
    for char in _ALPHABET
}
_UNSEEN_WEIGHT = 0.01


@dataclass(eq=False)
class _State:
    """A prefix tree state. If only one example reaches it, the suffix is kept unexpanded in ``tail`` to save states."""

    visits: int = 0
    moves: Counter[str] = field(default_factory=Counter)
    letters: Counter[str] = field(default_factory=Counter)
    edges: dict[str, _State] = field(default_factory=dict)
    tail: tuple[str, int] | None = None

    def count_move(self, example: str, position: int) -> _State | None:
        """Count the transition of ``example`` at ``position``, and return the next state if it already existed."""
        if position == len(example):
            self.moves[_END_SYMBOL] += 1
            return None
        symbol = _CHAR_TO_CLASS[example[position]]
        self.moves[symbol] += 1
        self.letters[example[position]] += 1
        if symbol in self.edges:
            return self.edges[symbol]
        self.edges[symbol] = _State(1, tail=(example, position + 1))
        return None

    def opened(self) -> _State:
        """Expand the first transition of ``tail``, if there is one, and return this state."""
        if self.tail:
            self.count_move(*self.tail)
            self.tail = None
        return self


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton: per state, each character's (log probability, next state) and the end log probability."""

    steps: list[dict[str, tuple[float, int]]]
    endings: list[float]

    def log_likelihood(self, text: str) -> float:
        """Return the natural log of the probability that the automaton generates exactly this ASCII text."""
        total, state = 0.0, 0
        for char in text:
            log_probability, state = self.steps[state][char]
            total += log_probability
        return total + self.endings[state]


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state, position = root, 0
        while state:
            state.opened().visits += 1
            state = state.count_move(example, position)
            position = position + 1
    return root


def _are_compatible(target: _State, candidate: _State, tolerance: float) -> bool:
    """Apply Hoeffding's test to the two states and to every pair of descendants reached by the same symbols."""
    pairs = [(target, candidate)]
    while pairs:
        left, right = pairs.pop()
        bound = tolerance * (left.visits**-0.5 + right.visits**-0.5)
        if bound >= 1:
            continue
        symbols = left.opened().moves.keys() | right.opened().moves.keys()
        if any(
            abs(left.moves[symbol] / left.visits - right.moves[symbol] / right.visits)
            > bound
            for symbol in symbols
        ):
            return False
        pairs += [
            (left.edges[symbol], child)
            for symbol, child in right.edges.items()
            if symbol in left.edges
        ]
    return True


def _merge_states(target_root: _State, source_root: _State) -> None:
    pairs = [(target_root, source_root)]
    while pairs:
        target, source = map(_State.opened, pairs.pop())
        target.visits += source.visits
        target.moves.update(source.moves)
        target.letters.update(source.letters)
        for symbol, child in source.edges.items():
            if target.edges.setdefault(symbol, child) is not child:
                pairs.append((target.edges[symbol], child))


def _build_smoothed_automaton(states: list[_State]) -> Automaton:
    """Convert counts to smoothed log probabilities. Unseen transitions become low-probability self-loops."""
    state_ids = {state: state_id for state_id, state in enumerate(states)}
    n_symbols = len(set(_CHAR_TO_CLASS.values())) + 1

    def symbol_log_prob(state: _State, symbol: str) -> float:
        return math.log(
            (state.moves[symbol] + _UNSEEN_WEIGHT)
            / (state.visits + _UNSEEN_WEIGHT * n_symbols)
        )

    def build_transition(state: _State, char: str) -> tuple[float, int]:
        symbol = _CHAR_TO_CLASS[char]
        within_class_prob = (state.letters[char] + 0.5) / (
            state.moves[symbol] + 0.5 * len(symbol)
        )
        return (
            symbol_log_prob(state, symbol) + math.log(within_class_prob),
            state_ids[state.edges.get(symbol, state)],
        )

    transitions = [
        {char: build_transition(state, char) for char in _ALPHABET} for state in states
    ]
    return Automaton(
        transitions, [symbol_log_prob(state, _END_SYMBOL) for state in states]
    )


def infer_automaton(examples: Iterable[str], significance: float = 0.05) -> Automaton:
    """Infer an automaton from ``examples``. A lower ``significance`` merges more states."""
    tolerance = math.sqrt(math.log(2 / significance) / 2)
    states = [_build_prefix_tree(examples)]
    while frontier := [
        (state, symbol)
        for state in states
        for symbol, child in state.edges.items()
        if child not in states
    ]:
        parent, symbol = max(frontier, key=lambda edge: edge[0].moves[edge[1]])
        candidate = parent.edges[symbol].opened()
        match = next(
            (state for state in states if _are_compatible(state, candidate, tolerance)),
            None,
        )
        if match is None:
            states.append(candidate)
        else:
            parent.edges[symbol] = match
            _merge_states(match, candidate)
    return _build_smoothed_automaton(states)
