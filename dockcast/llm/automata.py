"""String format inference with probabilistic automata (ALERGIA; Carrasco and Oncina, 1994).

The automaton's symbols are character classes. All characters within a class are equally likely.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

CHARACTER_CLASSES = [
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
]
_CHAR_TO_CLASS = {
    character: char_class
    for char_class in CHARACTER_CLASSES
    for character in char_class
}
_END_SYMBOL = ""


def _to_symbols(value: str) -> Iterable[str]:
    """Yield each character's class, or the character itself if it has none, followed by the end symbol."""
    for character in value:
        yield _CHAR_TO_CLASS.get(character, character)
    yield _END_SYMBOL


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    following: dict[str, "_State"] = field(default_factory=dict)


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton. `steps[state][symbol]` holds the next state and the per-character log2 probability."""

    steps: list[dict[str, tuple[int, float]]]

    def log_likelihood(self, value: str) -> float:
        """Return the log2 probability of the full string, or negative infinity if the automaton rejects it."""
        state, total = 0, 0.0
        for symbol in _to_symbols(value):
            if symbol not in self.steps[state]:
                return -math.inf
            state, log_probability = self.steps[state][symbol]
            total += log_probability
        return total


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in _to_symbols(example):
            state.counts[symbol] += 1
            if symbol != _END_SYMBOL:
                state = state.following.setdefault(symbol, _State())
    return root


def _are_compatible(target: _State, candidate: _State, significance: float) -> bool:
    """Check whether the symbol probabilities of two states, and of all successor pairs, agree within the Hoeffding bound."""
    bound_factor = math.sqrt(math.log(2 / significance) / 2)
    pairs = [(target, candidate)]
    while pairs:
        first, second = pairs.pop()
        n_first = first.counts.total()
        n_second = second.counts.total()
        bound = bound_factor * (n_first**-0.5 + n_second**-0.5)
        for symbol in first.counts.keys() | second.counts.keys():
            if (
                abs(first.counts[symbol] / n_first - second.counts[symbol] / n_second)
                > bound
            ):
                return False
            if symbol in first.following and symbol in second.following:
                pairs.append((first.following[symbol], second.following[symbol]))
    return True


def _merge_states(target: _State, subtree: _State) -> None:
    pairs = [(target, subtree)]
    while pairs:
        target_state, source_state = pairs.pop()
        target_state.counts.update(source_state.counts)
        for symbol, child in source_state.following.items():
            if target_state.following.setdefault(symbol, child) is not child:
                pairs.append((target_state.following[symbol], child))


def infer_automaton(examples: Iterable[str], significance: float = 0.05) -> Automaton:
    """Infer an automaton by merging each prefix tree state, top-down, into the first compatible retained state.

    A lower `significance` merges more states and yields a more general format. With no examples, the
    automaton rejects every string.
    """
    state_ids = {_build_prefix_tree(sorted(examples)): 0}
    while frontier := [
        (state, symbol)
        for state in state_ids
        for symbol, child in state.following.items()
        if child not in state_ids
    ]:
        for parent, symbol in frontier:
            child = parent.following[symbol]
            merge_target = next(
                (
                    state
                    for state in state_ids
                    if _are_compatible(state, child, significance)
                ),
                None,
            )
            if merge_target is None:
                state_ids[child] = len(state_ids)
            else:
                parent.following[symbol] = merge_target
                _merge_states(merge_target, child)

    def build_transition(state: _State, symbol: str) -> tuple[int, float]:
        probability = state.counts[symbol] / state.counts.total() / max(len(symbol), 1)
        return state_ids[state.following.get(symbol, state)], math.log2(probability)

    return Automaton(
        [
            {symbol: build_transition(state, symbol) for symbol in state.counts}
            for state in state_ids
        ]
    )
