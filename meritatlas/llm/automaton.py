"""Compile regular expressions into minimal byte-level DFAs, stored as transition tables.

Patterns support literals, character classes, groups, ``|`` and the greedy quantifiers ``* + ? {n} {n,} {n,m}``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Separator symbol between texts. No pattern matches it.
BOUNDARY = 256
# A vectorized scan splits its input into lanes of this many bytes and advances all lanes one byte at a time.
LANE_BYTES = 256

_TOKEN_PATTERN = re.compile(
    rb"\[\^?\]?(?:\\.|[^\]\\])*\]|\\x..|\\.|\{\d+,?\d*\}|\((?:\?:)?|.", re.DOTALL
)
_QUANTIFIER_RANGES = {b"*": b"{0,}", b"+": b"{1,}", b"?": b"{0,1}"}
_QUANTIFIER_PATTERN = re.compile(rb"\{(\d+)(,?)(\d*)\}")


class Automaton(NamedTuple):
    """``moves[state, classes[byte]]`` is the next state. Bit n of ``accepts[state]`` is set if pattern n ends there."""

    classes: np.ndarray
    moves: np.ndarray
    accepts: np.ndarray
    start: int
    dead: int

    def states_after(self, symbols: np.ndarray) -> np.ndarray:
        """Return the DFA state after each symbol.

        Each lane is scanned speculatively from the start state. Lanes whose actual entry state differs are rescanned
        only until they converge with the previous scan, which usually happens within a word.
        """
        padded = np.pad(self.classes[symbols], (0, -len(symbols) % LANE_BYTES))
        steps = np.ascontiguousarray(padded.reshape(-1, LANE_BYTES).T)
        trace = np.empty(steps.shape, np.int32)
        entry_states = np.full(steps.shape[1], self.start, np.int32)
        state = entry_states
        for step, classes in enumerate(steps):
            state = trace[step] = self.moves.take(state * self.moves.shape[1] + classes)
        while len(lanes := np.flatnonzero(entry_states[1:] != trace[-1, :-1]) + 1):
            state = entry_states[lanes] = trace[-1, lanes - 1]
            for step, classes in enumerate(steps):
                state = self.moves[state, classes[lanes]]
                diverged = state != trace[step, lanes]
                lanes, state = lanes[diverged], state[diverged]
                if not len(lanes):
                    break
                trace[step, lanes] = state
        return trace.T.ravel()[: len(symbols)]

    def longest_match(self, text: bytes, start: int, limit: int) -> int:
        """Return the end offset (at most ``limit``) of the longest match at ``start``, or ``start`` if none exists."""
        state, end = self.start, start
        for position in range(start, limit):
            state = self.moves.item(state, self.classes.item(text[position]))
            if state == self.dead:
                break
            if self.accepts.item(state):
                end = position + 1
        return end


def compile_matcher(pattern: re.Pattern[bytes]) -> Automaton:
    """Compile a DFA that accepts exactly the strings matching the pattern."""
    return _compile([pattern], seek_backward=False)


def compile_start_finder(patterns: Sequence[re.Pattern[bytes]]) -> Automaton:
    """Compile a single DFA that scans text in reverse and accepts wherever a match of any pattern starts."""
    if len(patterns) > 64:
        raise ValueError("An automaton takes at most 64 patterns")
    return _compile(patterns, seek_backward=True)


class _RegexNode(NamedTuple):
    """A byte set or an alternation of node sequences, with repetition bounds. ``most`` is None if unbounded."""

    body: frozenset[int] | list[list[_RegexNode]]
    least: int = 1
    most: int | None = 1


class _Fragment(NamedTuple):
    """An NFA fragment: whether it matches the empty string, and its first and last position sets as bitmasks."""

    optional: bool = True
    first: int = 0
    last: int = 0


def _parse(tokens: Iterator[bytes], flags: int) -> _RegexNode:
    branches: list[list[_RegexNode]] = [[]]
    for token in iter(lambda: next(tokens, b")"), b")"):
        nodes = branches[-1]
        quantifier = _QUANTIFIER_PATTERN.fullmatch(_QUANTIFIER_RANGES.get(token, token))
        if token == b"|":
            branches.append([])
        elif token.startswith(b"("):
            nodes.append(_parse(tokens, flags))
        elif quantifier and nodes and nodes[-1][1:] == (1, 1):
            lower, comma, upper = quantifier.groups()
            nodes[-1] = _RegexNode(
                nodes[-1].body,
                int(lower),
                int(upper) if upper else None if comma else int(lower),
            )
        elif not quantifier and (
            accepted := b"".join(re.findall(token, bytes(range(256)), flags))
        ):
            nodes.append(_RegexNode(frozenset(accepted)))
        else:
            raise ValueError(f"An automaton cannot take {token.decode()!r} here")
    return _RegexNode(branches)


class _GlushkovNFA:
    """A Glushkov NFA with one state per byte set in the patterns. Position 0 is the start state."""

    def __init__(self, backward: bool) -> None:
        self.accepted = [frozenset()]
        self.follow = [0]
        self._direction = -1 if backward else 1

    def add(self, node: _RegexNode) -> _Fragment:
        """Add a node's positions to the NFA, unrolling counted repetitions."""
        result = _Fragment()
        for i in range(max(node.least, 1) if node.most is None else node.most):
            fragment = self._once(node.body)
            result = self._then(
                result, fragment._replace(optional=fragment.optional or i >= node.least)
            )
        if node.most is None:
            self._then(fragment, fragment)
        return result

    def _once(self, body: frozenset[int] | list[list[_RegexNode]]) -> _Fragment:
        if isinstance(body, frozenset):
            position_bit = 1 << len(self.accepted)
            self.accepted.append(body)
            self.follow.append(0)
            return _Fragment(False, position_bit, position_bit)
        alternation = _Fragment(False)
        for nodes in body:
            branch = _Fragment()
            for node in nodes[:: self._direction]:
                branch = self._then(branch, self.add(node))
            alternation = _Fragment(
                *(acc | value for acc, value in zip(alternation, branch))
            )
        return alternation

    def _then(self, head: _Fragment, tail: _Fragment) -> _Fragment:
        for position in _iter_set_bits(head.last):
            self.follow[position] |= tail.first
        first = head.first | tail.first * head.optional
        last = tail.last | head.last * tail.optional
        return _Fragment(head.optional and tail.optional, first, last)


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1


def _compile(patterns: Sequence[re.Pattern[bytes]], seek_backward: bool) -> Automaton:
    """Build a DFA by subset construction over byte equivalence classes, then minimize it."""
    nfa = _GlushkovNFA(seek_backward)
    fragments = [
        nfa.add(_parse(iter(_TOKEN_PATTERN.findall(regex.pattern)), regex.flags))
        for regex in patterns
    ]
    nfa.follow[0] = sum(fragment.first for fragment in fragments)
    symbol_masks = [
        sum(
            1 << position
            for position, accepted in enumerate(nfa.accepted)
            if symbol in accepted
        )
        for symbol in range(BOUNDARY + 1)
    ]
    classes = {
        mask: class_id for class_id, mask in enumerate(dict.fromkeys(symbol_masks))
    }

    subsets = [0, 1]
    state_ids = {0: 0, 1: 1}
    transitions = []
    for subset in subsets:
        follow_mask = 0
        for position in _iter_set_bits(subset):
            follow_mask |= nfa.follow[position]
        # An unanchored search keeps the start state active, since a match may begin at any byte.
        targets = [follow_mask & mask | seek_backward for mask in classes]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        transitions.append([state_ids[target] for target in targets])
    final_masks = [fragment.last | fragment.optional for fragment in fragments]
    accepts = [
        sum(1 << i for i, mask in enumerate(final_masks) if subset & mask)
        for subset in subsets
    ]
    class_ids = np.array([classes[mask] for mask in symbol_masks], np.uint16)
    dtype = np.min_scalar_type((1 << len(patterns)) - 1)
    return _minimize(
        Automaton(
            class_ids,
            np.array(transitions, np.int32),
            np.array(accepts, dtype),
            start=1,
            dead=0,
        )
    )


def _minimize(automaton: Automaton) -> Automaton:
    """Minimize the DFA with Moore's algorithm, merging states with the same accepted patterns and target blocks."""
    _, first_states, block = np.unique(
        automaton.accepts, return_index=True, return_inverse=True
    )
    while True:
        signatures = np.column_stack([block, block[automaton.moves]]).astype(np.int32)
        rows = signatures.view(f"V{signatures.strides[0]}").ravel()
        old_count, (_, first_states, block) = len(first_states), np.unique(
            rows, return_index=True, return_inverse=True
        )
        if len(first_states) == old_count:
            transitions = block[automaton.moves[first_states]].astype(np.int32)
            start, dead = block[[automaton.start, automaton.dead]].tolist()
            return Automaton(
                automaton.classes,
                transitions,
                automaton.accepts[first_states],
                start,
                dead,
            )
