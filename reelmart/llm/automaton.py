"""Compile multiple regular expressions into one minimal deterministic finite automaton (DFA) over bytes.

Patterns are parsed by Python's ``re`` module and follow its ``bytes`` semantics. Literals, character classes, groups,
alternation, greedy quantifiers and the ``i`` and ``s`` flags are supported. Anchors, lookarounds, backreferences and
lazy quantifiers are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from re import _compiler, _parser

import numpy as np

MAX_STATES = 50_000
# The input is split into lanes of this many bytes, and each vectorized step advances all lanes by one byte.
LANE_BYTES = 256
SINGLE_BYTE_OPCODES = (_parser.LITERAL, _parser.NOT_LITERAL, _parser.IN, _parser.ANY)


@dataclass(frozen=True)
class Automaton:
    """A DFA that starts in state 0 and moves to ``transitions[state, byte_classes[b]]`` on byte ``b``.

    Bit ``i`` of ``accepts[state]`` is set if a match of pattern ``i`` ends in that state.
    """

    byte_classes: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray

    @classmethod
    def compile(
        cls, patterns: Sequence[str], *, anywhere: bool = False, backwards: bool = False
    ) -> Automaton:
        """Compile the patterns. ``anywhere`` lets matches start at any byte; ``backwards`` matches reversed input."""
        if len(patterns) > 64:
            raise ValueError("One automaton takes at most 64 patterns")
        nfa = _NFA(backwards)
        if anywhere:
            nfa.steps[0].append((frozenset(range(256)), 0))
        accept_masks = {}
        for i, pattern in enumerate(patterns):
            parsed = _parser.parse(pattern.encode())
            accept_masks[nfa.add(parsed, nfa.new_node(0), parsed.state.flags)] = 1 << i
        return _minimize_dfa(_nfa_to_dfa(nfa, accept_masks))

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte.

        Every lane starts speculatively in state 0. If the previous lane ended in a different state, the lane is
        rescanned from that state until the two scans converge, usually within a few bytes.
        """
        classes = np.zeros(-(-len(data) // LANE_BYTES) * LANE_BYTES, np.uint8)
        classes[: len(data)] = self.byte_classes.take(data)
        table = self.transitions.ravel()
        num_classes = self.transitions.shape[1]
        states_by_step = np.empty((LANE_BYTES, len(classes) // LANE_BYTES), np.int32)
        lane_states = np.zeros(states_by_step.shape[1], np.int32)
        for step, column in enumerate(classes.reshape(-1, LANE_BYTES).T):
            lane_states = states_by_step[step] = table.take(
                lane_states * num_classes + column
            )
        states = states_by_step.T.flatten()

        states_view = memoryview(states)
        classes_view = memoryview(classes)
        table_view = memoryview(table)
        for pos in ((np.flatnonzero(lane_states[:-1]) + 1) * LANE_BYTES).tolist():
            state = states_view[pos - 1]
            while (
                pos < len(data)
                and (state := table_view[state * num_classes + classes_view[pos]])
                != states_view[pos]
            ):
                states_view[pos] = state
                pos += 1
        return states[: len(data)]

    def longest_match(self, data: bytes, start: int, end: int) -> int | None:
        """Return the end offset of the longest match beginning at ``start``, or None if there is no match."""
        transitions, classes, accepts = map(
            memoryview, (self.transitions, self.byte_classes, self.accepts)
        )
        state = 0
        match_end = start if accepts[0] else None
        for pos in range(start, end):
            state = transitions[state, classes[data[pos]]]
            if accepts[state]:
                match_end = pos + 1
            elif state == self.dead_state:
                break
        return match_end

    @cached_property
    def dead_state(self) -> int | None:
        """The state from which no accepting state is reachable. A minimal DFA has at most one."""
        is_sink = (self.transitions == np.arange(len(self.accepts))[:, None]).all(
            axis=1
        )
        return next(iter(np.flatnonzero(is_sink & (self.accepts == 0)).tolist()), None)


class _NFA:
    """A Thompson NFA. Each node has transitions on byte sets (``steps``) and epsilon transitions (``jumps``)."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.steps: list[list[tuple[frozenset[int], int]]] = [[]]
        self.jumps: list[list[int]] = [[]]

    def new_node(self, *epsilon_sources: int) -> int:
        self.steps.append([])
        self.jumps.append([])
        for source in epsilon_sources:
            self.jumps[source].append(len(self.steps) - 1)
        return len(self.steps) - 1

    def add(self, parsed: _parser.SubPattern, node: int, flags: int) -> int:
        """Append a pattern to ``node`` and return its end node."""
        for opcode, value in reversed(parsed.data) if self.backwards else parsed.data:
            if opcode in SINGLE_BYTE_OPCODES:
                matcher = _compiler.compile(
                    _parser.SubPattern(_parser.State(), [(opcode, value)]), flags
                )
                byte_set = frozenset(
                    byte for byte in range(256) if matcher.match(bytes([byte]))
                )
                self.steps[node].append((byte_set, node := self.new_node()))
            elif opcode is _parser.SUBPATTERN:
                _, flags_on, flags_off, subpattern = value
                node = self.add(subpattern, node, (flags | flags_on) & ~flags_off)
            elif opcode is _parser.BRANCH:
                node = self.new_node(
                    *[
                        self.add(branch, self.new_node(node), flags)
                        for branch in value[1]
                    ]
                )
            elif opcode is _parser.MAX_REPEAT:
                node = self._add_repeat(*value, node, flags)
            else:
                raise re.error(f"A finite automaton cannot express {opcode}")
        return node

    def _add_repeat(
        self,
        min_count: int,
        max_count: int,
        subpattern: _parser.SubPattern,
        node: int,
        flags: int,
    ) -> int:
        for _ in range(min_count):
            node = self.add(subpattern, node, flags)
        if max_count == _parser.MAXREPEAT:
            loop = self.new_node(node)
            self.jumps[self.add(subpattern, loop, flags)].append(loop)
            return self.new_node(loop)
        exits = [node]
        for _ in range(max_count - min_count):
            exits.append(self.add(subpattern, exits[-1], flags))
        return self.new_node(*exits)

    def closure(self, nodes: Iterable[int]) -> frozenset[int]:
        visited, stack = set(), list(nodes)
        while stack:
            if (node := stack.pop()) not in visited:
                visited.add(node)
                stack += self.jumps[node]
        return frozenset(visited)


def _nfa_to_dfa(nfa: _NFA, accept_masks: dict[int, int]) -> Automaton:
    """Convert an NFA to a DFA by subset construction over byte equivalence classes."""
    byte_sets = list(
        {byte_set for edges in nfa.steps for byte_set, _ in edges} | {frozenset()}
    )
    membership = np.array(
        [[byte in byte_set for byte_set in byte_sets] for byte in range(256)]
    )
    _, representatives, byte_classes = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )
    subsets = [nfa.closure([0])]
    state_ids, transitions = {subsets[0]: 0}, []
    for subset in subsets:
        edges = [edge for node in subset for edge in nfa.steps[node]]
        for byte in representatives.tolist():
            target = nfa.closure(node for byte_set, node in edges if byte in byte_set)
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
            transitions.append(state_ids[target])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"These patterns need over {MAX_STATES} states; replace counted repeats by open ones"
            )
    accepts = np.array(
        [sum(accept_masks.get(node, 0) for node in subset) for subset in subsets],
        np.uint64,
    )
    return Automaton(
        byte_classes.astype(np.uint8),
        np.reshape(transitions, (len(subsets), -1)),
        accepts,
    )


def _minimize_dfa(dfa: Automaton) -> Automaton:
    """Minimize a DFA with Moore's algorithm, merging states with the same accept mask and successor groups."""
    groups = np.unique(dfa.accepts, return_inverse=True)[1]
    while True:
        signatures = np.column_stack([groups, groups[dfa.transitions]])
        _, first_states, refined = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if refined.max() == groups.max():
            break
        groups = refined
    # Number the groups by their first state so that the start state remains 0.
    representatives = np.sort(first_states)
    state_mapping = np.searchsorted(representatives, first_states)[refined].astype(
        np.int32
    )
    return Automaton(
        dfa.byte_classes,
        state_mapping[dfa.transitions[representatives]],
        dfa.accepts[representatives],
    )
