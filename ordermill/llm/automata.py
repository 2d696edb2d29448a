"""Compile regular expressions into a single minimal deterministic finite automaton (DFA) over bytes.

Patterns may use ASCII literals, escapes, ``.``, character classes, groups, ``|``, ``?``, ``*``, ``+``,
``{m}``, ``{m,}``, ``{m,n}`` and a leading ``(?i)``. They match UTF-8 text byte by byte.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it safely delimits concatenated texts.
SEPARATOR = b"\xff"
MAX_STATES = 20_000
BYTES_PER_LANE = 128

_TOKEN = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*\]|\\x[0-9A-Fa-f]{2}|\\.|\{\d+,?\d*\}|\(\?:|.", re.DOTALL
)
_QUANTIFIER_RANGES = {"?": "{0,1}", "*": "{0,}", "+": "{1,}"}
_UNSUPPORTED = re.compile(r"[?*+^$\[]|\{.+|\\[0-9AbBZ]?|.*[^\x00-\x7F].*")


class _Fragment(NamedTuple):
    """A subexpression: whether it matches the empty string, and its first and last position sets as bitmasks."""

    optional: bool = True
    first: int = 0
    last: int = 0


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield (mask & -mask).bit_length() - 1
        mask &= mask - 1


class _GlushkovNFA:
    """A Glushkov NFA, which has one state for each character position in the patterns."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.accepted: list[set[int]] = []
        self.follows: list[int] = []

    def add(self, pattern: str) -> _Fragment:
        """Parse a pattern and add its states to the NFA."""
        self._flags = re.IGNORECASE if pattern.startswith("(?i)") else 0
        self._tokens = [
            *(
                _QUANTIFIER_RANGES.get(token, token)
                for token in _TOKEN.findall(pattern.removeprefix("(?i)"))
            ),
            "",
        ]
        fragment, end = self._alternatives(0)
        if self._tokens[end]:
            raise ValueError(f"Unbalanced parenthesis in {pattern}")
        return fragment

    def _link(self, left: _Fragment, right: _Fragment) -> None:
        sources, targets = (
            (right.first, left.last) if self.backwards else (left.last, right.first)
        )
        for position in _iter_set_bits(sources):
            self.follows[position] |= targets

    def _chain(self, left: _Fragment, right: _Fragment) -> _Fragment:
        self._link(left, right)
        return _Fragment(
            left.optional and right.optional,
            left.first | right.first * left.optional,
            right.last | left.last * right.optional,
        )

    def _alternatives(self, index: int) -> tuple[_Fragment, int]:
        fragment = _Fragment()
        while self._tokens[index] not in ("|", ")", ""):
            term, index = self._repetition(index)
            fragment = self._chain(fragment, term)
        if self._tokens[index] != "|":
            return fragment, index
        alternatives, index = self._alternatives(index + 1)
        return _Fragment(*map(or_, fragment, alternatives)), index

    def _repetition(self, index: int) -> tuple[_Fragment, int]:
        atom, end = self._atom(index)
        quantifier = re.fullmatch(r"\{(\d+)(,?)(\d*)\}", self._tokens[end])
        if not quantifier:
            return atom, end
        min_count = int(quantifier[1])
        is_unbounded = bool(quantifier[2]) and not quantifier[3]
        fragment = _Fragment()
        for i in range(
            max(min_count, 1) if is_unbounded else int(quantifier[3] or min_count)
        ):
            atom = self._atom(index)[0] if i else atom
            fragment = self._chain(
                fragment, atom._replace(optional=atom.optional or i >= min_count)
            )
        if is_unbounded:
            self._link(atom, atom)
        return fragment, end + 1

    def _atom(self, index: int) -> tuple[_Fragment, int]:
        token = self._tokens[index]
        if token in ("(", "(?:"):
            fragment, end = self._alternatives(index + 1)
            if self._tokens[end] != ")":
                raise ValueError("Unbalanced parenthesis in a pattern")
            return fragment, end + 1
        if _UNSUPPORTED.fullmatch(token):
            raise ValueError(f"An automaton cannot match {token} here")
        alphabet = bytes(range(256)).replace(SEPARATOR, b"")
        self.accepted.append(
            set(b"".join(re.findall(token.encode(), alphabet, self._flags)))
        )
        self.follows.append(0)
        position_mask = 1 << len(self.follows) - 1
        return _Fragment(False, position_mask, position_mask), index + 1


@dataclass(frozen=True)
class Automaton:
    """A DFA that starts in state 0 and moves to ``transitions[state, classes[byte]]`` on each byte.

    Bit i of ``matches[state]`` is set if the state accepts pattern i.
    """

    classes: bytes
    transitions: np.ndarray
    matches: np.ndarray

    def states(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte.

        The data is split into lanes that are scanned in lockstep, each from a speculative start state.
        If the previous lane ends in a different state, the lane is rescanned until it converges with
        its earlier path, which usually takes a few bytes.
        """
        n_lanes = len(data) // BYTES_PER_LANE + 1
        padded = data.ljust(n_lanes * BYTES_PER_LANE, SEPARATOR).translate(self.classes)
        classes_by_step = np.ascontiguousarray(
            np.frombuffer(padded, np.uint8).reshape(n_lanes, -1).T
        )
        table = self.transitions.ravel()
        n_classes = np.intp(self.transitions.shape[1])
        paths = np.empty(classes_by_step.shape, table.dtype)
        current = start_states = np.zeros(n_lanes, table.dtype)
        for step, classes in enumerate(classes_by_step):
            current = paths[step] = table.take(current * n_classes + classes)
        while len(
            stale_lanes := 1 + np.flatnonzero(start_states[1:] != paths[-1, :-1])
        ):
            current = start_states[stale_lanes] = paths[-1, stale_lanes - 1]
            for step, classes in enumerate(classes_by_step):
                current = table.take(current * n_classes + classes[stale_lanes])
                changed = current != paths[step, stale_lanes]
                stale_lanes = stale_lanes[changed]
                current = current[changed]
                if not len(stale_lanes):
                    break
                paths[step, stale_lanes] = current
        return paths.T.ravel()[: len(data)]

    @cached_property
    def _rows(self) -> list[tuple[list[int], bool, bool]]:
        is_dead = (self.transitions == np.arange(len(self.matches))[:, None]).all(
            axis=1
        )
        return list(
            zip(
                self.transitions.tolist(),
                (self.matches > 0).tolist(),
                is_dead.tolist(),
                strict=True,
            )
        )

    def match_ends(self, data: bytes, start: int) -> list[int]:
        """Return the end offsets of the matches that begin at ``start``, in ascending order."""
        ends, state, rows = [], 0, self._rows
        for position in range(start, len(data) + 1):
            targets, is_match, is_dead = rows[state]
            if is_match:
                ends.append(position)
            if is_dead or position == len(data):
                break
            state = targets[self.classes[data[position]]]
        return ends


def _minimise_dfa(
    transitions: np.ndarray, matches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent states using Moore's partition refinement algorithm."""
    blocks = np.unique(matches, return_inverse=True)[1]
    n_blocks = 0
    while n_blocks <= blocks.max():
        n_blocks = blocks.max() + 1
        signatures = np.column_stack([blocks, blocks[transitions]])
        _, representatives, blocks = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
    state_ids = np.argsort(np.argsort(representatives))
    representatives = np.sort(representatives)
    return (
        state_ids[blocks[transitions[representatives]]].astype(np.uint16),
        matches[representatives],
    )


def compile_patterns(
    patterns: Sequence[str], *, anywhere: bool = False, backwards: bool = False
) -> Automaton:
    """Compile up to 64 patterns into one DFA by subset construction and minimisation.

    With ``anywhere`` a match may begin at any byte. With ``backwards`` the DFA reads reversed text.
    """
    if len(patterns) > 64:
        raise ValueError("An automaton holds at most 64 patterns")
    nfa = _GlushkovNFA(backwards)
    fragments = [nfa.add(pattern) for pattern in patterns]
    if backwards:
        fragments = [
            _Fragment(optional, last, first) for optional, first, last in fragments
        ]
    start = 1 << len(nfa.follows)
    follows = [*nfa.follows, reduce(or_, (fragment.first for fragment in fragments), 0)]
    final_masks = [fragment.last | start * fragment.optional for fragment in fragments]
    byte_masks = [
        sum(1 << i for i, accepted in enumerate(nfa.accepted) if byte in accepted)
        for byte in range(256)
    ]
    classes = list(dict.fromkeys(byte_masks))

    subsets = [start]
    state_ids = {start: 0}
    transitions = []
    for subset in subsets:
        reachable = reduce(
            or_, (follows[position] for position in _iter_set_bits(subset)), 0
        )
        targets = [reachable & class_mask | start * anywhere for class_mask in classes]
        for target in targets:
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The patterns need more than {MAX_STATES} states; use fewer counted repetitions"
            )
        transitions.append([state_ids[target] for target in targets])
    matches = [
        sum(1 << i for i, final_mask in enumerate(final_masks) if subset & final_mask)
        for subset in subsets
    ]
    minimal_dfa = _minimise_dfa(
        np.array(transitions),
        np.array(matches, np.min_scalar_type(2 ** len(patterns) - 1)),
    )
    return Automaton(bytes(map(classes.index, byte_masks)), *minimal_dfa)
