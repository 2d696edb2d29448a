"""Secret detection and redaction with a single combined automaton.

All rules are reversed and compiled into one automaton. A single backward pass over the bytes marks
every offset where a match of any rule starts. Forward matching runs only from those offsets, so
the cost of a scan does not depend on the number of rules.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from ordermill.llm.automata import SEPARATOR, compile_patterns
from ordermill.llm.tasks import CHUNK_BYTES, Columns, annotate
from ordermill.llm.words import code_point_offsets, counts_to_offsets

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretRule:
    """A detection rule: the ``secret`` pattern and the ``context`` pattern that must immediately precede it.

    A match whose secret is shorter than ``min_length`` is dropped but still consumes its input.
    Unlike a counted repetition, that limit adds no states to the automaton. The reported span covers
    only the secret, unless ``whole_match`` is set to include the context.
    """

    kind: str
    secret: str
    min_length: int = 1
    context: str = ""
    whole_match: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        6,
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of widely used credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule(
        "web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30
    ),
    SecretRule(
        "bearer", r"[A-Za-z0-9+/_.=-]+", 16, r"(?i)authorization: *(bearer|basic) +"
    ),
    SecretRule("url_login", r"[A-Za-z0-9_.-]+:[A-Za-z0-9+_.=%!-]+@", 8, r"://"),
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]+", 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9_-]+", 20),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 24),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", 39),
)

_SECRETS_SCHEMA = "secrets array<struct<kind: string, start: bigint, end: bigint>>"


class SecretScanner:
    """Scans texts for secrets using a compiled set of rules."""

    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = rules
        # Ignoring case across a whole rule finds every candidate start; its context and secret patterns then verify it.
        full_patterns = [
            "(?i)" * ("(?i)" in rule.context + rule.secret)
            + f"({rule.context.removeprefix('(?i)')})({rule.secret.removeprefix('(?i)')})"
            for rule in rules
        ]
        self.combined = compile_patterns(full_patterns, anywhere=True, backwards=True)
        self._parts = [
            (compile_patterns([rule.context]), compile_patterns([rule.secret]))
            for rule in rules
        ]

    def _follow(self, rule_index: int, data: bytes, start: int) -> tuple[int, int]:
        """Return the offsets of the longest secret after the longest context at ``start`` that is followed by one."""
        context, secret = self._parts[rule_index]
        for secret_start in reversed(context.match_ends(data, start)):
            if ends := secret.match_ends(data, secret_start):
                return secret_start, ends[-1]
        return start, start

    def scan(self, texts: Sequence[bytes]) -> list[list[Span]]:
        """Return the spans of the secrets in each text."""
        data = SEPARATOR.join(texts)
        text_starts = counts_to_offsets([len(text) + 1 for text in texts])
        rule_masks = self.combined.matches.take(self.combined.states(data[::-1]))[::-1]
        starts = np.flatnonzero(rule_masks)
        matches: list[list[tuple[int, int, int, int]]] = [[] for _ in texts]
        last_ends = [0] * len(self.rules)
        for start, mask in zip(
            starts.tolist(), rule_masks[starts].tolist(), strict=True
        ):
            for rule_index in range(mask.bit_length()):
                if mask >> rule_index & 1 and start >= last_ends[rule_index]:
                    secret_start, last_ends[rule_index] = self._follow(
                        rule_index, data, start
                    )
                    span_start = (
                        start if self.rules[rule_index].whole_match else secret_start
                    )
                    matches[np.searchsorted(text_starts, start, "right") - 1].append(
                        (span_start, rule_index, secret_start, last_ends[rule_index])
                    )
        return [
            self._spans(*args)
            for args in zip(texts, text_starts, matches, strict=False)
        ]

    def _spans(
        self, text: bytes, text_start: int, matches: list[tuple[int, int, int, int]]
    ) -> list[Span]:
        if not matches:
            return []
        sorted_matches = np.array(sorted(matches))
        char_offsets = code_point_offsets(
            text, sorted_matches[:, [0, 2, 3]] - text_start
        ).tolist()
        spans = (
            (self.rules[rule_index], *offsets)
            for rule_index, offsets in zip(
                sorted_matches[:, 1], char_offsets, strict=True
            )
        )
        return [
            (rule.kind, start, end)
            for rule, start, secret_start, end in spans
            if end - secret_start >= max(rule.min_length, 1)
        ]


_get_cached_scanner = functools.lru_cache(maxsize=4)(SecretScanner)


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Add ``secrets``: the (kind, start, end) of each secret, in code points, end exclusive.

    A span includes the secret's context only if its rule sets ``whole_match``.
    Matches of one kind are leftmost-longest and non-overlapping; matches of different kinds may overlap.
    Spans are sorted by start, then by rule order. A null or empty text has no secrets.
    """
    scanner = _get_cached_scanner(tuple(rules))
    return annotate(
        documents,
        "text",
        _SECRETS_SCHEMA,
        lambda texts: [scanner.scan(texts)],
        4 * CHUNK_BYTES,
    )


def redact_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Add ``secrets`` and ``redacted``, the text with secrets replaced by ``mask``. Overlapping spans are merged."""
    scanner = _get_cached_scanner(tuple(rules))

    def mask_spans(text: str, spans: list[Span]) -> str:
        parts, cursor = [], 0
        for _, start, end in spans:
            if start >= cursor:
                parts += [text[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def redact(texts: list[bytes]) -> Columns:
        secrets = scanner.scan(texts)
        return secrets, [
            mask_spans(text.decode(), spans)
            for text, spans in zip(texts, secrets, strict=True)
        ]

    return annotate(
        documents,
        "text",
        f"{_SECRETS_SCHEMA}, redacted string",
        redact,
        4 * CHUNK_BYTES,
    )
