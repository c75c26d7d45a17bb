"""Detect credentials in text using a single automaton for all rules.

The combined automaton makes one backward pass over the data to find which rules have a match starting at each byte.
The cost per byte is independent of the number of rules. A rule's own automaton then runs forwards from those
positions only, to find where each match ends. The scan requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.automaton import Automaton
from reelmart.llm.workers import lengths_to_offsets, apply_text_udf


class SecretRule(NamedTuple):
    """A rule matching ``context`` followed by ``value``. Values shorter than ``min_length`` are not reported.

    Each rule's matches are leftmost-longest and non-overlapping; a match that is too short still consumes its
    input. Using ``min_length`` gives a smaller automaton than a counted repetition does.
    """

    kind: str
    value: str
    min_length: int = 1
    context: str = ""


class Secret(NamedTuple):
    """A match span in code points, with ``end`` exclusive. The credential itself begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


# Assignments to a name that suggests a secret, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        8,
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# The base rules plus the documented formats of other common credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", 39),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 32),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    SecretRule("bearer", r"[A-Za-z0-9+/_.=-]+", 20, r"Authorization: Bearer "),
    SecretRule("url_password", r"[^\s:/@]+@", 4, r"://[A-Za-z0-9_.-]+:"),
)


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a ``secrets`` column with all ``Secret`` structs found in ``text``, sorted by start and then by rule order.

    Matches of different rules may overlap. A null or empty text gives an empty list. Rows are scanned independently,
    so duplicate rows get the same result and an empty input gives an empty output.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(SecretScanner(rules))
    return_type = "array<struct<kind: string, start: int, end: int, value_start: int>>"
    secrets = apply_text_udf(
        docs.sparkSession,
        lambda texts: scanner.value.scan(texts),
        return_type,
        F.col("text"),
    )
    return docs.withColumn("secrets", secrets)


def redact_secrets(
    text: Column | str, secrets: Column | str, placeholder: str = "[secret]"
) -> Column:
    """Replace each credential found by ``scan_secrets`` with ``placeholder``, merging overlapping spans."""
    spans = F.array_sort(
        F.transform(
            secrets, lambda secret: F.struct(secret["value_start"], secret["end"])
        )
    )
    initial_acc = F.struct(
        F.lit(0).alias("done"), F.array().cast("array<string>").alias("kept")
    )

    def merge_span(acc: Column, span: Column) -> Column:
        gap = F.substr(text, acc["done"] + 1, span["value_start"] - acc["done"])
        overlaps = (F.size(acc["kept"]) > 0) & (span["value_start"] <= acc["done"])
        segments = F.when(overlaps, acc["kept"]).otherwise(
            F.array_append(acc["kept"], gap)
        )
        return F.struct(
            F.greatest(acc["done"], span["end"]).alias("done"), segments.alias("kept")
        )

    def join_segments(acc: Column) -> Column:
        return F.array_join(
            F.array_append(acc["kept"], F.substr(text, acc["done"] + 1)), placeholder
        )

    return F.when(
        F.isnotnull(text), F.aggregate(spans, initial_acc, merge_span, join_segments)
    )


class SecretScanner:
    """Scans texts for secrets using automata compiled from the rules."""

    def __init__(self, rules: Sequence[SecretRule]):
        patterns = [f"(?:{rule.context})(?:{rule.value})" for rule in rules]
        self.rules = rules
        self.starts = Automaton.compile(patterns, anywhere=True, backwards=True)
        self.wholes = [Automaton.compile([pattern]) for pattern in patterns]
        self.contexts = [Automaton.compile([rule.context]) for rule in rules]
        if self.starts.accepts[0]:
            raise ValueError("A rule must not match the empty text")

    def scan(self, texts: Sequence[str]) -> list[list[Secret]]:
        """Scan all texts as one byte buffer. The forward pass rejects matches that cross a text boundary."""
        encoded = [text.encode() for text in texts]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        states = self.starts.run(data[::-1])[::-1]
        positions = np.flatnonzero((self.starts.accepts != 0)[states])
        rule_masks = self.starts.accepts[states[positions]]
        text_offsets = lengths_to_offsets(
            np.array([len(text) for text in encoded], np.int64)
        )
        match_offsets = np.searchsorted(positions, text_offsets)
        secrets: list[list[Secret]] = [[] for _ in texts]
        for i in np.flatnonzero(np.diff(match_offsets)):
            matches = slice(match_offsets[i], match_offsets[i + 1])
            secrets[i] = list(
                self._secrets(
                    encoded[i],
                    positions[matches] - text_offsets[i],
                    rule_masks[matches],
                )
            )
        return secrets

    def _secrets(
        self, text: bytes, starts: np.ndarray, rule_masks: np.ndarray
    ) -> Iterator[Secret]:
        continuation_idx = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
        last_match_end = [0] * len(self.rules)
        for start, mask in zip(starts.tolist(), rule_masks.tolist(), strict=True):
            for rule_idx, rule in enumerate(self.rules[: mask.bit_length()]):
                if not mask >> rule_idx & 1 or start < last_match_end[rule_idx]:
                    continue
                if (
                    end := self.wholes[rule_idx].longest_match(text, start, len(text))
                ) is None:
                    continue
                last_match_end[rule_idx] = end
                byte_offsets = np.array(
                    [
                        start,
                        end,
                        self.contexts[rule_idx].longest_match(text, start, end),
                    ]
                )
                secret = Secret(
                    rule.kind,
                    *(
                        byte_offsets - np.searchsorted(continuation_idx, byte_offsets)
                    ).tolist(),
                )
                if secret.end - secret.value_start >= rule.min_length:
                    yield secret
