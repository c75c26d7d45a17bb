import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import queries
from reelmart.llm.automaton import LANE_BYTES, Automaton
from reelmart.llm.secret_scan import (
    RULES,
    SecretRule,
    SecretScanner,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)

SCANNER = SecretScanner(RULES)
# All credentials and fragments of credentials in this file are made up for the tests.
FRAGMENTS = [
    *[
        "token",
        "PassWord",
        "api_key",
        "apiKey",
        "=",
        ":",
        " ",
        " " * 300,
        '"',
        "'",
        "\n",
        "é",
        "😀",
        "K",
        ".",
    ],
    *[
        "AKIA",
        "EXAMPLE0",
        "0123456789abcdef",
        "f" * 300,
        "x",
        "ghp_",
        "eyJ",
        "://",
        "user:",
        "@",
    ],
]
EXAMPLES = {
    "assign": "Secret = 'made-up-value",
    "access": "AKIA" + "X" * 16,
    "hex": "0f" * 16,
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "x" * 20,
    "google": "AIza" + "x" * 35,
    "stripe": "sk_live_" + "x" * 24,
    "jwt": "eyJxxxxxxxxxxxx.eyJxxxxxxxxxxxx.xxxxxxxxxxxx",
    "bearer": "Authorization: Bearer " + "x" * 20,
    "url_password": "://someone:made-up@",
}


def find_secrets_with_regex(text: str) -> list[tuple]:
    secrets = [
        (rule.kind, *match.span(), match.start(1))
        for rule in RULES
        for match in re.finditer(f"{rule.context}({rule.value})", text, re.ASCII)
        if len(match[1]) >= rule.min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def test_scan_matches_regex_reference_on_sample_corpus(spark, sample_tables):
    expected = []
    for row in read_parquet_rows(sample_tables, "documents"):
        secrets = find_secrets_with_regex(row["text"])
        spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in secrets)
        counts = [
            sum(secret[0] == kind for secret in secrets)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (row["doc_id"], *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    assert any(row[-1] for row in expected)
    assert sorted(queries.document_secrets(spark, sample_tables).collect()) == expected


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4)
)
def test_scan_matches_regex_reference_on_generated_texts(texts):
    assert SCANNER.scan(texts) == [find_secrets_with_regex(text) for text in texts]


def test_each_rule_matches_its_example():
    results = SCANNER.scan([f"é😀 {example} end" for example in EXAMPLES.values()])
    assert [[secret[:3] for secret in secrets] for secrets in results] == [
        [(k, 3, 3 + len(v))] for k, v in EXAMPLES.items()
    ]
    assert list(EXAMPLES) == [rule.kind for rule in RULES]


def test_match_below_min_length_still_consumes_input():
    assert SCANNER.scan(["token=token = long-enough"]) == [[]]


def test_handles_edge_case_rows(spark):
    filler = generate_text(300_000, 0)
    rows = [
        (1, None),
        (2, ""),
        (3, f"{filler} {EXAMPLES['access']}"),
        *[(None, EXAMPLES["hex"])] * 2,
    ]
    scanned_df = scan_secrets(with_conflicting_columns(documents(spark, rows)))
    actual = [[secret[:2] for secret in row.secrets] for row in scanned_df.collect()]
    assert actual == [[], [], [("access", len(filler) + 1)], [("hex", 0)], [("hex", 0)]]
    assert_conflicting_columns_preserved(scanned_df)
    assert scan_secrets(documents(spark, [])).isEmpty()


def test_redacts_only_credentials(spark):
    rows = [
        (1, None),
        (2, "clean"),
        (
            3,
            f"{EXAMPLES['access']} é token = 'x{EXAMPLES['hex']}x' {EXAMPLES['github']}",
        ),
    ]
    redacted_df = scan_secrets(documents(spark, rows)).select(
        redact_secrets("text", "secrets", "*")
    )
    assert [text for (text,) in redacted_df.collect()] == [
        None,
        "clean",
        "* é token = '*' *",
    ]


def test_automaton_is_minimal():
    # Four states track the matched prefix of "abb", and one handles any other byte.
    assert (
        len(Automaton.compile(["(a|b)*abb"]).accepts)
        == len(Automaton.compile(["(a*b*)*ab{2}"]).accepts)
        == 5
    )


def test_lane_states_match_sequential_scan_even_without_convergence():
    automaton = Automaton.compile(["(?:a{3})*b?"])
    data = np.frombuffer(b"a" * (5 * LANE_BYTES + 7), np.uint8)
    state, expected_states = 0, []
    for byte in data:
        expected_states.append(
            state := automaton.transitions[state, automaton.byte_classes[byte]]
        )
    assert automaton.run(data).tolist() == expected_states


@pytest.mark.parametrize("pattern", [r"\bword", r"(a)\1", "a+?", "a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises((re.error, ValueError)):
        SecretScanner([SecretRule("odd", pattern)])
