"""Secret detection and redaction.

Three fixed patterns are always reported: ``assign``, a value assigned to a key such as ``token``; ``access``, a cloud
access key; and ``hex``, a long hexadecimal string. Passwords have no fixed format, so every value in a credential
context is scored by :mod:`foldcraft.llm.guess_cost`. Values that are hard to guess are reported as ``password``, while
easily guessed ones, such as ``changeme`` or the next word of a sentence, are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcraft.llm.batches import with_arrow_columns
from foldcraft.llm.columns import named, sanitize_text, unique_column_name
from foldcraft.llm.guess_cost import GuessModel

# Maps each fixed kind to a regex whose last group captures the secret, and the secret's minimum length.
_SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
FIXED_KINDS = tuple(_SECRET_PATTERNS)
KINDS = (*FIXED_KINDS, "password")

# Credential keywords, and the contexts in which a value is treated as a candidate credential.
_KEYWORD_PATTERN = (
    "password|passwd|passphrase|passcode|pwd|secret|token|credentials?|(?:api|access|secret|private)[_-]?key|"
    "passwort|kennwort|mot de passe|contraseña"
)
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;)]))"""
_CONTEXT_PATTERNS = (
    rf"""(?i:{_KEYWORD_PATTERN})(?:["']? *(?:=>|:=|[:=]) *| +(?:is|ist|est|es):? +){_VALUE_PATTERN}""",
    rf"(?i:--(?:{_KEYWORD_PATTERN})|bearer) +{_VALUE_PATTERN}",
    r"://[^\s/:@]*:([^\s/@]+)@",
)
# A value in brackets or after a dollar sign is a placeholder for a secret stored elsewhere.
_PLACEHOLDER_PATTERN = r"<.*>|\[.*\]|\$?\{.*\}|\$[A-Z_]+|%\w+%"

# Every secret or context match contains one of these, so a single fast search filters out most texts.
_PREFILTER_PATTERN = rf"(?i:{_KEYWORD_PATTERN}|bearer)|AKIA|[0-9a-f]{{32}}|://[^/@]*@"

SPAN_TYPE = "struct<kind: string, start: bigint, end: bigint, guess_cost: double>"

Span = tuple[str, int, int, float | None]


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets using regex patterns and a guess cost model.

    ``min_guess_cost`` is the log10 of the number of guesses at or above which a value counts as a real password.
    With ``whole_assignments``, an ``assign`` span starts at its key. Otherwise it covers only the value, as required
    for masking.
    """

    model: GuessModel
    min_guess_cost: float = 6.0
    whole_assignments: bool = False

    def spans(self, text: str) -> list[Span]:
        """Return the secret spans sorted by start, then kind. Offsets are zero-based code points, end-exclusive."""
        findings, covered = [], bytearray(len(text))
        for kind, (pattern, min_length) in _SECRET_PATTERNS.items():
            for match in re.finditer(pattern, text, re.ASCII):
                start, end = match.span(match.lastindex)
                if end - start >= min_length:
                    span_start = match.start() if self.whole_assignments else start
                    findings.append(
                        (
                            kind,
                            span_start,
                            end,
                            (
                                self.model.cost(text[start:end])
                                if kind == "assign"
                                else None
                            ),
                        )
                    )
                    covered[start:end] = b"\1" * (end - start)
        for start, end in {
            bounds for pattern in _CONTEXT_PATTERNS for bounds in _values(pattern, text)
        }:
            if 0 in covered[start:end] and not re.fullmatch(
                _PLACEHOLDER_PATTERN, text[start:end]
            ):
                if (cost := self.model.cost(text[start:end])) >= self.min_guess_cost:
                    findings.append(("password", start, end, cost))
        return sorted(
            findings, key=lambda span: (span[1], KINDS.index(span[0]), span[2])
        )


def with_secrets(
    docs: DataFrame, scanner: SecretScanner, text: str = "text"
) -> DataFrame:
    """Add ``secrets``, an array of ``SPAN_TYPE`` with all secrets in the text. It is empty for null or empty text.

    A span covers the secret, and also its key if the scanner sets ``whole_assignments``. Spans of different kinds may
    overlap. ``guess_cost`` refers to the value and is set for ``assign`` and ``password`` spans. Duplicate rows get
    identical arrays, and empty input gives empty output. An existing ``secrets`` column is replaced.
    """

    def scan_batch(texts: pa.Array) -> list:
        return [
            [scanner.spans(text) if text else [] for text in _prefilter_texts(texts)]
        ]

    return with_arrow_columns(
        docs, sanitize_text(text), scan_batch, f"secrets array<{SPAN_TYPE}>"
    )


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner,
    text: str = "text",
    mask: str = "[SECRET]",
    length: str | None = None,
) -> DataFrame:
    """Replace each secret with ``mask``, merging overlapping spans. Null texts and rows without secrets are unchanged.

    If the column named by ``length`` exists, it is updated to the new character count for redacted rows.
    """

    def redact_text(text: str) -> str | None:
        segments, cursor = [], 0
        for _, start, end, _ in scanner.spans(text):
            if start > cursor or not segments:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return mask.join([*segments, text[cursor:]]) if segments else None

    def redact_batch(texts: pa.Array) -> list:
        return [[text and redact_text(text) for text in _prefilter_texts(texts)]]

    redacted_col = unique_column_name(docs, "_redacted")
    scanned_df = with_arrow_columns(
        docs, sanitize_text(text), redact_batch, f"{redacted_col} string"
    )
    if length in docs.columns:
        scanned_df = scanned_df.withColumn(
            length, F.coalesce(F.length(redacted_col), named(length))
        )
    return scanned_df.withColumn(text, F.coalesce(redacted_col, named(text))).drop(
        redacted_col
    )


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Return the texts as a list, replacing those that cannot contain a secret with None."""
    # Avoid Arrow's if_else here: it misreads string arrays that are slices of a larger array.
    match_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        texts[row].as_py() if is_candidate else None
        for row, is_candidate in enumerate(match_mask)
    ]


def _values(pattern: str, text: str) -> Iterator[tuple[int, int]]:
    return (
        match.span(match.lastindex) for match in re.finditer(pattern, text, re.ASCII)
    )
