"""Extract candidate PII spans from text. Classification happens downstream."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import regex

KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "address", "name")

CANDIDATES_SCHEMA = (
    "candidates array<struct<kind: string, start: int, end: int, certain: boolean, valid: boolean,"
    " surface: string, before: string, after: string>>"
)

_CONTEXT_CHARS = 32


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if "0" <= character <= "9"]


def _passes_luhn(text: str) -> bool:
    digits = _extract_digits(text)
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _is_card(text: str) -> bool:
    return 16 <= len(_extract_digits(text)) <= 19 and _passes_luhn(text)


def _is_ip(text: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in text.split(".")
    )


def _is_phone(text: str) -> bool:
    return 8 <= len(_extract_digits(text)) <= 15


def _is_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


@dataclass(frozen=True)
class _CandidatePattern:
    """A regex that runs only on texts matching the `clue` prefilter.

    A match of a `certain` pattern is treated as PII if it passes `check` and is dropped otherwise. For all
    other patterns, the validation result is just an additional signal.
    """

    kind: str
    clue: str
    pattern: str
    check: Callable[[str], bool] | None = None
    certain: bool = False


# The leading assertions in the first two patterns do not change the matches; they stop the search from
# restarting inside a long run of letters or digits.
_CANDIDATE_PATTERNS = (
    _CandidatePattern(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        certain=True,
    ),
    _CandidatePattern(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip, certain=True
    ),
    _CandidatePattern(
        "card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card, certain=True
    ),
    _CandidatePattern(
        "phone", "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, certain=True
    ),
    _CandidatePattern(
        "email",
        r"[\[(]at",
        r"\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]{1,63}){1,8}",
    ),
    _CandidatePattern(
        "ip", ":", r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    _CandidatePattern(
        "iban",
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        _is_iban,
    ),
    _CandidatePattern(
        "national_id", "[0-9]", r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"
    ),
    _CandidatePattern(
        "card", "[0-9]", r"(?<![\w-])[0-9](?:[ -]?[0-9]){12,18}\b", _passes_luhn
    ),
    _CandidatePattern(
        "phone",
        "[0-9]",
        r"(?<![\w.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9][0-9 .-]{4,11}[0-9]\b",
    ),
    _CandidatePattern("address", "[0-9]", r"\b[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}\b"),
    _CandidatePattern(
        "name",
        " ",
        r"(\p{Lu}(?<!\w.)\p{Ll}++) (?!\1\b)\p{Lu}\p{Ll}++\b(?! \p{Lu}\p{Ll})",
    ),
)


def propose(texts: pa.Array) -> list[list]:
    """Extract each text's candidates as `CANDIDATES_SCHEMA`, sorted by kind and then start offset.

    A candidate that is not `certain` is dropped if it overlaps a previously extracted one.
    """
    patterns = [(spec, regex.compile(spec.pattern)) for spec in _CANDIDATE_PATTERNS]
    return [[_candidates(text, patterns) for text in texts.to_pylist()]]


def _candidates(
    text: str, patterns: list[tuple[_CandidatePattern, regex.Pattern]]
) -> list[tuple]:
    matched_prefilters = {
        prefilter
        for prefilter in {spec.clue for spec in _CANDIDATE_PATTERNS}
        if re.search(prefilter, text)
    }
    candidates, covered = [], bytearray(len(text))
    for spec, pattern in patterns:
        for match in pattern.finditer(text) if spec.clue in matched_prefilters else ():
            start, end = match.span()
            valid = spec.check and spec.check(match[0])
            if (valid is False) if spec.certain else any(covered[start:end]):
                continue
            covered[start:end] = b"\1" * (end - start)
            context = (
                text[max(start - _CONTEXT_CHARS, 0) : start],
                text[end : end + _CONTEXT_CHARS],
            )
            candidates.append(
                (spec.kind, start, end, spec.certain, valid, match[0], *context)
            )
    return sorted(
        candidates, key=lambda candidate: (KINDS.index(candidate[0]), candidate[1])
    )
