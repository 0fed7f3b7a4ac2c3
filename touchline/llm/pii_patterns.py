"""Where personal data may stand in a text: matches that are certain, and looser ones that need a vote.

Every pattern takes linear time. Each has a `trigger`, a cheap test that every text with a match passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex


@dataclass(frozen=True)
class Pattern:
    """A PII regex whose span is the `value` group, if defined. Matches rejected by `accepts` are not rescanned."""

    kind: str
    trigger: str
    expression: str
    accepts: Callable[[str], bool] = bool


def digits_of(value: str) -> str:
    return "".join(character for character in value if "0" <= character <= "9")


def passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _is_ipv4_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    return 16 <= len(digits_of(value)) <= 19 and passes_luhn(digits_of(value))


_ANY_DIGIT = "[0-9]"
_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"

# A leftmost match begins at the start of a run or the end of the previous match. Anchoring there avoids quadratic time.
HIGH_CONFIDENCE_PATTERNS = (
    Pattern(
        "email",
        "@",
        rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Pattern("ip", _ANY_DIGIT, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address),
    Pattern("card", _ANY_DIGIT, r"[0-9]++(?:[ -][0-9]++)*+", _is_card_number),
    Pattern(
        "phone",
        _ANY_DIGIT,
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(digits_of(value)) <= 15,
    ),
)

TITLES = "Mr|Mrs|Ms|Miss|Mx|Dr|Prof|Herr|Frau|Mme|Mlle|Sr|Sra|Srta"
_STREET_TYPES = (
    "Street|St|Road|Rd|Avenue|Ave|Boulevard|Blvd|Lane|Drive|Way|Court|Place|Square"
)
_NAME = r"\p{Lu}\p{Ll}{1,24}+(?:-?\p{Lu}\p{Ll}{1,24}+)?"
_CAPITALISED = r"\p{Lu}\p{Ll}{1,24}"
_AT = r" ?[\[(](?i:at)[\])] ?"
_DOT = r"(?: ?[\[(](?i:dot)[\])] ?|\.)"
_SECRET_NAMES = "password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key"
_NUMBER_START = r"(?<![\w(]|[0-9][ .-])"
_NUMBER_END = r"(?![ .-]?[0-9]|\w)"
_AREA_CODE = r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])"

AMBIGUOUS_PATTERNS = (
    Pattern(
        "mailbox",
        _AT,
        rf"(?<![\w.+-])[\w.+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{2,63}}+){{1,4}}",
    ),
    Pattern("ssn", _ANY_DIGIT, r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    Pattern(
        "iban",
        _ANY_DIGIT,
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    ),
    Pattern(
        "birthdate",
        _ANY_DIGIT,
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
    ),
    Pattern(
        "telephone",
        _ANY_DIGIT,
        rf"{_NUMBER_START}{_AREA_CODE}(?:[0-9]{{2,4}}[ .-]){{1,3}}[0-9]{{2,4}}{_NUMBER_END}",
    ),
    Pattern(
        "account",
        _ANY_DIGIT,
        rf"{_NUMBER_START}[0-9](?:[ -]?[0-9]){{7,18}}+{_NUMBER_END}",
    ),
    Pattern(
        "secret",
        "AKIA|gh[pousr]_|xox[abp]-",
        r"\b(?:AKIA[A-Z0-9]{16}|gh[pousr]_\w{36}|xox[abp]-[\w-]{20,80})\b",
    ),
    Pattern(
        "secret",
        "[=:]",
        rf"""(?i:{_SECRET_NAMES})["']? ?[=:] ?["']?(?P<value>[^\s"',;]{{6,}}+)""",
    ),
    Pattern(
        "address",
        _ANY_DIGIT,
        rf"\b[0-9]{{1,5}} (?:{_NAME} ){{1,3}}(?:{_STREET_TYPES})\b",
    ),
    Pattern(
        "address",
        _ANY_DIGIT,
        rf"\b[0-9]{{1,4}},? (?:rue|avenue|boulevard)(?: de| du| des| la){{0,2}} {_NAME}\b",
    ),
    Pattern(
        "address",
        _ANY_DIGIT,
        rf"\b(?:{_CAPITALISED}(?:straße|weg|platz|allee)|Calle {_NAME},?) [0-9]{{1,4}}\b",
    ),
    # Match two to four capitalised words, unless they are part of a longer run such as a headline.
    Pattern(
        "name",
        r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}",
        rf"(?=\p{{Lu}})(?<![\w-]|{_CAPITALISED} )(?!(?:{TITLES})\b){_NAME}(?: {_NAME}){{1,3}}+(?!\w| {_CAPITALISED})",
    ),
    Pattern(
        "name",
        rf"(?:{TITLES})\.? \p{{Lu}}",
        rf"\b(?:{TITLES})\.? (?P<value>{_NAME}(?: {_NAME}){{0,2}})\b",
    ),
)


def matches(
    texts: pa.Array, patterns: Sequence[Pattern]
) -> Iterator[tuple[int, str, list[tuple[str, int, int]]]]:
    """Yield the row index, text and distinct `(kind, start, end)` spans, in code points, for each matching text."""
    trigger_masks = {
        trigger: pc.match_substring_regex(texts, trigger).to_numpy(zero_copy_only=False)
        for trigger in {pattern.trigger for pattern in patterns}
    }
    compiled = [(pattern, regex.compile(pattern.expression)) for pattern in patterns]
    for row in np.flatnonzero(np.any(list(trigger_masks.values()), axis=0)).tolist():
        text = texts[row].as_py()
        spans = [
            (pattern.kind, *match.span(expression.groupindex.get("value", 0)))
            for pattern, expression in compiled
            if trigger_masks[pattern.trigger][row]
            for match in expression.finditer(text)
            if pattern.accepts(match[0])
        ]
        if spans:
            yield row, text, list(dict.fromkeys(spans))
