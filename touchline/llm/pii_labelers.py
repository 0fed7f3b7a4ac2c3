"""Weak labelers for doubtful spans. Each votes 1 for personal data, -1 against, or 0 where it knows nothing."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from touchline.llm.pii_patterns import TITLES, digits_of, passes_luhn

_CONTEXT_CHARACTERS = 48
_CONTEXT_WORDS = 4

# Common given names and surnames of English, German, French and Spanish speakers.
_GIVEN_NAMES = frozenset(
    """alice ana andrea andreas andrew anna anthony antonio barbara bob brian camille carlos carmen carol charles
    christopher claire daniel david elizabeth emily emma francisco george hans helen isabel jacques james jane javier
    jean jennifer jessica john jose josé joseph juan julia jürgen karen kevin klaus laura linda lisa louis lucia luis
    manuel margaret maria marie mark maría mary matthew michael michel miguel monika nancy nathalie nicolas olivia
    patricia paul pedro peter philippe pierre richard robert sabine sandra sarah sophie stefan steven susan thomas
    ursula william wolfgang""".split()
)
_SURNAMES = frozenset(
    """adams allen anderson baker becker bernard brown clark davis doe dubois dupont durand evans fernandez fernández
    fischer garcia garcía gonzalez gonzález harris hernandez hoffmann jackson johnson jones laurent lee lefebvre leroy
    lewis lopez lópez martin martinez martínez meyer miller moore moreau müller nguyen patel perez petit pérez robinson
    rodriguez rodríguez sanchez schmidt schneider schulz smith sánchez taylor thomas thompson wagner walker weber white
    williams wilson wright""".split()
)
# Words indicating that a capitalised phrase names a place, organisation or work rather than a person.
_NON_PERSON_WORDS = frozenset(
    """act airport association avenue bank bridge church city college commons company corporation county foundation
    general hospital hotel inc institute international island lake license ltd museum national north park public river
    road saint san school software south square states station street united university""".split()
)
_MAIL_HOSTS = frozenset(
    "aol com de edu es fr gmail gmx hotmail icloud net org outlook yahoo".split()
)
_PLACEHOLDERS = frozenset(
    "changeme dummy example none null password placeholder redacted required sample your".split()
)

# Context keywords for each kind of PII, followed by keywords for non-personal identifiers.
_CUES = {
    "mailbox": "contact correo courriel email mail reach write".split(),
    "ssn": "security social ssn taxpayer".split(),
    "iban": "account bank compte cuenta iban konto transfer".split(),
    "birthdate": "birth birthday born dob geboren geburtsdatum nacida nacido nacimiento naissance".split(),
    "telephone": "call cell fax mobile phone tel telefon telephone teléfono téléphone".split(),
    "account": "account amex card carte compte cuenta konto passport tarjeta visa".split(),
    "secret": "apikey key passwd password pwd secret token".split(),
    "address": "address adresse dirección habite live lives resides ship vive wohnt".split(),
    "name": "appelle called contact dear heiße llamo name named patient regards signed sincerely".split(),
}
_NON_PII_CUES = frozenset(
    "article build invoice isbn issue item model order part serial sku ticket version".split()
)

_STRICT_FORMATS = {
    "mailbox": r".+[\[(](?i:dot)[\])].+",
    "ssn": r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
    "telephone": r"(\([2-9]\d\d\) ?|[2-9]\d\d[.-])\d{3}[.-]\d{4}|0[1-9]([ .]\d\d){4}",
    "account": r"3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "secret": r"AKIA\w+|(?=\D*\d)(?=[^A-Za-z]*[A-Za-z]).{10,}",
    "address": r"\d+,? .+ (Street|Road|Avenue|Boulevard|Lane)|\d+,? rue .+|.+straße \d+|Calle .+",
}


@dataclass(frozen=True)
class Candidate:
    """A candidate PII span, with its lowercased `words` and the context words `before` and `after` it."""

    kind: str
    value: str
    words: list[str]
    before: list[str]
    after: list[str]

    @classmethod
    def at(cls, text: str, kind: str, start: int, end: int) -> Candidate:
        bounds = (
            max(0, start - _CONTEXT_CHARACTERS),
            start,
            end,
            end + _CONTEXT_CHARACTERS,
        )
        before, words, after = (
            re.findall(r"[^\W_]+", text[left:right].lower())
            for left, right in pairwise(bounds)
        )
        return cls(
            kind,
            text[start:end],
            words,
            before[-_CONTEXT_WORDS:],
            after[:_CONTEXT_WORDS],
        )

    def traits(self) -> list[str]:
        """Return the classifier's non-vote features: the span's word shape and context words, prefixed by kind."""
        char_classes = (
            "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
            for c in self.value
        )
        shape = re.sub(r"([Aa])\1+", r"\1", "".join(char_classes))
        context = [f"after {word}" for word in self.before[-2:]] + [
            f"before {word}" for word in self.after[:1]
        ]
        return [
            f"{self.kind} {feature}" for feature in ["", f"shape {shape}", *context]
        ]


Labeler = Callable[[Candidate], int]


def strict_format(span: Candidate) -> int:
    return int(
        span.kind in _STRICT_FORMATS
        and bool(re.fullmatch(_STRICT_FORMATS[span.kind], span.value))
    )


def checksum(span: Candidate) -> int:
    if span.kind == "iban":
        iban = span.value.replace(" ", "")
        return (
            1
            if int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
            else -1
        )
    if span.kind == "account" and len(digits_of(span.value)) >= 15:
        return 1 if passes_luhn(digits_of(span.value)) else -1
    return 0


def filler(span: Candidate) -> int:
    """Vote against placeholder values such as `000-00-0000`, `<your token>` or a name with repeated words."""
    has_repeats = span.kind == "name" and len(set(span.words)) < len(span.words)
    is_placeholder = span.kind == "secret" and (
        span.value[0] in "<{$" or not _PLACEHOLDERS.isdisjoint(span.words)
    )
    return -int(has_repeats or is_placeholder or len(set("".join(span.words))) <= 1)


def mere_words(span: Candidate) -> int:
    """Vote against lowercase values without digits, which after `secret:` or `token:` are usually prose."""
    return -int(
        span.kind == "secret" and span.value.islower() and not digits_of(span.value)
    )


def given_name(span: Candidate) -> int:
    return int(
        span.kind in ("name", "mailbox")
        and not _GIVEN_NAMES.isdisjoint(span.words[:-1])
    )


def surname(span: Candidate) -> int:
    return int(span.kind == "name" and span.words[-1] in _SURNAMES)


def impersonal_name(span: Candidate) -> int:
    return -int(span.kind == "name" and not _NON_PERSON_WORDS.isdisjoint(span.words))


def mail_host(span: Candidate) -> int:
    return int(span.kind == "mailbox" and not _MAIL_HOSTS.isdisjoint(span.words))


def title_before(span: Candidate) -> int:
    return int(
        span.kind == "name"
        and any(word.title() in TITLES.split("|") for word in span.before[-1:])
    )


def cue_before(span: Candidate) -> int:
    return int(
        any(word in _CUES[span.kind] for word in [*span.before, *span.words[:1]])
    )


def impersonal_cue(span: Candidate) -> int:
    return -int(
        span.kind not in ("name", "secret")
        and not _NON_PII_CUES.isdisjoint(span.before[-2:])
    )


def unannounced(span: Candidate) -> int:
    """Vote against dates, numbers and capitalised phrases without supporting evidence, as they are rarely PII."""
    is_common_kind = span.kind in ("birthdate", "telephone", "account", "name")
    has_evidence = (
        cue_before(span)
        or title_before(span)
        or strict_format(span)
        or (given_name(span) and surname(span))
    )
    return -int(is_common_kind and not has_evidence)


PATTERN_LABELERS = (strict_format, checksum, filler, mere_words)
GAZETTEER_LABELERS = (given_name, surname, impersonal_name, mail_host)
CONTEXT_LABELERS = (title_before, cue_before, impersonal_cue, unannounced)
LABELERS: tuple[Labeler, ...] = PATTERN_LABELERS + GAZETTEER_LABELERS + CONTEXT_LABELERS
