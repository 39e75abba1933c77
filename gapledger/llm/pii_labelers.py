"""Cheap, noisy labeling functions for PII candidates. Each votes 1 (PII), -1 (not PII) or 0 (abstain)."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard formats for each PII kind.
_FORMAT_PATTERNS = {
    "email": r"^[\w.+-]{1,64} ?(@|[\[(]at[\])]).{1,255}[A-Za-z]{2}$",
    "ip": r"^([1-9][0-9]{0,2}(\.[0-9]{1,3}){3}|[23][0-9A-Fa-f]{3}:.*)$",
    "card": r"^([0-9]{4}([ -]?[0-9]{4}){3}|3[0-9]{3}[ -]?[0-9]{6}[ -]?[0-9]{4,5})$",
    "phone": r"^(\+.*|(\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|0[1-9]([ .][0-9]{2}){4})$",
    "national_id": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
}

# Dates, year ranges, and runs of a single repeated digit.
_FALSE_POSITIVE_PATTERN = (
    r"^((19|20)[0-9]{2}[./-][01][0-9][./-][0-3][0-9]|[0-3][0-9][./-][0-3][0-9][./-](19|20)[0-9]{2}"
    r"|(19|20)[0-9]{2}[ -](19|20)[0-9]{2}$|(?<digit>[0-9])([ .-]?\k<digit>){7,18}$)"
)

# Per kind, a regex that extracts the lookup key from the lower-cased candidate, and the values that indicate PII:
# top-level domains, card issuer prefixes, calling codes, country codes, street suffixes and given names.
_GAZETTEERS = {
    "email": (
        r"\b([a-z]{1,24})$",
        "at au be br ca ch cn com de edu es eu fr gov in info io it jp mx net nl org uk",
    ),
    "card": (
        r"^(4|[0-9]{2})",
        "22 23 24 25 26 27 30 34 35 36 37 38 4 51 52 53 54 55 60 62 64 65",
    ),
    "phone": (
        r"^\+([17]|[0-9]{2})",
        "1 20 27 30 31 32 33 34 39 41 43 44 45 46 47 48 49 52 54 55 61 7 81 82 86 90 91",
    ),
    "iban": (
        r"^([a-z]{2})",
        "at be ch cz de dk es fi fr gb gr hu ie it lu nl no pl pt ro se",
    ),
    "address": (
        r" (\S+)$",
        "ave avenue blvd boulevard court drive lane place rd road square st street terrace way",
    ),
    "name": (
        r"^(\S+)",
        "ahmed alice ana andreas anna antonio barbara carlos carmen charles claire daniel david elena elizabeth emily "
        "emma fatima francisco françois hans isabel jacques james jane javier jean jennifer john jorge josé joseph "
        "juan julia jürgen karen klaus laura linda lucía luis manuel margaret maria marie maría mary michael michel "
        "mohammed monika nathalie nicolas olivia patricia paul pedro peter philippe pierre priya richard robert "
        "sabine sarah sophie stefan susan thomas ursula wei william wolfgang yuki",
    ),
}

# Values that look like PII but identify no individual: role mailboxes, private networks, toll-free numbers,
# places and organisations.
_NON_PERSONAL_PATTERNS = {
    "email": r"^(abuse|admin|contact|info|no-?reply|postmaster|sales|support|webmaster)\b",
    "ip": r"^(0\.|10\.|127\.|192\.168\.|255\.|fe80:)",
    "phone": r"^(\+1)?[ (]*8(00|33|44|55|66|77|88)\b",
    "name": r"\b(bank|city|college|company|county|foundation|group|inc|institute|licen[cs]e|ltd|new|north|public"
    r"|river|saint|san|south|states|street|the|united|university)\b",
}

# Context words that typically precede each PII kind, in English, German, French and Spanish.
_POSITIVE_CUES = {
    "email": "e-?mail|mail|contact|write|kontakt|courriel|correo",
    "ip": "ip|ipv6|client|host|login|adresse",
    "card": "card|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta",
    "phone": "call|phone|tel|mobile|cell|fax|telefon|handy|téléphone|tél|teléfono|móvil",
    "iban": "iban|account|konto|compte|cuenta",
    "national_id": "ssn|security|taxpayer",
    "address": "address|lives|resides|ship|wohnt|adresse|dirección",
    "name": "mr|mrs|ms|dr|prof|dear|name|named|signed|regards|patient|herr|frau|monsieur|madame|señor|señora",
}

# Context words that precede a non-PII number, and units that follow a quantity.
_NEGATIVE_CUES = (
    "build|invoice|isbn|item|model|order|release|serial|sku|ticket|tracking|version"
)
_UNITS = r"^ ?(%|(bytes|dollars|eur|euros|kg|km|mb|ms|people|usd)\b)"


@dataclass(frozen=True)
class Labeler:
    """A labeling function and its prior accuracy."""

    vote: Callable[[Column], Column]
    presumed_accuracy: float


def _vote_on_format(candidate: Column) -> Column:
    surface = candidate["surface"]
    return F.when(surface.rlike(_FALSE_POSITIVE_PATTERN), -1).otherwise(
        _matches_kind_pattern(candidate, surface, _FORMAT_PATTERNS)
    )


def _vote_on_validity(candidate: Column) -> Column:
    return F.coalesce(2 * candidate["valid"].cast("int") - 1, F.lit(0))


def _vote_on_gazetteer(candidate: Column) -> Column:
    votes = []
    for kind, (key_pattern, entries) in _GAZETTEERS.items():
        key = F.regexp_extract(F.lower(candidate["surface"]), key_pattern, 1)
        votes.append(
            F.when(
                (candidate["kind"] == kind) & (key != ""),
                2 * key.isin(entries.split()).cast("int") - 1,
            )
        )
    return F.coalesce(*votes, F.lit(0))


def _vote_on_non_personal(candidate: Column) -> Column:
    return -_matches_kind_pattern(
        candidate, F.lower(candidate["surface"]), _NON_PERSONAL_PATTERNS
    )


def _vote_on_positive_cue(candidate: Column) -> Column:
    return _matches_kind_pattern(
        candidate,
        F.lower(candidate["before"]),
        {kind: _preceding_cue_pattern(cue) for kind, cue in _POSITIVE_CUES.items()},
    )


def _vote_on_negative_cue(candidate: Column) -> Column:
    has_negative_cue = F.lower(candidate["before"]).rlike(
        _preceding_cue_pattern(_NEGATIVE_CUES)
    )
    return -(has_negative_cue | F.lower(candidate["after"]).rlike(_UNITS)).cast("int")


def _preceding_cue_pattern(cues: str) -> str:
    """Build a regex matching text that ends with a cue word followed by at most two more words."""
    return rf"(?U)\b({cues})\b(\W+\w+){{0,2}}\W*$"


def _matches_kind_pattern(
    candidate: Column, text: Column, patterns: Mapping[str, str]
) -> Column:
    """Return 1 if `text` matches the pattern for the candidate's kind, otherwise 0."""
    matches = [
        F.when(candidate["kind"] == kind, text.rlike(pattern))
        for kind, pattern in patterns.items()
    ]
    return F.coalesce(*matches, F.lit(False)).cast("int")


LABELERS = {
    "form": Labeler(_vote_on_format, 0.75),
    "check": Labeler(_vote_on_validity, 0.95),
    "gazetteer": Labeler(_vote_on_gazetteer, 0.8),
    "impersonal": Labeler(_vote_on_non_personal, 0.9),
    "cue": Labeler(_vote_on_positive_cue, 0.9),
    "counter_cue": Labeler(_vote_on_negative_cue, 0.9),
}
