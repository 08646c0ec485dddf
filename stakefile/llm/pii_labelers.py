"""PII type definitions and the weak labelers that vote on candidate matches.

The patterns are written so that Java's regex engine matches them in linear time and without
recursion, even on very long runs of digits or letters.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple


class PiiType(NamedTuple):
    """The candidate pattern and the positive and negative signals for one PII type.

    `check` is a SQL predicate over the candidate's `value` and `digits`. `known` and `public` are
    gazetteer patterns for personal and non-personal values. `cues` and `counter_cues` are context
    words that may appear shortly before the candidate. If `certain` is set, a candidate is always
    reported when its check passes.
    """

    name: str
    pattern: str
    check: str | None = None
    known: str | None = None
    public: str | None = None
    cues: str = ""
    counter_cues: str = "order invoice isbn serial version build commit checksum"
    certain: bool = False


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Common given names in English, German, French and Spanish.
_GIVEN_NAMES = """
    Alice Ana Andrew Anna Antonio Barbara Carlos Carmen Catherine Charles Claire Daniel David
    Elizabeth Emily Emma Francisco Hans Isabel James Javier Jean Jennifer Jessica John José Joseph
    Juan Julia Karen Klaus Laura Linda Luis Manuel Maria María Marie Mary Matthew Michael Michel
    Monika Nathalie Nicolas Olivia Patricia Paul Peter Petra Pierre Richard Robert Sabine Sarah
    Sophie Stefan Susan Thomas Ursula William Wolfgang
"""
# Words indicating that a capitalised word pair names an institution, a place or a licence.
_NON_PERSON_WORDS = """
    Bank Center College Commons Company Foundation Group Hospital Inc Institute License Ltd Museum
    Park Public School Street University
"""
_LUHN = """aggregate(
    sequence(1, length(digits)), 0, (total, n) -> total + IF(n % 2 = 1,
        int(substring(digits, -n, 1)),
        int(substring('0246813579', int(substring(digits, -n, 1)) + 1, 1)))) % 10 = 0"""
_MOD_97 = """aggregate(
    regexp_extract_all(substring(value, 5) || left(value, 4), '[A-Z0-9]', 0), 0,
    (rest, sign) -> int(rest || conv(sign, 36, 10)) % 97) = 1"""
_EMAIL_LOCAL_PART = "[A-Za-z0-9._%+-]"
_TITLE = _regex_alternation("Mr Mrs Ms Dr Prof")
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}++"

PII_TYPES = (
    PiiType(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_PART})){_EMAIL_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        check="true",
        known=rf"(?i)@{_regex_alternation('gmail yahoo outlook hotmail icloud proton gmx orange')}\.",
        public=rf"(?i)^{_regex_alternation('info support sales admin contact noreply no-reply')}@",
        cues="mail email contact write correo courriel",
        certain=True,
    ),
    PiiType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        check=r"forall(split(value, r'\.'), part -> part RLIKE '^0*+(1?.?.?|2[0-4].|25[0-5])$')",
        public=r"^(?:0|10|127|192\.168|255)\.",
        cues="ip address client login from",
        certain=True,
    ),
    PiiType(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        check=f"IF(length(digits) BETWEEN 14 AND 19, {_LUHN}, false)",
        known=r"^(?:4[0-9]|5[1-5]|3[47]|6[05])(?:[ -]?[0-9]){13,14}$",
        cues="card visa mastercard amex karte kreditkarte carte tarjeta",
        certain=True,
    ),
    PiiType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        check="length(digits) BETWEEN 10 AND 15",
        known=rf"^\+{_regex_alternation('1 33 34 44 49 52 61 86 91')}[ (.-]",
        cues="call phone tel mobile fax telefon téléphone teléfono",
        certain=True,
    ),
    PiiType(
        "local_phone",
        r"[(0-9](?<![0-9+(].|[0-9)][ .-].)[0-9]{2,3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        known=r"^\([2-9][0-9]{2}\) ",
        public=rf"^\(?{_regex_alternation('800 833 844 855 866 877 888')}",
        cues="call phone tel mobile fax telefon téléphone teléfono",
    ),
    PiiType(
        "spelled_email",
        rf"(?<!{_EMAIL_LOCAL_PART}){_EMAIL_LOCAL_PART}++ ?[\[(]at[\])] ?[A-Za-z0-9-]++"
        r"(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++",
        check="true",
        public=rf"(?i)^{_regex_alternation('info support sales admin contact noreply no-reply')}\b",
        cues="mail email contact write correo courriel",
    ),
    PiiType(
        "national_id",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        check="value NOT RLIKE '^(000|666|9)|-00-|0000$'",
        cues="ssn security id",
    ),
    PiiType(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[0-9]{1,3})?",
        check=_MOD_97,
        cues="iban account konto compte cuenta",
    ),
    PiiType(
        "birth_date",
        r"[0-9](?<![0-9].)(?:[0-9]?[./][0-9]{1,2}[./][0-9]{4}|[0-9]{3}(?:-[0-9]{2}){2})(?![0-9])",
        cues="born birth birthday dob geboren né née nacido nacida",
    ),
    PiiType(
        "address",
        rf"[0-9](?<![0-9.].)[0-9]{{0,4}}(?: {_CAPITALISED_WORD}){{2,4}}+",
        known=rf" {_regex_alternation('Avenue Boulevard Drive Lane Road Street Way')}\b",
        cues="address lives live living resides",
    ),
    PiiType(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++ (?!{_TITLE}\b){_CAPITALISED_WORD}(?! {_CAPITALISED_WORD})",
        known=f"^{_regex_alternation(_GIVEN_NAMES)} ",
        public=rf"\b{_regex_alternation(_NON_PERSON_WORDS)}\b",
        cues="mr mrs ms dr prof dear name signed herr frau monsieur madame señor señora",
        counter_cues="saint hotel",
    ),
    PiiType(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{16,}+",
        known=f"^{_regex_alternation('AKIA ASIA AIza ghp_ glpat- sk_live_ xoxb- xoxp-')}",
        cues="password passwd token secret key api_key apikey bearer",
    ),
)


def case_by_pii_type(build_expr: Callable[[PiiType], str | None]) -> str:
    """Build a SQL CASE expression that dispatches on `kind`, an index into `PII_TYPES`."""
    cases = [
        f"WHEN {type_index} THEN {sql}"
        for type_index, pii_type in enumerate(PII_TYPES)
        if (sql := build_expr(pii_type))
    ]
    return f"CASE kind {' '.join(cases)} END" if cases else "NULL"


def _value_matches(pattern: str | None) -> str | None:
    return pattern and f"value RLIKE r'{pattern}'"


def _preceded_by(words: str) -> str:
    """Build a SQL predicate: one of `words` precedes the candidate, with at most two in between."""
    return (
        rf"before RLIKE r'(?iU)\b{_regex_alternation(words)}\W++(?:\w++\W++){{0,2}}$'"
    )


def _vote_if(condition: str, vote: int) -> str:
    return f"IF({condition}, {vote}, 0)"


# Each labeler votes 1 for PII, -1 for not PII, or 0 to abstain.
LABELERS = {
    "regex_check": f"coalesce(2 * int({case_by_pii_type(lambda pii_type: pii_type.check)}) - 1, 0)",
    "regex_placeholder": _vote_if(r"value RLIKE r'(?i)(\w)\1{5}|123456|x{4}'", -1),
    "gazetteer_known": _vote_if(
        case_by_pii_type(lambda pii_type: _value_matches(pii_type.known)), 1
    ),
    "gazetteer_public": _vote_if(
        case_by_pii_type(lambda pii_type: _value_matches(pii_type.public)), -1
    ),
    "context_cue": _vote_if(
        case_by_pii_type(lambda pii_type: _preceded_by(pii_type.cues)), 1
    ),
    "context_counter_cue": _vote_if(
        case_by_pii_type(lambda pii_type: _preceded_by(pii_type.counter_cues)), -1
    ),
}
# Features used by the final classifier in addition to the labeler votes.
FEATURES = {
    "is_long": "int(length(value) > 15)",
    "is_assigned": r"int(before RLIKE r'[:=]\W{0,2}$')",
    "starts_sentence": r"int(before RLIKE r'(?:^|\n|[.!?] )\z')",
}
