"""PII kind definitions: the candidate patterns and the rules each labeler applies.

All patterns use Java regex syntax. Quantifiers are possessive and only match from the start of a run, so a scan
takes linear time and constant stack space on any text.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class PiiKind(NamedTuple):
    """Detection rules for one kind of PII. A labeler abstains if its field is unset."""

    name: str
    # Candidates are the leftmost non-overlapping matches. The hint is a prefilter: texts without it are skipped.
    pattern: str
    hint: str
    # Whether a candidate that passes the check is reported regardless of the labelers' votes.
    certain: bool = False
    check: Callable[[Column], Column] | None = None
    # The expected format of the whole value.
    form: str | None = None
    # Positive and negative gazetteers, and context keywords that typically precede a value.
    listed: str | None = None
    harmless: str | None = None
    cues: str | None = None


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike(r"\A0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})\z"),
    )


def _is_card(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = F.aggregate(
        F.transform(F.split(F.reverse(_digits(value)), ""), luhn_term),
        F.lit(0),
        lambda a, b: a + b,
    )
    return F.when(F.length(_digits(value)).between(13, 19), total % 10 == 0).otherwise(
        False
    )


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    """Validate the IBAN checksum: move the first four characters to the end, map letters to 10-35, expect 1 mod 97."""
    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), r"\A(.{4})(.*)", "$2$1")
    numbers = F.transform(
        F.split(rotated, ""), lambda character: F.conv(character, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )
        == 1
    )


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Gazetteers. These are intentionally short: a miss only makes the labeler abstain.
GIVEN_NAMES = _regex_alternation(
    "Ahmed Alice Ana Anna Antonio Carlos Carmen Daniel David Elena Elizabeth Emma Fatima Hans James Jane Jean "
    "Jennifer John José Juan Julia Laura Luis Maria Marie Mary Michael Mohammed Olga Paul Peter Pierre Priya "
    "Robert Sarah Sophie Thomas Wei William"
)
TITLES = _regex_alternation(
    "Dear Dr Frau Herr Madame Miss Monsieur Mr Mrs Ms Prof Señor Señora"
)
OPENING_WORDS = _regex_alternation("Ask Call Contact From Hello Hi Thanks The To With")
NON_PERSON_WORDS = _regex_alternation(
    "Avenue Bank City College Commons Company County Foundation General Group Institute License New Public "
    "River School States Street United University Version"
)
EMAIL_TLDS = _regex_alternation("com de edu es fr gov io net org uk")
ROLE_MAILBOXES = _regex_alternation(
    "abuse admin info no-reply noreply postmaster sales support webmaster"
)
CARD_ISSUERS = _regex_alternation("2[2-7] 3[457] 4 5[1-5] 6011 62 65")
CALLING_CODES = _regex_alternation("1 3[0-469] 4[0-9] 5[1-8] 6[0-6] 7 8[1246] 9[0-58]")
IBAN_COUNTRIES = _regex_alternation("AT BE CH DE DK ES FI FR GB IE IT NL NO PL PT SE")
KEY_PREFIXES = _regex_alternation("AIza AKIA ASIA ghp_ sk_live_ xox[abp]-")
PLACEHOLDERS = _regex_alternation(
    "changeme example false none null password placeholder redacted required true xxxx your"
)

# Context keywords indicating that the following number or code is not PII.
NON_PII_CUES = _regex_alternation(
    "build checksum commit invoice isbn md5 order release serial sha[0-9]* sku tracking version"
)

_EMAIL_CUES = _regex_alternation("contact correo courriel e-?mail mail write")
_HOST_CUES = _regex_alternation("address client host ip login")
_CARD_CUES = _regex_alternation("amex card carte credit karte mastercard tarjeta visa")
_PHONE_CUES = _regex_alternation(
    "call cell fax mobile phone tel telefon teléfono téléphone"
)
_SECRET_CUES = _regex_alternation("apikey bearer key passwd password pwd secret token")

_LOCAL_PART = "[A-Za-z0-9._%+-]"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_NOT_IN_NUMBER = r"(?=[0-9(])(?<![\w.-])"
_NUMBER_ENDS = r"(?!\w|[.-][0-9])"
_REPEATED_DIGIT_PATTERN = r"\A\D*+(\d)(?:\1|\D)*+\z"

KINDS = (
    PiiKind(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        certain=True,
        form=r"[A-Za-z0-9][^@]{0,63}@.{1,230}\.[A-Za-z]{2,24}",
        listed=rf"(?i)\.{EMAIL_TLDS}\z",
        harmless=rf"(?i)\A{ROLE_MAILBOXES}@",
        cues=_EMAIL_CUES,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        hint="[0-9]",
        certain=True,
        check=_is_ipv4_address,
        form=r"[1-9][0-9]{0,2}(?:\.(?:0|[1-9][0-9]{0,2})){3}",
        harmless=r"\A(?:0|10|127|192\.168|255)\.",
        cues=_HOST_CUES,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        hint="[0-9]",
        certain=True,
        check=_is_card,
        form=r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{3,6}){2,4}",
        listed=rf"\A{CARD_ISSUERS}.{{9}}",
        harmless=_REPEATED_DIGIT_PATTERN,
        cues=_CARD_CUES,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint="[0-9]",
        certain=True,
        check=_is_phone,
        form=r"\+[1-9][0-9]{0,2}[ .-]?(?:\([0-9]{1,4}\))?(?:[ .-]?[0-9]){6,12}",
        listed=rf"\A\+{CALLING_CODES}",
        harmless=_REPEATED_DIGIT_PATTERN,
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "spelled_email",
        rf"(?<!{_LOCAL_PART}){_LOCAL_PART}++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
        hint=r"[\[(]at[\])]",
        form=rf".*{_DOT}[A-Za-z]{{2,24}}",
        listed=rf"(?i)\b{EMAIL_TLDS}\z",
        harmless=rf"(?i)\A{ROLE_MAILBOXES}\b",
        cues=_EMAIL_CUES,
    ),
    # A card number adjacent to other numbers, which the greedy card pattern above would include in its match.
    PiiKind(
        "adjoining_card",
        rf"{_NOT_IN_NUMBER}(?:[0-9]{{15,16}}|[0-9]{{4}}(?:[ -][0-9]{{4}}){{3}}){_NUMBER_ENDS}",
        hint="[0-9]",
        check=_is_card,
        listed=rf"\A{CARD_ISSUERS}",
        harmless=_REPEATED_DIGIT_PATTERN,
        cues=_CARD_CUES,
    ),
    PiiKind(
        "local_phone",
        rf"{_NOT_IN_NUMBER}(?:\([0-9]{{2,5}}\) ?|[0-9]{{3,5}}[ .-])[0-9]{{3,4}}[ .-][0-9]{{4}}{_NUMBER_ENDS}",
        hint="[0-9]",
        form=r"\([02-9][0-9]+\).*|[2-9][0-9]{2}([.-])[2-9][0-9]{2}\1[0-9]{4}|0[1-9].*",
        harmless=rf"\A\(?8(?:00|77|88)\b|{_REPEATED_DIGIT_PATTERN}",
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "national_id",
        rf"{_NOT_IN_NUMBER}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_NUMBER_ENDS}",
        hint="[0-9]",
        form=r"(?!000|666|9)...-(?!00)..-(?!0000)....",
        cues=_regex_alternation("security ssn taxpayer"),
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        hint="[0-9]",
        check=_is_iban,
        form="(?: ?[A-Z0-9]){15,34}",
        listed=rf"\A{IBAN_COUNTRIES}",
        cues=_regex_alternation("account compte cuenta iban konto"),
    ),
    PiiKind(
        "credential",
        rf"""(?<=[=: "'])(?<=[=:] ?["']?)(?<=(?i:{_SECRET_CUES})["']? ?[=:] ?["']?)[^\s"']{{6,}}+""",
        hint="[=:]",
        form=r"(?=\D*+\d).{8,200}",
        listed=rf"\A{KEY_PREFIXES}",
        harmless=rf"(?i)\A(?:{PLACEHOLDERS}|[$<{{*])",
        cues=_SECRET_CUES,
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{TITLES}|{OPENING_WORDS}) )\p{{Lu}}\p{{Ll}}++ \p{{Lu}}\p{{Ll}}++(?!\p{{L}})",
        hint=" ",
        listed=rf"\A{GIVEN_NAMES} ",
        harmless=rf"\b{NON_PERSON_WORDS}\b",
        cues=rf"(?:{TITLES}|name is|regards|signed|sincerely)",
    ),
)
