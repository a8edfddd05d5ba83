"""Find personal data in texts with built-in functions only.

Patterns propose spans, and validators confirm them: the range of address
parts, the Luhn sum of card numbers, the mod-97 remainder of bank accounts and
the number of digits. What a form proves sets its score, and words about it
shortly before the span raise that.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.spans import characters, match_spans

# The search may start only where a run of its characters does, or behind the
# last match; without this, long runs would be tried again from each character.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Characters of a bank account number (IBAN) by country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}


def _account_pattern() -> str:
    """Account numbers in one piece or in groups of four, as long as their
    country's are; those of other countries have any length."""
    forms = []
    for length, countries in ACCOUNT_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        last = rf"\x20[A-Z0-9]{{{rest}}}" if rest else ""
        forms.append(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}"
                     rf"(?:[A-Z0-9]{{{length - 4}}}|(?:\x20[A-Z0-9]{{4}}){{{groups}}}{last})")
    known = "|".join(ACCOUNT_LENGTHS.values()).replace(" ", "|")
    forms.append(rf"(?!{known})[A-Z]{{2}}[0-9]{{2}}"
                 r"(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[0-9]{1,3})?)")
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})(?![A-Za-z0-9])"


ACCOUNT = _account_pattern()
BASE_KINDS = ("email", "ip", "card", "phone")

_IP_PART = r"0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
CONTEXT_CHARS = 40
# kind: (score of a confirmed span, words that raise it when they stand before it)
SCORES = {
    "email": (0.9, "e-?mail|mail|contact|write"),
    "ip": (0.6, r"\bip\b|address|host|server|client"),
    "card": (0.8, "card|visa|master|credit|debit|payment"),
    "phone": (0.6, r"phone|\btel\b|mobile|call|fax|whatsapp"),
    "account": (0.9, "iban|account|bank|konto|cuenta|compte"),
}
CONTEXT_BONUS = 0.1


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a Luhn sum that ends in 0."""
    def weighted(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (place % 2 + 1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    parts = F.transform(characters(F.reverse(digits)), weighted)
    return F.aggregate(parts, F.lit(0), lambda total, part: total + part) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an account number (letters count from 10) leaves 1 modulo 97."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def step(rest: Column, character: Column) -> Column:
        code = F.ascii(character)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise(
            (rest * 10 + code - 48) % 97)

    return F.aggregate(characters(turned), F.lit(0), step) == 1


_spans = partial(match_spans, context=CONTEXT_CHARS)


def base_personal_data(text: Column) -> Column:
    """Confirmed addresses, card and phone numbers, sorted by start, then kind."""
    return F.array_sort(F.concat(
        _spans(text, "email", 0, EMAIL),
        _spans(text, "ip", 1, IP,
               lambda value: value.rlike(rf"^{_IP_PART}(\.{_IP_PART}){{3}}$")),
        _spans(text, "card", 2, CARD,
               lambda value: F.length(_digits(value)).between(14, 19)
               & passes_luhn(_digits(value))),
        _spans(text, "phone", 3, PHONE,
               lambda value: F.length(_digits(value)).between(10, 15))))


def _score(span: Column) -> Column:
    before = F.lower(span["context"])
    score = F.lit(0.0)
    for kind, (proven, words) in SCORES.items():
        score = F.when(span["kind"] == kind,
                       proven + F.when(before.rlike(words), CONTEXT_BONUS).otherwise(0.0)
                       ).otherwise(score)
    return F.round(score, 2)


def with_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``known_data`` (confirmed spans of :data:`BASE_KINDS`) and
    ``personal_data``: those and bank accounts, each with its ``score``.

    Null and empty texts have no spans, and texts may be of any length; existing columns of these names are
    replaced.
    """
    text = F.col("text")
    spans = F.array_sort(F.concat("known_data",
                                  _spans(text, "account", 4, ACCOUNT, passes_mod97)))
    return (docs.withColumn("known_data", base_personal_data(text))
            .withColumn("personal_data", F.transform(spans, lambda span: F.struct(
                span["start"].alias("start"), span["kind"].alias("kind"),
                span["end"].alias("end"), span["value"].alias("value"),
                _score(span).alias("score")))))
