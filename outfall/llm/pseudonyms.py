"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value is validated, ranked among all valid values of its format, and mapped through a keyed permutation of
that domain. The mapping is one-to-one and consistent across documents, needs no lookup table or shuffle, and can
be reversed by anyone who has the key.
"""

import re
from collections.abc import Callable, Iterator
from datetime import date
from ipaddress import IPv6Address
from math import ceil
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from outfall.llm.batches import split_batches
from outfall.llm.feistel import Permutation

FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)

# English month names and their three-letter abbreviations.
_MONTHS = "january february march april may june july august september october november december".split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]
_MONTH = f"(?i:{'|'.join(_MONTHS + _SHORT_MONTHS)})"
# Valid IPv4 octet values, keyed by digit count.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial values of US Social Security numbers.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# Characters allowed in a cloud access key id after its four-letter prefix.
_KEY_ALPHABET = ascii_uppercase + digits
# Leading digits used by the payment card networks, and the usual card number length.
_CARD_NETWORKS, _CARD_DIGITS = "23456", 16
# Country codes, keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)
_IBAN_CHECKS = range(2, 99)
_HEX = "[0-9A-Fa-f]"
# Maximum number of characters permuted as one integer; the cost is quadratic in the length.
_SECRET_CHUNK_SIZE = 512

Rewrite = Callable[[str, Permutation], str | None]
"""A function that returns a value's pseudonym, or ``None`` if the value is invalid."""


def pseudonymize(
    documents: DataFrame, key: bytes, *, spans: str | None = "pseudonyms"
) -> DataFrame:
    """Replace PII in ``text`` and record each value's ``kind``, ``start`` and ``end`` in the ``spans`` column.

    The kinds are the keys of ``FORMATS``; positions are zero-based code point offsets into the new text. A null text
    stays null and has no spans. All rows and other columns are preserved, except that an existing column with the
    name given by ``spans`` is overwritten.
    """
    return _rewrite_documents(documents, Permutation(key), spans)


def restore(documents: DataFrame, key: bytes) -> DataFrame:
    """Reverse :func:`pseudonymize` using the same key.

    Dates are restored to the same day, but zero padding and month abbreviation may differ where the pseudonym's
    format was ambiguous.
    """
    return _rewrite_documents(documents, Permutation(key, inverse=True), None)


def rewrite_text(
    text: str, permutation: Permutation
) -> tuple[str, list[tuple[str, int, int]]]:
    """Permute the valid PII values in a text, returning the new text and its ``(kind, start, end)`` spans."""
    spans, offset = [], 0

    def replace_match(match: re.Match) -> str:
        nonlocal offset
        kind = match.lastgroup
        pseudonym = FORMATS[kind][1](match[kind], permutation)
        if pseudonym is None:
            return match[0]
        start = match.start(kind) + offset
        spans.append((kind, start, start + len(pseudonym)))
        offset += len(pseudonym) - len(match[kind])
        return text[match.start() : match.start(kind)] + pseudonym

    return _PII_PATTERN.sub(replace_match, text), spans


def luhn_residue(number: str) -> int:
    """Return the Luhn sum of a digit string modulo 10, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(number))
        )
        % 10
    )


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two check digits of an IBAN."""
    return f"{98 - int(''.join(str(int(char, 36)) for char in f'{account}{country}00')) % 97:02d}"


def _rewrite_documents(
    documents: DataFrame, permutation: Permutation, spans: str | None
) -> DataFrame:
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    )
    result_type = pa.struct([("text", pa.string()), ("spans", pa.list_(span_type))])

    @arrow_udf("text string, spans array<struct<kind: string, start: int, end: int>>")
    def rewrite_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            candidate_mask = pc.match_substring_regex(
                batch["text"], _PII_PREFILTER_PATTERN
            ).to_pylist()
            rows = zip(batch["text"].to_pylist(), candidate_mask)
            yield pa.array(
                [
                    rewrite_text(text, permutation) if is_candidate else (text, [])
                    for text, is_candidate in rows
                ],
                result_type,
            )

    rewritten = documents.withColumn("text", rewrite_batches("text"))
    return rewritten.withColumns(
        {"text": col("text.text")} | ({spans: col("text.spans")} if spans else {})
    )


def _extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def _fill_layout(layout: str, characters: str, slot_pattern: str = r"\d") -> str:
    """Replace each match of ``slot_pattern`` with the next of ``characters``, preserving separators."""
    replacements = iter(characters)
    return re.sub(slot_pattern, lambda _: next(replacements), layout)


def _permute_string(
    value: str, permutation: Permutation, tweak: str, alphabets: tuple[str, ...] = ()
) -> str:
    """Permute a string, preserving each character's alphabet and case. The mapping itself is case-insensitive."""
    alphabets, lowercased = alphabets or (digits, ascii_lowercase), value.lower()
    domains = [
        next((alphabet for alphabet in alphabets if char in alphabet), char)
        for char in lowercased
    ]
    permuted = permutation.choices(lowercased, domains, tweak)
    return "".join(
        new.upper() if old.isupper() else new for old, new in zip(value, permuted)
    )


def _rewrite_email(value: str, permutation: Permutation) -> str:
    """Permute the local part of an email address, preserving the domain and any non-ASCII letters."""
    local_part, _, domain = value.partition("@")
    alnum = "".join(re.findall("[A-Za-z0-9]", local_part))
    return f"{_fill_layout(local_part, _permute_string(alnum, permutation, f'email {domain.lower()}'), '[A-Za-z0-9]')}@{domain}"


def _rewrite_secret(value: str, permutation: Permutation) -> str:
    """Permute a secret, keeping hexadecimal digits hexadecimal.

    A long value is split into evenly sized chunks, so that none is short enough to guess, each with its own tweak.
    """
    alphabets = (digits, ascii_lowercase[:6], ascii_lowercase[6:])
    n_chunks = ceil(len(value) / _SECRET_CHUNK_SIZE)
    permuted = []
    for index in range(n_chunks):
        chunk = value[
            len(value) * index // n_chunks : len(value) * (index + 1) // n_chunks
        ]
        permuted.append(
            _permute_string(
                chunk, permutation, f"secret {index}" if index else "secret", alphabets
            )
        )
    return "".join(permuted)


def _rewrite_access_key(value: str, permutation: Permutation) -> str:
    return value[:4] + "".join(
        permutation.choices(value[4:], [_KEY_ALPHABET] * len(value[4:]), "access key")
    )


def _rewrite_iban(value: str, permutation: Permutation) -> str | None:
    """Permute an IBAN, preserving the country code and any checksum error so mistyped numbers are covered too."""
    compact = value.replace(" ", "")
    country = compact[:2]
    checksum = int(compact[2:4])
    account = compact[4:]
    if checksum not in _IBAN_CHECKS:
        return None
    permuted = _permute_string(account, permutation, f"iban {country}")
    shift = int(iban_check_digits(country, permuted)) - int(
        iban_check_digits(country, account)
    )
    checksum = _IBAN_CHECKS[(_IBAN_CHECKS.index(checksum) + shift) % len(_IBAN_CHECKS)]
    return _fill_layout(value, f"{country}{checksum:02d}{permuted}", r"\S")


def _rewrite_card(value: str, permutation: Permutation) -> str | None:
    """Permute a card number, preserving the first digit and Luhn residue so a valid number stays valid.

    A mistyped number is also rewritten if it has a card's length or grouping. Timestamps and product codes have neither.
    """
    number = _extract_digits(value)
    has_card_format = len(number) == _CARD_DIGITS or number != value
    if not has_card_format and (
        number[0] not in _CARD_NETWORKS or luhn_residue(number)
    ):
        return None
    payload = number[0] + _permute_string(
        number[1:-1], permutation, f"card {number[0]}"
    )
    return _fill_layout(
        value, f"{payload}{(luhn_residue(number) - luhn_residue(f'{payload}0')) % 10}"
    )


def _rewrite_ssn(value: str, permutation: Permutation) -> str | None:
    parts = list(map(int, value.split("-")))
    if not all(part in domain for part, domain in zip(parts, _SSN_PARTS)):
        return None
    return "{:03d}-{:02d}-{:04d}".format(*permutation.choices(parts, _SSN_PARTS, "ssn"))


def _rewrite_ipv4(value: str, permutation: Permutation) -> str | None:
    octets = list(map(int, value.split(".")))
    domains = [_OCTETS[len(part)] for part in value.split(".")]
    if not all(octet in domain for octet, domain in zip(octets, domains)):
        return None
    return ".".join(map(str, permutation.choices(octets, domains, "ipv4")))


def _rewrite_ipv6(value: str, permutation: Permutation) -> str | None:
    """Permute an IPv6 address, preserving the first group, which identifies the address type."""
    try:
        IPv6Address(value)
    except ValueError:
        return None
    return value[:4] + _permute_string(
        value[4:], permutation, "ipv6", (digits, ascii_lowercase[:6])
    )


def _rewrite_mac(value: str, permutation: Permutation) -> str | None:
    """Permute a MAC address, unless it has no digits or is six hyphenated digit pairs (more likely a number list)."""
    if value.replace("-", "").isdigit() or not _extract_digits(value):
        return None
    return _permute_string(value, permutation, "mac", (digits, ascii_lowercase[:6]))


def _rewrite_phone(value: str, permutation: Permutation) -> str:
    """Permute a phone number, preserving country code 1 or the first two digits of any other international number.

    A North American number gets the same pseudonym with or without its country code.
    """
    number = _extract_digits(value)
    prefix_length = 0 if not value.startswith("+") else 1 if number[0] == "1" else 2
    return _fill_layout(
        value,
        number[:prefix_length]
        + _permute_string(number[prefix_length:], permutation, "phone"),
    )


def _rewrite_date(value: str, permutation: Permutation) -> str | None:
    """Permute a date consistently across formats. Slashes imply month-first order, other separators day-first.

    The exception is a day above 12 before a slash. The permutation is then reapplied (cycle walking) until the day is
    above 12 again, so that the result is also parsed as day-first.
    """
    tokens = re.split(r"(\W+)", value)
    day_before_slash = bool(re.match(r"(?:1[3-9]|[23]\d)/", value))
    month_first = tokens[0].isalpha() or (tokens[1] == "/" and not day_before_slash)
    order = "ymd" if re.match(r"\d{4}", value) else "mdy" if month_first else "dmy"
    parts = dict(zip(order, tokens[::2]))
    month_name = parts["m"] if parts["m"].isalpha() else None
    month = (
        _SHORT_MONTHS.index(month_name[:3].lower()) + 1
        if month_name
        else int(parts["m"])
    )
    ordinals = range(FIRST_DAY.toordinal(), LAST_DAY.toordinal() + 1)
    try:
        rank = ordinals.index(
            date(int(parts["y"]), month, int(_extract_digits(parts["d"]))).toordinal()
        )
    except ValueError:
        return None
    rank = permutation.number(rank, len(ordinals), "date")
    while day_before_slash and date.fromordinal(ordinals[rank]).day <= 12:
        rank = permutation.number(rank, len(ordinals), "date")
    tokens[::2] = map(
        _format_date_parts(
            date.fromordinal(ordinals[rank]), parts["m"], parts["d"]
        ).get,
        order,
    )
    return "".join(tokens)


def _format_date_parts(new_date: date, old_month: str, old_day: str) -> dict[str, str]:
    """Format the year, month and day of ``new_date`` in the style of ``old_month`` and ``old_day``."""
    width = 1 if old_month.isalpha() or min(len(old_month), len(old_day)) == 1 else 2
    month = f"{new_date.month:0{width}d}"
    day = f"{new_date.day:0{width}d}"
    if old_month.isalpha():
        month = (_MONTHS if old_month.lower() in _MONTHS else _SHORT_MONTHS)[
            new_date.month - 1
        ]
        month = (
            month.upper()
            if old_month.isupper()
            else month if old_month.islower() else month.title()
        )
    if not old_day.isdigit():
        day += {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}.get(
            new_date.day, "th"
        )
    return {"y": str(new_date.year), "m": month, "d": day}


FORMATS: dict[str, tuple[str, Rewrite]] = {
    "email": (
        r"(?P<email>(?u:\w[\w.%+-]{0,63})@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8})",
        _rewrite_email,
    ),
    "secret": (
        r"(?i:password|passwd|secret|token|api[_-]?key)[\"']? ?[=:] ?[\"']?"
        r"(?P<secret>(?=[A-Za-z_+/-]*+\d)[\w+/-]{8,}+)",
        _rewrite_secret,
    ),
    "access_key": (r"(?P<access_key>A[KS]IA[A-Z0-9]{16})", _rewrite_access_key),
    "iban": (rf"(?=[A-Z][A-Z]\d\d)(?P<iban>{_IBAN})", _rewrite_iban),
    "card": (
        r"(?<!\d\.)(?P<card>\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})",
        _rewrite_card,
    ),
    "ssn": (r"(?P<ssn>\d{3}-\d\d-\d{4})", _rewrite_ssn),
    "ipv4": (r"(?<!\d\.)(?P<ipv4>\d{1,3}(?:\.\d{1,3}){3})(?!\.\d)", _rewrite_ipv4),
    "ipv6": (
        rf"(?=[A-Fa-f]{{0,3}}\d)(?P<ipv6>{_HEX}{{4}}:(?:{_HEX}{{0,4}}:){{1,6}}{_HEX}{{1,4}})(?!\.\d)",
        _rewrite_ipv6,
    ),
    "mac": (
        rf"(?P<mac>{_HEX}{{2}}(?:(?::{_HEX}{{2}}){{5}}|(?:-{_HEX}{{2}}){{5}}))",
        _rewrite_mac,
    ),
    "phone": (
        r"(?P<phone>(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:[ .()-]{0,2}\d){7,14})",
        _rewrite_phone,
    ),
    "date": (
        r"(?P<date>\d{4}[-/]\d\d[-/]\d\d(?=T\d|\b)|\d\d?/\d\d?/\d{4}|\d\d?[.-]\d\d?[.-]\d{4}"
        rf"|{_MONTH} \d\d?(?:st|nd|rd|th)?,? \d{{4}}|\d\d?(?:st|nd|rd|th)? {_MONTH} \d{{4}})",
        _rewrite_date,
    ),
}
"""Regex and rewrite function per PII kind. The named group captures the value; earlier kinds take precedence on ties."""

_PII_PATTERN = re.compile(
    rf"(?<![A-Za-z0-9])(?:{'|'.join(pattern for pattern, _ in FORMATS.values())})(?:(?![A-Za-z0-9])|(?=T\d))",
    re.ASCII,
)
# Every format contains one of these, so texts without a match skip the full regex scan.
_PII_PREFILTER_PATTERN = "[0-9@]|A[KS]IA"
