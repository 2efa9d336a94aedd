"""Format-preserving pseudonymisation of PII, using only built-in Spark functions.

A value that passes its format's validation is parsed into an array of *numerals*, each a digit with
its own radix. A keyed Feistel network encrypts the array, which is then written back in the
original layout with recomputed check digits. Card numbers and dates therefore stay valid, equal
values get the same pseudonym in all documents, and distinct values never collide. No lookup table
is stored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookthrough.llm.columns import bind_once, with_struct_fields

FEISTEL_ROUNDS = 10
ALPHANUMERIC_PATTERN = "[0-9A-Za-z]"
# The 73,049 days from 1900 to 2099 factor as 17 * 4,297, so two numerals cover them exactly.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = (17, 4_297)
MONTH_PATTERN = "January|February|March|April|May|June|July|August|September|October|November|December"
OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"


@dataclass(frozen=True)
class PiiFormat:
    """A PII format. ``read`` parses a match to numerals (null if invalid); ``write`` inverts it."""

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def _numeral(digit: Column, radix: Column | int) -> Column:
    return F.struct(
        digit.cast("int").alias("digit"), F.lit(radix).cast("int").alias("radix")
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the matches of ``pattern`` in ``text`` with ``replacements``, in order."""
    joined = F.zip_with(
        F.split(text, pattern), replacements, lambda a, b: F.concat_ws("", a, b)
    )
    return F.array_join(joined, "")


def alphanumeric_format(
    kind: str,
    pattern: str,
    parts: str = "()(.*)()",
    sealed: Callable[[Column], Column] = lambda value: value,
) -> PiiFormat:
    """Build a format that maps digits to digits and letters to letters of the same case.

    ``parts`` is a regex with three capture groups, of which only the middle is encrypted.
    ``sealed`` recomputes a value's check digits; the value is valid if that leaves it unchanged.
    """

    def extract_group(value: Column, number: int) -> Column:
        return F.regexp_extract(value, f"^{parts}$", number)

    def get_ascii_offset(char: Column) -> Column:
        return (
            F.when(char >= "a", ord("a"))
            .when(char >= "A", ord("A"))
            .otherwise(ord("0"))
        )

    def read(value: Column) -> Column:
        numerals = F.transform(
            _extract_matches(extract_group(value, 2), ALPHANUMERIC_PATTERN),
            lambda c: _numeral(
                F.ascii(c) - get_ascii_offset(c), F.when(c >= "A", 26).otherwise(10)
            ),
        )
        return F.when(sealed(value) == value, numerals)

    def write(value: Column, numerals: Column) -> Column:
        middle = extract_group(value, 2)
        chars = F.zip_with(
            _extract_matches(middle, ALPHANUMERIC_PATTERN),
            numerals,
            lambda c, n: F.char(get_ascii_offset(c) + n["digit"]),
        )
        rewritten = F.concat(
            extract_group(value, 1),
            _replace_matches(middle, ALPHANUMERIC_PATTERN, chars),
            extract_group(value, 3),
        )
        return bind_once(rewritten, sealed)

    return PiiFormat(kind, pattern, read, write)


def date_format(pattern: str, datetime_format: str) -> PiiFormat:
    """Build a format for valid dates from 1900 to 2099. A date has one pseudonym in all formats."""
    n_blocks, days_per_block = DAY_RADICES

    def read(value: Column) -> Column:
        day_offset = F.datediff(F.try_to_date(value, datetime_format), F.lit(FIRST_DAY))
        numerals = F.array(
            _numeral(F.floor(day_offset / days_per_block), n_blocks),
            _numeral(day_offset % days_per_block, days_per_block),
        )
        return F.when(day_offset.between(0, n_blocks * days_per_block - 1), numerals)

    def write(value: Column, numerals: Column) -> Column:
        day_offset = numerals[0]["digit"] * days_per_block + numerals[1]["digit"]
        return F.date_format(F.date_add(F.lit(FIRST_DAY), day_offset), datetime_format)

    return PiiFormat("date", pattern, read, write)


def _with_luhn_digit(card: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (2 - index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    payload = F.left(card, F.length(card) - 1)
    terms = F.transform(_extract_matches(F.reverse(payload), r"\d"), weight_digit)
    total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def _with_iban_digits(iban: Column) -> Column:
    def update_mod97(acc: Column, char: Column) -> Column:
        shift = F.when(char >= "A", 100).otherwise(10)
        return (acc * shift + F.conv(char, 36, 10).cast("int")) % 97

    country = F.left(iban, F.lit(2))
    account = F.substr(iban, F.lit(5))
    chars = _extract_matches(
        F.concat(account, country, F.lit("00")), ALPHANUMERIC_PATTERN
    )
    check_digits = 98 - F.aggregate(chars, F.lit(0), update_mod97)
    return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)


def _lookup_by_octet_width(octet: Column, *values: int) -> Column:
    return F.lit(list(values))[F.length(octet) - 1]


def _read_ip_address(address: Column) -> Column:
    """Parse octets into numerals that preserve their width: 0 to 9, 10 to 99, or 100 to 255."""
    return F.transform(
        _extract_matches(address, r"\d+"),
        lambda o: _numeral(
            o.cast("int") - _lookup_by_octet_width(o, 0, 10, 100),
            _lookup_by_octet_width(o, 10, 90, 156),
        ),
    )


def _write_ip_address(address: Column, numerals: Column) -> Column:
    octets = F.zip_with(
        _extract_matches(address, r"\d+"),
        numerals,
        lambda o, n: _lookup_by_octet_width(o, 0, 10, 100) + n["digit"],
    )
    return F.array_join(octets.cast("array<string>"), ".")


def _read_social_security(number: Column) -> Column:
    """Parse an SSN. Zero fields and areas 666 and 900+ are never issued, so they return null."""
    area, group, serial = (
        F.split(number, "-")[field].cast("int") for field in range(3)
    )
    numerals = F.array(
        _numeral(area - 1 - (area > 666).cast("int"), 898),
        _numeral(group - 1, 99),
        _numeral(serial - 1, 9_999),
    )
    return F.when(
        area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), numerals
    )


def _write_social_security(number: Column, numerals: Column) -> Column:
    area, group, serial = (numerals[field]["digit"] + 1 for field in range(3))
    return F.format_string(
        "%03d-%02d-%04d", area + (area >= 666).cast("int"), group, serial
    )


def standard_formats(day_first: bool = False) -> list[PiiFormat]:
    """Return the built-in formats by precedence. ``day_first`` parses 03/04/2020 as 3 April."""
    return [
        alphanumeric_format(
            "email",
            r"[\p{L}\d_][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
            parts=r"()(.*)(\.[^.]+)",
        ),
        alphanumeric_format(
            "iban",
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}| [A-Z\d]{4}(?: \d{4}){1,6}(?: \d{1,3})?)",
            parts="(.{4})(.*)()",
            sealed=_with_iban_digits,
        ),
        alphanumeric_format(
            "phone",
            r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
            r"|\+[1-9](?:[ -]?\(?\d\)?){6,13}[ -]?\d(?!\.\d)",
            parts=r"((?:\+\d)?.*?)((?:\D*\d){1,10})()",
        ),
        alphanumeric_format(
            "card",
            r"(?<!\d\.)[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
            parts=r"(\d)(.*)(\d)",
            sealed=_with_luhn_digit,
        ),
        alphanumeric_format(
            "credential",
            r"""(?i:password|passwd|token|secret|api_?key)"? ?[:=] ?["']?[\w-]{16,}+""",
            parts="([^:=]*)(.*)()",
        ),
        alphanumeric_format("credential", r"AKIA[A-Z\d]{16}", parts="(.{4})(.*)()"),
        PiiFormat(
            "ssn", r"\d{3}-\d\d-\d{4}", _read_social_security, _write_social_security
        ),
        PiiFormat(
            "ip",
            rf"(?<!\d\.)(?:{OCTET_PATTERN}\.){{3}}{OCTET_PATTERN}(?!\.\d)",
            _read_ip_address,
            _write_ip_address,
        ),
        date_format(r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
        date_format(r"\d{4}/\d\d/\d\d", "yyyy/MM/dd"),
        date_format(r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
        date_format(r"\d\d/\d\d/\d{4}", "dd/MM/yyyy" if day_first else "MM/dd/yyyy"),
        date_format(rf"[1-9]\d? (?:{MONTH_PATTERN}) \d{{4}}", "d MMMM yyyy"),
        date_format(rf"(?:{MONTH_PATTERN}) [1-9]\d?, \d{{4}}", "MMMM d, yyyy"),
    ]


def pseudonymise(
    docs: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Replace PII throughout ``text_column`` with pseudonyms, without a shuffle.

    The added column ``replaced`` lists the ``kind`` and new ``value`` of all replacements in
    order. Matches that fail validation and all other text are left unchanged. A null or empty text
    is returned as is, with an empty list. A digest of ``key`` appears in the query plan and is as
    sensitive as the key itself, so event logs need the same protection.
    """
    return _rewrite_pii(
        docs, key, formats or standard_formats(), text_column, direction=1
    )


def depseudonymise(
    docs: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Undo ``pseudonymise`` with the same key and formats."""
    return _rewrite_pii(
        docs, key, formats or standard_formats(), text_column, direction=-1
    )


def feistel_permute(numerals: Column, secret: Column, direction: int = 1) -> Column:
    """Apply a keyed permutation over numeral arrays with these radices; direction -1 inverts it.

    Rounds alternate between even and odd positions. Each adds a keyed hash of the other half to
    those digits, modulo their radices, so the result is always valid for the format.
    """

    def apply_round(state: Column, number: Column) -> Column:
        fixed_half = F.filter(state["digit"], lambda _, index: index % 2 != number % 2)
        hash_inputs = (
            part.cast("array<string>")
            for part in (F.array(number), state["radix"], fixed_half)
        )

        def shift_numeral(digest: Column, numeral: Column, index: Column) -> Column:
            shift = direction * F.pmod(F.xxhash64(digest, index), numeral["radix"])
            shifted = _numeral(
                F.pmod(numeral["digit"] + shift, numeral["radix"]), numeral["radix"]
            )
            return F.when(index % 2 == number % 2, shifted).otherwise(numeral)

        return bind_once(
            F.sha2(F.concat_ws(",", secret, *hash_inputs), 384),
            lambda digest: F.transform(
                state, lambda numeral, index: shift_numeral(digest, numeral, index)
            ),
        )

    initial_state = numerals.cast("array<struct<digit: int, radix: int>>")
    return F.aggregate(
        F.lit(list(range(FEISTEL_ROUNDS))[::direction]), initial_state, apply_round
    )


def _rewrite_pii(
    docs: DataFrame,
    key: str,
    formats: Sequence[PiiFormat],
    text_column: str,
    direction: int,
) -> DataFrame:
    if not key:
        raise ValueError("pseudonyms need a key")
    secret = hashlib.sha256(key.encode()).hexdigest()
    # A match must end at a word boundary or just before the time part of a timestamp.
    pii_pattern = rf"(?<!{ALPHANUMERIC_PATTERN})(?:{'|'.join(f.pattern for f in formats)})(?:(?!{ALPHANUMERIC_PATTERN})|(?=T\d))"
    kinds = F.lit([f.kind for f in formats])

    def parse_match(value: Column) -> Column:
        def try_format(number: int, pii_format: PiiFormat) -> Column:
            parsed = F.struct(
                F.lit(number).alias("format"), pii_format.read(value).alias("numerals")
            )
            return F.when(value.rlike(f"^(?:{pii_format.pattern})$"), parsed)

        return F.coalesce(
            *(try_format(*indexed_format) for indexed_format in enumerate(formats))
        )

    def build_replacement(value: Column, parsed: Column) -> Column:
        def format_numerals(numerals: Column) -> Column:
            cases = enumerate(
                pii_format.write(value, numerals) for pii_format in formats
            )
            return F.coalesce(
                *(F.when(parsed["format"] == i, formatted) for i, formatted in cases)
            )

        is_valid = parsed["numerals"].isNotNull()
        kind = kinds[parsed["format"]]
        permuted = feistel_permute(
            parsed["numerals"], F.concat(F.lit(secret), kind), direction
        )
        return F.struct(
            F.when(is_valid, kind).alias("kind"),
            F.when(is_valid, bind_once(permuted, format_numerals))
            .otherwise(value)
            .alias("value"),
        )

    def apply_replacements(replacements: Column) -> Column:
        rewritten = F.when(
            F.size(replacements) > 0,
            _replace_matches(source, pii_pattern, replacements["value"]),
        )
        return F.struct(
            F.coalesce(rewritten, source).alias(text_column),
            F.filter(replacements, lambda r: r["kind"].isNotNull()).alias("replaced"),
        )

    source = F.col(text_column).cast("string")
    matches = _extract_matches(F.coalesce(source, F.lit("")), pii_pattern)
    replacements = F.transform(
        matches,
        lambda v: bind_once(
            parse_match(v), lambda parsed: build_replacement(v, parsed)
        ),
    )
    return with_struct_fields(docs, bind_once(replacements, apply_replacements))
