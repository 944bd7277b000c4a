"""Format-preserving pseudonymization of PII, using only built-in Spark functions.

A value that passes its format's validation is parsed into a list of mixed-radix digits. A keyed
Feistel network permutes the space of such lists, and the result is formatted like the original.
Pseudonyms are therefore valid values themselves, consistent across documents, collision-free, and
reversible only with the key.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    format_string,
    greatest,
    lit,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from ledgermill.functions.columns import with_pushdown_barrier, integer_divide
from ledgermill.llm.frames import let, with_struct_fields

_FEISTEL_ROUNDS = 10
# One alphabet per radix. Accented letters have their own, so they stay accented.
_ALPHABETS = (string.digits, string.ascii_lowercase, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ")
# The 73,049 days from 1900 to 2099, encoded as two mixed-radix digits.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)
# Social security numbers: areas 1 to 899 excluding 666, groups 1 to 99, serials 1 to 9999.
_SSN_RADICES, _UNUSED_AREA = (898, 99, 9999), 666
# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES_BY_LENGTH = {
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
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

type _Cipher = Callable[[Column, Column], Column]


def _feistel_permute(
    digits: Column, radices: Column, key: Column, restore: bool
) -> Column:
    """Apply a Feistel network to mixed-radix digits, using even and odd positions as the halves."""

    def apply_round(state: Column, round_index: Column) -> Column:
        fixed_half = F.filter(
            state, lambda _, position: (position + round_index) % 2 == 1
        )
        digest = sha2(
            concat_ws(
                "|", key, round_index, radices.cast("string"), fixed_half.cast("string")
            ),
            256,
        )

        def shift_digit(digest: Column, digit: Column, position: Column) -> Column:
            shift = pmod(xxhash64(digest, position), radices[position])
            shifted = pmod(
                digit - shift if restore else digit + shift, radices[position]
            )
            return when(
                (position + round_index) % 2 == 0, shifted.cast("int")
            ).otherwise(digit)

        return let(
            digest,
            lambda d: transform(state, lambda digit, i: shift_digit(d, digit, i)),
        )

    rounds = list(range(_FEISTEL_ROUNDS))
    return aggregate(
        lit(rounds[::-1] if restore else rounds), digits.cast("array<int>"), apply_round
    )


def _extract_numbers(value: Column, pattern: str = "[0-9]") -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<int>")


def _interleave(segments: Column, replacements: Column) -> Column:
    return array_join(
        zip_with(segments, replacements, lambda x, y: concat_ws("", x, y)), ""
    )


def _replace_numbers(value: Column, numbers: Column, pattern: str = "[0-9]") -> Column:
    return _interleave(split(value, pattern), numbers.cast("array<string>"))


def _permute_digits(
    cipher: _Cipher, digits: Column, first: int, drop_last: int = 0
) -> Column:
    """Keep ``first`` leading digits, drop ``drop_last`` trailing digits and permute the rest."""
    count = size(digits) - first - drop_last
    permuted = cipher(F.slice(digits, first + 1, count), array_repeat(lit(10), count))
    return concat(F.slice(digits, 1, first), permuted)


def _luhn_checksum(digits: Column) -> Column:
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(
        reverse(digits), lambda d, i: when(i % 2 == 1, doubled[d]).otherwise(d)
    )
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10


def _pseudonymize_card(value: Column, cipher: _Cipher) -> Column:
    def append_check_digit(payload: Column) -> Column:
        return array_append(
            payload, (10 - _luhn_checksum(array_append(payload, 0))) % 10
        )

    return _replace_numbers(
        value,
        let(
            let(_extract_numbers(value), lambda d: _permute_digits(cipher, d, 2, 1)),
            append_check_digit,
        ),
    )


def _iban_remainder(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(....)(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder)


def _pseudonymize_iban(value: Column, cipher: _Cipher) -> Column:
    def set_check_digits(iban: Column) -> Column:
        check_digits = 98 - _iban_remainder(overlay(iban, lit("00"), 3))
        return overlay(iban, format_string("%02d", check_digits), 3)

    return let(
        _replace_numbers(
            value, let(_extract_numbers(value), lambda d: _permute_digits(cipher, d, 2))
        ),
        set_check_digits,
    )


def _pseudonymize_phone(value: Column, cipher: _Cipher) -> Column:
    """Permute at most the last ten digits, so pseudonyms match with or without a country code."""
    country_code_length = F.length(
        regexp_extract(value, r"^\+([0-9]{1,3}(?![0-9])|[0-9])", 1)
    )
    digits = let(
        _extract_numbers(value),
        lambda d: _permute_digits(
            cipher, d, greatest(country_code_length, size(d) - 10)
        ),
    )
    return _replace_numbers(value, digits)


def _pseudonymize_ssn(value: Column, cipher: _Cipher) -> Column:
    def to_ranks(parts: Column) -> Column:
        area = parts[0] - 1 - (parts[0] > _UNUSED_AREA).cast("int")
        return array(area, parts[1] - 1, parts[2] - 1)

    def format_ssn(ranks: Column) -> Column:
        area = ranks[0] + 1 + (ranks[0] + 1 >= _UNUSED_AREA).cast("int")
        return format_string("%03d-%02d-%04d", area, ranks[1] + 1, ranks[2] + 1)

    return let(
        cipher(
            let(_extract_numbers(value, "[0-9]+"), to_ranks), lit(list(_SSN_RADICES))
        ),
        format_ssn,
    )


def _pseudonymize_ip_address(value: Column, cipher: _Cipher) -> Column:
    return _replace_numbers(
        value, cipher(_extract_numbers(value, "[0-9]+"), lit([256] * 4)), "[0-9]+"
    )


def _detect_date_format(value: Column) -> Column:
    slash_format = when(value.contains("/"), "MM/dd/yyyy")
    return slash_format.when(value.contains("."), "dd.MM.yyyy").otherwise("yyyy-MM-dd")


def _day(value: Column) -> Column:
    iso = regexp_replace(value, r"^(..)/(..)/(....)$", "$3-$1-$2")
    return regexp_replace(iso, r"^(..)\.(..)\.(....)$", "$3-$2-$1").try_cast("date")


def _pseudonymize_date(value: Column, cipher: _Cipher) -> Column:
    epoch = lit(_FIRST_DAY).cast("date")
    low_radix = _DAY_RADICES[1]
    digits = let(
        datediff(_day(value), epoch),
        lambda days: array(integer_divide(days, low_radix), days % low_radix),
    )
    day_offset = let(
        cipher(digits, lit(list(_DAY_RADICES))), lambda d: d[0] * low_radix + d[1]
    )
    return call_function(
        "date_format", date_add(epoch, day_offset), _detect_date_format(value)
    )


def _pseudonymize_email(value: Column, cipher: _Cipher) -> Column:
    """Replace letters and digits before the top-level domain, preserving case and punctuation."""
    alphabets = lit(list(_ALPHABETS))
    charset = "".join(_ALPHABETS)
    char_pattern = rf"[{charset}{charset.upper()}](?=.*\.)"

    def get_alphabet(character: Column) -> Column:
        return F.filter(alphabets, lambda alphabet: alphabet.contains(character))[0]

    def apply_cipher(
        originals: Column, lowercased: Column, char_alphabets: Column
    ) -> Column:
        def to_character(digit: Column, i: Column) -> Column:
            character = substring(char_alphabets[i], digit + 1, 1)
            uppercased = translate(character, charset, charset.upper())
            return when(originals[i] == lowercased[i], character).otherwise(uppercased)

        digits = zip_with(
            lowercased,
            char_alphabets,
            lambda character, alphabet: F.position(character, alphabet) - 1,
        )
        return transform(
            cipher(
                digits, transform(char_alphabets, lambda alphabet: F.length(alphabet))
            ),
            to_character,
        )

    def pseudonymize_characters(originals: Column) -> Column:
        lowercased = transform(
            originals, lambda c: translate(c, charset.upper(), charset)
        )
        return let(
            lowercased,
            lambda chars: let(
                transform(chars, get_alphabet),
                lambda a: apply_cipher(originals, chars, a),
            ),
        )

    characters = let(
        regexp_extract_all(value, lit(char_pattern), 0), pseudonymize_characters
    )
    return _interleave(split(value, char_pattern), characters)


@dataclass(frozen=True)
class _PiiFormat:
    name: str
    pattern: str
    rewrite: Callable[[Column, _Cipher], Column]
    is_valid: Callable[[Column], Column] = lambda _: lit(True)


_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_YEAR_PATTERN = "(?:19|20)[0-9]{2}"
_NUMBER_END_PATTERN = r"(?![\p{L}0-9]|[-.][0-9])"

# A match that included adjacent text would fail validation and leave the PII undetected. These
# patterns rely only on features that pseudonyms preserve, so restoring matches the same spans.
_COUNTRY_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})..(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)
_NUMBER_BEFORE_CARD_PATTERN = (
    r"(?:[01][0-9]|2[01])[0-9]{2}(?: [0-9]{4}){4}" + _NUMBER_END_PATTERN
)
_GROUPED_PHONE_PATTERN = (
    r"(?=[0-9]{1,3}(?:[ -]|\.[0-9]{1,4}[ .-]))[1-9](?:[ .-]?[0-9]){7,14}"
)

_EMAIL_FORMAT = _PiiFormat(
    "email",
    r"[\p{L}0-9][\p{L}0-9._%+-]{0,63}+@(?:[\p{L}0-9-]{1,63}+\.){1,8}\p{L}{2,24}+",
    _pseudonymize_email,
)
_IBAN_FORMAT = _PiiFormat(
    "iban",
    rf"(?=[A-Z]{{2}}[0-9]{{2}})(?:{_COUNTRY_IBAN_PATTERN}"
    r"|....(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: [0-9]{1,3})?))"
    + _NUMBER_END_PATTERN,
    _pseudonymize_iban,
    lambda value: (_iban_remainder(value) == 1)
    & substring(value, 3, 2).between("02", "98"),
)
_NUMERIC_FORMATS = (
    _PiiFormat(
        "card",
        f"(?!{_NUMBER_BEFORE_CARD_PATTERN})"
        r"(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})"
        + _NUMBER_END_PATTERN,
        _pseudonymize_card,
        lambda value: _luhn_checksum(_extract_numbers(value)) == 0,
    ),
    _PiiFormat(
        "ssn",
        r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}" + _NUMBER_END_PATTERN,
        _pseudonymize_ssn,
    ),
    _PiiFormat(
        "ip_address",
        rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}{_NUMBER_END_PATTERN}",
        _pseudonymize_ip_address,
    ),
    _PiiFormat(
        "date",
        rf"(?:{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}|(?:(?:[0-9]{{2}}/){{2}}|(?:[0-9]{{2}}\.){{2}}){_YEAR_PATTERN})"
        rf"(?:(?=T[0-9])|{_NUMBER_END_PATTERN})",
        _pseudonymize_date,
        lambda value: _day(value).isNotNull(),
    ),
    _PiiFormat(
        "phone",
        r"(?:(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+[1-9](?:[0-9]{7,14}|[0-9]{0,2}[ -][0-9]{7,12})"
        rf"|\+{_GROUPED_PHONE_PATTERN}){_NUMBER_END_PATTERN}",
        _pseudonymize_phone,
        lambda value: size(_extract_numbers(value)).between(8, 15),
    ),
)
_PII_FORMATS = (_EMAIL_FORMAT, _IBAN_FORMAT, *_NUMERIC_FORMATS)

# For speed, the first lookbehind rejects most positions early and the lookahead rejects most words.
_CANDIDATE_PATTERN = (
    rf"(?<![\p{{L}}0-9])(?:{_EMAIL_FORMAT.pattern}|{_IBAN_FORMAT.pattern}"
    rf"|(?=[0-9+(])(?<![0-9][-.])(?:{'|'.join(pii_format.pattern for pii_format in _NUMERIC_FORMATS)}))"
)


def pseudonymize(docs: DataFrame, key: str, restore: bool = False) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms, and add the replacement count as ``n_pseudonyms``.

    ==============  ===================================================  ========================
    Format          Validation                                           Preserved
    ==============  ===================================================  ========================
    Payment card    13 to 19 digits with a Luhn check digit              First two digits
    IBAN            Remainder 1 modulo 97                                Country and letters
    US SSN          Assignable area, group and serial
    IPv4 address    Four octets (0 to 255) without leading zeros
    Phone number    8 to 15 digits, international or North American      Country code
    Date            Valid date in 1900 to 2099: Y-M-D, M/D/Y or D.M.Y
    Email address   A local part, ``@`` and a domain                     Top-level domain
    ==============  ===================================================  ========================

    Separators and letters outside Latin-1 are preserved, and a value maps to the same pseudonym
    regardless of formatting. Pass ``restore`` with the same ``key`` to recover the originals. The
    key appears in the query plan, so protect event logs as you would the key itself.

    Rows are processed independently, in one pass without a shuffle. Null texts and texts without
    valid PII are returned unchanged, with ``n_pseudonyms`` set to 0.
    """
    text = col("text")

    def replace_matches(matches: Column) -> Column:
        def build_result(pseudonyms: Column) -> Column:
            count = size(array_compact(pseudonyms))
            values = zip_with(pseudonyms, matches, lambda new, old: coalesce(new, old))
            return when(
                count > 0,
                _build_result_struct(
                    _interleave(split(text, _CANDIDATE_PATTERN), values), count
                ),
            )

        return let(
            transform(
                matches, lambda value: _pseudonymize_candidate(value, key, restore)
            ),
            build_result,
        )

    candidates = regexp_extract_all(text, lit(_CANDIDATE_PATTERN), 0)
    pseudonymized = when(text.rlike("[0-9@]"), let(candidates, replace_matches))
    return with_struct_fields(
        docs,
        with_pushdown_barrier(
            coalesce(pseudonymized, _build_result_struct(text, lit(0)))
        ),
    )


def _build_result_struct(text: Column, count: Column) -> Column:
    return struct(text.alias("text"), count.cast("bigint").alias("n_pseudonyms"))


def _pseudonymize_candidate(value: Column, key: str, restore: bool) -> Column:
    """Return the candidate's pseudonym, or null if it is not valid in any PII format."""

    def add_case(cases: Column, pii_format: _PiiFormat) -> Column:
        def cipher(digits: Column, radices: Column) -> Column:
            format_key = lit(f"{key}|{pii_format.name}")
            return let(
                radices, lambda r: _feistel_permute(digits, r, format_key, restore)
            )

        is_valid = when(
            value.rlike(f"^(?:{pii_format.pattern})$"), pii_format.is_valid(value)
        )
        return cases.when(is_valid, pii_format.rewrite(value, cipher))

    return reduce(add_case, _PII_FORMATS, when(value.isNull(), value))
