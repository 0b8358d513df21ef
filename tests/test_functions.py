"""Tests for the column expressions. All malformed text and bytes are synthetic."""

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from glasshouse.functions import (
    dates,
    durations,
    encoding,
    identifiers,
    names,
    numbers,
    text,
)
from tests.plain.mail import lenient, strict


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression maps each input (a value or tuple) to its expected result."""

    def assert_expression(expression, cases, input_types=("string",)):
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        df = spark.createDataFrame(
            rows,
            ", ".join(
                f"c{index} {data_type}" for index, data_type in enumerate(input_types)
            ),
        )
        results = df.select(expression(*map(F.col, df.columns))).collect()
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return assert_expression


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(check):
    check(
        text.strip,
        {
            "\xa0a b\u3000\n": "a b",
            "\t x": "x",
            "é ": "é",
            "\ufeffa": "\ufeffa",
            " ": "",
            "": "",
            None: None,
        },
    )


def test_whitespace_is_blank_but_not_empty(check):
    check(text.is_empty, {None: True, "": True, " ": False})
    check(text.is_blank, {None: True, "": True, " \xa0\r\n": True, " 0": False})


def test_is_digits_rejects_non_ascii_digits_and_trailing_newline(check):
    check(
        lambda column: text.is_digits(column, 3),
        {"123": True, "123\n": False, "１２３": False, "12": False, None: False},
    )


def test_normalization_preserves_accents_and_trigrams_use_code_points(check):
    check(text.folded, {"Pépinière 't Hof & Zn. 2": "pépinièrethofzn2", None: ""})
    check(text.trigrams, {"aaaab": ["aaa", "aab"], "𝒶bcd": ["𝒶bc", "bcd"], "ab": []})


def test_decoding_matches_python_on_random_bytes(check):
    rng = random.Random(1)
    alphabet = b"a\x80\xbf\xc0\xc3\xa9\xe0\xed\xa0\xf0\x90\xf4\xff"
    samples = {bytes(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(500)}
    check(
        encoding.lossy_utf8,
        {raw: raw.decode(errors="replace") for raw in samples},
        ["binary"],
    )
    check(
        encoding.utf8_or_latin1,
        {b"caf\xc3\xa9": "café", b"\xc3\xa9 \xe9": "Ã© é", b"": "", None: None},
        ["binary"],
    )


def test_only_well_formed_base64_is_decoded(check):
    check(
        encoding.from_base64,
        {
            "YQ==": b"a",
            "": b"",
            "YQ": None,
            "Y===": None,
            "YQ=a": None,
            "****": None,
            None: None,
        },
    )


def test_integer_parsing(check):
    valid_cases = {
        "12": 12,
        " 012\xa0": 12,
        "12.0": 12,
        "-3.00": -3,
        "9223372036854775807": 2**63 - 1,
    }
    check(
        numbers.whole_number,
        valid_cases
        | dict.fromkeys(
            ["12.5", "12x", "", "1 2", "9223372036854775808", "１２", None]
        ),
    )


def test_money_rounds_half_up_and_non_finite_values_become_null(check):
    cases = {
        2.675: Decimal("2.68"),
        -0.005: Decimal("-0.01"),
        float("inf"): None,
        float("nan"): None,
    }
    check(numbers.to_money, cases, ["double"])
    check(
        numbers.finite, {1.5: 1.5, float("-inf"): None, float("nan"): None}, ["double"]
    )


def test_ratios_round_half_to_even(check):
    large_value = 10**28
    pairs = [
        (1, 8),
        (3, 8),
        (-1, 8),
        (-3, 8),
        (2, 3),
        (0, 5),
        (large_value + 1, 8 * large_value),
        (3 * large_value - 1, 8 * large_value),
        (1, 0),
        (1, -2),
    ]
    cases = {
        (Decimal(numerator), Decimal(denominator)): (
            float(round(Fraction(numerator, denominator), 2))
            if denominator > 0
            else 0.0
        )
        for numerator, denominator in pairs
    }
    check(numbers.rounded_ratio, cases, ["decimal(34,0)"] * 2)


def test_bucketize_lower_bounds_are_inclusive(check):
    cases = {None: "low", 2.99: "low", 3.0: "middle", 5.0: "high"}
    check(
        lambda value: numbers.bucketize(value, (3, 5), ("low", "middle", "high")),
        cases,
        ["double"],
    )


def test_date_parsing_requires_valid_date_and_exact_format(check):
    check(
        dates.compact_date,
        {"20240229": date(2024, 2, 29)}
        | dict.fromkeys(["20230229", "2024011", "00000101", " 20240101"]),
    )
    check(
        dates.day_first_date,
        {"01/02/2025": date(2025, 2, 1)}
        | dict.fromkeys(["1/2/2025", "31/04/2025", "", None]),
    )
    check(
        dates.short_date,
        {
            "311268": date(2068, 12, 31),
            "010169": date(1969, 1, 1),
            "310225": None,
            "nieuw1": None,
        },
    )


def test_check_digit_validation(check):
    check(
        identifiers.has_valid_check_digit,
        {
            "9520000000004": True,
            "9520000000005": False,
            "952000000000x": False,
            None: False,
        },
    )


def test_kvk_is_padded_with_at_most_one_leading_zero(check):
    check(
        identifiers.padded_kvk,
        {
            "1234567": "01234567",
            "12": "012",
            "1": "1",
            "12345678": "12345678",
            None: "",
        },
    )


def test_identifier_repair(check):
    cases = {
        "8,71378E+12": "8713780000000",
        "12,9": "12",
        "007": "7",
        " -0,5": "0",
        "1 000": "1000",
        "0e99999999999": "0",
    }
    unchanged_values = [
        "abc",
        "",
        " ",
        "1e19",
        "1e99999999999",
        "NaN",
        ".",
        "1_000",
        None,
    ]
    check(
        identifiers.repaired_leniently,
        cases | {value: value for value in unchanged_values},
    )
    check(
        identifiers.repaired_strictly,
        {
            "2,5E0": "2",
            "3,5e0": "4",
            "2,51E0": "3",
            "0,6E0": "1",
            "2.5E1": "2.5E1",
            "007": "007",
        },
    )


def test_identifier_repair_matches_decimal_arithmetic(check):
    rng = random.Random(2)

    def generate_digits():
        return "".join(rng.choices("0059914", k=rng.choice([0, 1, 1, 2, 5, 19, 45])))

    def generate_exponent():
        return rng.choice(["", f"E{rng.randint(-22, 22):+}", f"e{rng.randrange(4)}"])

    samples = {
        rng.choice(["", "", "-", "+"])
        + generate_digits()
        + rng.choice(",,.")
        + generate_digits()
        + generate_exponent()
        for _ in range(2_000)
    }
    samples |= {
        "9,223372036854775807E18",
        "9,223372036854775808E18",
        "-9,223372036854775808E18",
    }
    check(identifiers.repaired_leniently, {value: lenient(value) for value in samples})
    check(identifiers.repaired_strictly, {value: strict(value) for value in samples})


def test_entry_duration_parsing(check):
    text_cases = {
        " 26:30:00\xa0": 26.5,
        "1 day 02:00:00": 26,
        "2 days 0:00:01.8": 48.0005,
        "1h 30m": 1.5,
        "90min": 1.5,
    }
    text_cases |= {"1.5h": 1.5, "1h1h 1800s": 2.5, "PT1H30M": 1.5, "PT900S": 0.25}
    text_cases |= dict.fromkeys(
        [
            "7,5",
            "7",
            "PT",
            "1:30",
            "1h 30",
            "1ms",
            "",
            "9" * 40 + "h",
            "9" * 40 + ":00:00",
            None,
        ]
    )
    cases = {("text", value): hours for value, hours in text_cases.items()} | {
        ("timedelta", "-5400"): -1.5,
        ("timedelta", "NaN"): None,
        ("time", "08:15:00"): 8.25,
        ("time", "24:00:00"): None,
        ("datetime", "1900-01-02 03:30:00"): 27.5,
        ("datetime", "1900-02-30 03:30:00"): None,
        ("number", "7.5"): None,
        (None, "3600"): None,
    }
    check(
        lambda cell_type, value: durations.to_hours(
            durations.parse_entry_nanos(cell_type, value)
        ),
        cases,
        ["string"] * 2,
    )


def test_workbook_duration_parsing(check):
    cases = {
        ("duration", "1.5"): 36,
        ("duration", "0.0416667"): 1,
        ("date", "0.25"): 6,
        ("date", "1.25"): 6,
        ("date", "2.25"): 30,
        ("date", "32"): 0,
        ("date", "45659.5"): 36,
        ("date", "1e300"): None,
        ("text", "45min"): 0.75,
        ("number", "7.5"): None,
    }
    check(
        lambda cell_type, value: durations.to_hours(
            durations.parse_workbook_nanos(cell_type, value)
        ),
        cases,
        ["string"] * 2,
    )


def test_name_normalization(check):
    cases = {
        " Rosa\xa0 canina Red": "Rosa canina",
        "Rosa TeaGRP": "Rosa",
        "Rosa Tea Grp": "Rosa Tea",
        "Rosa": "Rosa",
    }
    check(names.genus_species_key, cases | {" ": None, None: None})
    species_cases = {
        "canina": "Rosa canina",
        "Tea Grp": "Rosa",
        "tea grp": "Rosa tea grp",
        None: "Rosa ",
    }
    check(lambda name: names.botanical_name(F.lit("Rosa"), name), species_cases)
    check(
        names.column_name,
        {
            " Genus-species name* ": "genusspecies_name",
            "Variëteit (oud)": "variëteit_oud",
        },
    )
