"""Test column expressions against expected values computed by hand or with exact fractions."""

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import col, concat_ws

from ledgerloom.functions import accounts, headers, labels, money, periods, text
from ledgerloom.functions.expressions import array_median
from tests.support.building import HEADER, create_df


def assert_function_results(
    spark, function, cases: list[tuple], data_type: str = "string"
) -> None:
    input_df = create_df(
        spark,
        f"n int, value {data_type}",
        [(n, value) for n, (value, _) in enumerate(cases)],
    )
    # Force a shuffle so the expression runs through codegen instead of being constant-folded during planning.
    results = input_df.repartition(2).select("n", function(col("value"))).collect()
    assert [(cases[n][0], result) for n, result in sorted(results)] == cases


def test_trim_handles_unicode_whitespace(spark):
    cases = [
        ("\xa0a \t b\r\n", "a \t b"),
        ("　 ", ""),
        ("​x", "​x"),
        ("a\nb", "a\nb"),
        (None, None),
    ]
    assert_function_results(
        spark,
        text.trimmed,
        [*cases, (f" a{' ' * 200_000}b ", f"a{' ' * 200_000}b"), (" 😀 ", "😀")],
    )


def test_safe_names(spark):
    assert_function_results(
        spark,
        text.safe_name,
        [
            (" Actual P&L 2024 ", "actual_p_l_2024"),
            ("Übersicht__1", "bersicht_1"),
            ("&", ""),
        ],
    )


def test_account_number_requires_three_to_six_ascii_digits(spark):
    valid_cases = [
        ("000", 0),
        ("999999", 999_999),
        ("004001", 4001),
        ("401\n", 401),
        ("\xa04001", 4001),
    ]
    invalid_codes = [
        None,
        "",
        "12",
        "1234567",
        "+401",
        "-401",
        "4e2",
        "40.1",
        "40 1",
        "401x",
        "٤٠١",
        "４0",
    ]
    assert_function_results(
        spark,
        accounts.account_number,
        [*valid_cases, *((code, None) for code in invalid_codes)],
    )


def test_parse_amount_handles_accounting_format(spark):
    valid_cells = {
        "7,250": "7250",
        "(1,500)": "-1500",
        "(-5)": "5",
        "(5": "5",
        "\xa0( 2 )\t": "-2",
        "1e3": "1000",
        "1.234,56": "1.23",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "0.00499999999999999999999999999999999999999999": "0",
        "9999999999999999.99": "9999999999999999.99",
        "1e-999999999": "0",
        "0e99": "0",
    }
    # The malformed cells are synthetic test data.
    invalid_cells = [
        None,
        "",
        "-",
        "()",
        "€5",
        "5%",
        "1 2",
        "nan",
        "inf",
        "1_000",
        "12d",
        "٥",
        "1e16",
        "1e2147483647",
        ".",
    ]
    cases = [(cell, Decimal(amount)) for cell, amount in valid_cells.items()] + [
        (cell, None) for cell in invalid_cells
    ]
    assert_function_results(spark, money.parse_amount, cases)


def test_format_amount_uses_accounting_format(spark):
    cases = [
        ("-1234.50", "(1,234)"),
        ("1235.50", "1,236"),
        ("-0.40", "(0)"),
        ("0", "0"),
        (None, ""),
    ]
    assert_function_results(
        spark,
        money.format_amount,
        [*cases, ("1" * 20 + ".51", "11,111,111,111,111,111,112")],
        money.MONEY_TOTAL_TYPE,
    )


def test_sums_stay_exact_beyond_64_bits(spark):
    amounts = [Decimal("9999999999999999.99")] * 3000 + [
        Decimal("-0.07"),
        Decimal("-10000.01"),
        None,
    ]
    df = create_df(
        spark, "amount decimal(18,2)", [(amount,) for amount in amounts]
    ).repartition(3)
    total = money.sum_cents(money.to_cents(col("amount")))
    assert df.agg(total).first()[0] == sum(filter(None, amounts))
    assert df.filter("amount IS NULL").agg(total).first()[0] is None


def test_division_rounds_only_once(spark):
    rng = random.Random(1)
    pairs = [
        (Decimal("49996"), 10_000_000),
        (Decimal("-49996"), 10_000_000),
        (Decimal("-0.015"), 3),
        (Decimal(0), 7),
    ]
    for _ in range(500):
        denominator = rng.randint(1, 10**12)
        midpoint_numerator = (
            Decimal(rng.randint(-(10**9), 10**9) * 2 + 1) * denominator / 200
        )
        pairs.append(
            (
                midpoint_numerator + rng.choice([-1, 0, 1]) * Decimal("0.0001"),
                denominator,
            )
        )
    df = create_df(spark, "numerator decimal(38,4), denominator decimal(19,0)", pairs)
    quotient = money.divide_to_cents(col("numerator"), col("denominator"))
    for numerator, denominator, result in df.select("*", quotient).collect():
        expected_cents = int(
            abs(Fraction(numerator) / int(denominator)) * 100 + Fraction(1, 2)
        )
        assert result == Decimal(expected_cents).copy_sign(numerator) / 100


def test_account_numbers(spark):
    valid_cases = [
        ("400", 400),
        ("004001", 4001),
        ("\t4001\xa0", 4001),
        ("4001\n", 4001),
    ]
    invalid_cases = [
        (code, None)
        for code in (
            "40",
            "4000001",
            "4001.0",
            "-4001",
            "+400",
            "40 01",
            "٤٠٠١",
            "",
            None,
        )
    ]
    assert_function_results(spark, accounts.account_number, valid_cases + invalid_cases)


def test_parse_statement_name(spark):
    def parse_scenario_and_year(sheet_name):
        return concat_ws("/", *labels.parse_statement_name(sheet_name).values())

    invalid_names = (
        "Actual_P_L_2021",
        "Forecast P&L 2024",
        "Actual P&L 2024 v2",
        "Actual P&L 24",
    )
    invalid_cases = [(name, "") for name in invalid_names]
    assert_function_results(
        spark,
        parse_scenario_and_year,
        [
            ("bUDGET p&l 2021", "Budget/2021"),
            (" ACTUAL\xa0 P&L\t2024\n", "Actual/2024"),
            *invalid_cases,
        ],
    )


def test_header_scores(spark):
    cases = [
        (HEADER, 22),
        ([" account", "ACCOUNT", "Line Items\xa0"], 8),
        (["Jan", "\xa0jan", None, "January"], 2),
    ]
    assert_function_results(
        spark,
        headers.header_score,
        [*cases, (["Total Revenue", "4001"], 0), ([], 0)],
        "array<string>",
    )


def test_keyword_count_counts_distinct_matches_within_cells(spark):
    cases = [(["MonthEndDate"], 4), (["year", "YEAR", None], 1), (["ye", "ar"], 0)]
    assert_function_results(spark, headers.keyword_count, cases, "array<string>")


def test_quarter_name_is_null_for_null_date(spark):
    assert_function_results(
        spark,
        periods.quarter_name,
        [(date(2024, 3, 31), "Q1"), (date(2024, 10, 1), "Q4"), (None, None)],
        "date",
    )


def test_array_median(spark):
    assert_function_results(
        spark,
        array_median,
        [([3, 1, 2], 2), ([4, 1, 3, 2], 2.5), ([5], 5), ([], None)],
        "array<int>",
    )
