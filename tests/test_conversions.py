import re
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from evenkeel.functions.conversions import (
    parse_date,
    parse_instant,
    parse_integer,
    parse_money,
)
from evenkeel.functions.text import clean_creditor_type, clean_id, fold_name, id_number
from evenkeel.quality.conversions import assert_fixed_cases_pass
from evenkeel.session import create_small_dataframe
from tests.support import records, settings


def convert(spark, converter, texts) -> dict:
    df = create_small_dataframe(spark, [(text,) for text in texts], "text string")
    return {
        row["text"]: row["value"]
        for row in records(df.withColumn("value", converter("text")))
    }


def assert_conversions(spark, converter, valid_cases, invalid_inputs=()):
    expected = {**valid_cases, **dict.fromkeys([None, *invalid_inputs])}
    assert convert(spark, converter, expected) == expected


def test_parse_money(spark):
    valid_cases = {
        "R$ 2.345,67": "2345.67",
        "2345.67": "2345.67",
        " 2 741,97 ": "2741.97",
        "-R$ 5": "-5",
        "R$ -500,00": "-500",
        "+.5": "0.5",
        "5.": "5",
        "0": "0",
        "-0,009": "0",
        "1.239": "1.23",
        "1,234.56": "1.23",
        "0." + "9" * 60: "0.99",
        "0" * 60 + "1": "1",
        "9999999999999999,999": "9999999999999999.99",
    }
    invalid_inputs = [
        "",
        ".",
        "-",
        "R$",
        "r$ 5",
        "R $5",
        "1e3",
        "1,2,3",
        "1.2.3",
        "5\t",
        "5\n",
        "R$\xa05",
        "١٢",
        "NaN",
    ]
    amounts = {text: Decimal(amount) for text, amount in valid_cases.items()}
    assert_conversions(
        spark, parse_money, amounts, [*invalid_inputs, "10000000000000000", "--5", "5-"]
    )


def parse_money_reference(text):
    number = text.replace("R$", "").replace(" ", "")
    if "," in number:
        number = number.translate({ord("."): None, ord(","): "."})
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", number):
        return None
    whole, _, fraction = number.partition(".")
    amount = Decimal(f"{whole}.{fraction[:2]}")
    return amount if abs(amount) < 10**16 else None


MONEY_TEXTS = st.lists(
    st.sampled_from([*"0019.,,+- R$\te", "R$", "99999999"]), max_size=8
).map("".join)


@hypothesis_settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(MONEY_TEXTS, min_size=60, max_size=120))
def test_parse_money_matches_reference_implementation(spark, texts):
    assert convert(spark, parse_money, texts) == {
        text: parse_money_reference(text) for text in texts
    }


def test_parse_date(spark):
    valid_cases = {
        **dict.fromkeys(["2026-08-15", "15/08/2026", "2026/08/15"], date(2026, 8, 15)),
        "29/02/2024": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999/12/31": date.max,
        "1582-10-10": date(1582, 10, 10),
    }
    out_of_range = [
        "2026-02-30",
        "29/02/1900",
        "2026-13-01",
        "0000-01-01",
        "01/01/0000",
        "2026-08-00",
    ]
    malformed = [
        "",
        "2026-8-1",
        " 2026-08-01",
        "2026-08-01\n",
        "2026-08-01 00:00",
        "+12026-08-01",
        "2026/08-01",
    ]
    assert_conversions(spark, parse_date, valid_cases, out_of_range + malformed)


def test_parse_integer(spark):
    valid_cases = {
        "12": 12,
        "+12": 12,
        "-0": 0,
        "0" * 20 + "7": 7,
        "-2147483648": -(2**31),
    }
    assert_conversions(
        spark,
        parse_integer,
        valid_cases,
        ["", "+", " 12", "12\n", "12.0", "2147483648", "9" * 30, "١٢"],
    )


def test_parse_instant_ignores_session_time_zone(spark):
    noon = datetime(2026, 8, 3, 12, tzinfo=UTC)
    time_suffixes = [
        "T12:00:00.000000+00:00",
        "T12:00:00",
        " 12:00",
        "T12:00Z",
        "T09:00:00-03:00",
        "T14:00:00+0200",
    ]
    valid_cases = {
        **{f"2026-08-03{time}": noon for time in time_suffixes},
        "2026-08-03": noon.replace(hour=0),
    }
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        assert_conversions(
            spark,
            parse_instant,
            valid_cases,
            ["", "now", "2026", "12:00:00", "2026-02-30T00:00:00Z"],
        )


def test_parse_instant_supports_iso_8601_formats(spark):
    midnight = datetime(2026, 8, 3, tzinfo=UTC)
    offset_seconds = {
        "20260803T112233Z": 40_953,
        "2026-08-03T11Z": 39_600,
        "2026-08-03T11:22:33,5Z": 40_953.5,
        "2026-08-03T11:22:33.2500009": 40_953.25,
        "20260803T1122.5-0330": 40_950 + 12_600,
        "2026-08-03T11,25+01": 40_500 - 3600,
        "2026-08-02T24:00:00+00:00": 0,
        "2026-W32-1": 0,
        "2026W322T01": 90_000,
        "2026-215T00:01": 60,
        "2026215": 0,
    }
    valid_cases = {
        text: midnight + timedelta(seconds=offset)
        for text, offset in offset_seconds.items()
    }
    invalid_inputs = [
        "2026-0803",
        "2026-366",
        "2026-000",
        "2025-W53-1",
        "2026-W00-1",
        "20260803T24:01",
        "20260803T1160",
    ]
    assert_conversions(spark, parse_instant, valid_cases, invalid_inputs)


def test_text_normalization_applies_only_specified_rules(spark):
    assert_conversions(spark, clean_id, {" a B ": "a B", "\ta": "\ta"}, ["", "  "])
    assert_conversions(
        spark,
        fold_name,
        {" educação ": "EDUCACAO", "Saùde": "SAÙDE", "Saúde\t": "SAUDE\t", " ": ""},
    )
    assert_conversions(
        spark,
        clean_creditor_type,
        {" CARTÃO": "cartao", "Serviço_publico": "serviço_publico", "": ""},
    )
    assert_conversions(
        spark, id_number, {"srv 0042": "42", "SRV-4-20": "420"}, ["SRV-000", "none"]
    )


def test_error_message_lists_failing_fixed_cases(spark):
    assert_fixed_cases_pass(spark)
    with pytest.raises(
        ValueError, match="'1,5' gave 1.50, not 15.00; 'x' gave None, not 2026-08-01"
    ):
        assert_fixed_cases_pass(
            spark,
            [
                ("money", "1,5", "15.00"),
                ("money", "", None),
                ("date", "x", "2026-08-01"),
            ],
        )
