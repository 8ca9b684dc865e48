"""Parsers that convert raw strings to typed columns.

Invalid input returns null, never zero, an approximate value or an error. Each parser validates the format
with a regex first, because Spark's casts are more permissive than the rules and are slow on invalid input.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_add,
    dayofyear,
    lit,
    regexp_extract,
    regexp_substr,
    replace,
    rpad,
    timestamp_micros,
    unix_date,
    weekday,
    weekofyear,
    when,
)

from evenkeel.schema import MONEY

# Supported date formats, tried in this order.
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "yyyy/MM/dd")

# Matches a number below 10^16 up to its second decimal place, provided that only digits follow.
_MONEY_PATTERN = r"\A[+-]?(?=\.?[0-9])0*+[0-9]{0,16}+(?:\z|\.[0-9]{0,2}+(?=[0-9]*+\z))"
_EXCESS_PRECISION_PATTERN = r"\.[0-9]{2}0*+[1-9]"
_INTEGER_PATTERN = r"\A[+-]?(?=[0-9])0*+[0-9]{0,10}+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?<year>[0-9]{4})(?<dash>-?)"
    r"(?:(?<month>[0-9]{2})\k<dash>(?<day>[0-9]{2})|W(?<week>[0-9]{2})\k<dash>(?<weekday>[1-7])|(?<ordinal>[0-9]{3}))"
    r"(?:[Tt ](?<hour>[0-9]{2})(?::?(?<minute>[0-5][0-9])(?::?(?<second>[0-5][0-9]))?)?(?:[.,](?<fraction>[0-9]+))?"
    r"(?:[Zz]|(?<sign>[+-])(?<zoneHour>[01][0-9]|2[0-3])(?::?(?<zoneMinute>[0-5][0-9]))?)?)?\z"
)
_TIMESTAMP_GROUPS = re.findall(r"\(\?<(\w+)>", _TIMESTAMP_PATTERN)
_SECOND, _MINUTE, _HOUR, _DAY = (seconds * 10**6 for seconds in (1, 60, 3600, 86_400))
_FULL_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?[+-][0-9]{2}:[0-9]{2}\z"


def _to_column(text: Column | str) -> Column:
    return col(text) if isinstance(text, str) else text


def _normalize_decimal_separator(text: Column | str) -> Column:
    stripped = replace(replace(text, lit("R$")), lit(" "))
    from_brazilian = replace(replace(stripped, lit(".")), lit(","), lit("."))
    return when(_to_column(text).contains(","), from_brazilian).otherwise(stripped)


def parse_money(text: Column | str) -> Column:
    """Parse ``R$ 2.345,67`` or ``2345.67`` as an exact decimal, truncated to two decimal places.

    Brazilian notation is assumed only when the string contains a comma, so ``1.234`` parses as 1.23.
    """
    return regexp_substr(_normalize_decimal_separator(text), lit(_MONEY_PATTERN)).cast(
        MONEY
    )


def has_excess_precision(text: Column | str) -> Column:
    """Return whether ``parse_money`` would truncate a non-zero digit from a valid amount."""
    return _normalize_decimal_separator(text).rlike(_EXCESS_PRECISION_PATTERN)


def parse_date(text: Column | str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a valid, zero-padded date (years 1 to 9999) in one of ``formats``. Input is not trimmed."""
    text = _to_column(text)

    def to_iso_date(date_format: str) -> Column:
        pattern = re.sub(
            "[yMd]", "[0-9]", re.escape(date_format).replace("yyyy", "(?!0000)yyyy")
        )
        parts = [
            text.substr(date_format.index(token) + 1, len(token))
            for token in ("yyyy", "MM", "dd")
        ]
        return when(text.rlike(rf"\A{pattern}\z"), concat_ws("-", *parts))

    return coalesce(*map(to_iso_date, formats)).try_cast("date")


def parse_integer(text: Column | str) -> Column:
    """Parse digits with an optional sign as a 32-bit integer. Input is not trimmed."""
    text = _to_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text).try_cast("int")


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO-8601 timestamp. A missing offset means UTC, regardless of the session time zone.

    Accepts calendar, week and ordinal dates, with or without separators. The time is optional and may have hour,
    minute or second precision. Its last component may have a fraction after a decimal point or comma.
    """
    text = _to_column(text)
    fast_path = when(text.rlike(_FULL_TIMESTAMP_PATTERN), text).try_cast("timestamp")
    return coalesce(
        fast_path, when(text.rlike(_TIMESTAMP_PATTERN), _parse_timestamp_parts(text))
    )


def _parse_timestamp_parts(text: Column) -> Column:
    def get_group(name: str) -> Column:
        return regexp_extract(
            text, _TIMESTAMP_PATTERN, _TIMESTAMP_GROUPS.index(name) + 1
        )

    def get_long(name: str) -> Column:
        return concat(lit("0"), get_group(name)).cast("long")

    def ordinal_to_date(day_of_year: Column) -> Column:
        return date_add(get_group("year").cast("date"), (day_of_year - 1).cast("int"))

    # ISO week 1 is the week containing 4 January.
    week_date = ordinal_to_date(
        7 * get_long("week")
        + get_long("weekday")
        - 4
        - weekday(ordinal_to_date(lit(4)))
    )
    ordinal_date = ordinal_to_date(get_long("ordinal"))
    date = coalesce(
        concat_ws(
            "-", get_group("year"), get_group("month"), get_group("day")
        ).try_cast("date"),
        when(weekofyear(week_date) == get_long("week"), week_date),
        when(dayofyear(ordinal_date) == get_long("ordinal"), ordinal_date),
    )
    fraction_unit = (
        when(get_group("second") != "", _SECOND)
        .when(get_group("minute") != "", _MINUTE)
        .otherwise(_HOUR)
    )
    fraction = concat(lit("0."), rpad(get_group("fraction"), 12, "0")).cast(
        "decimal(12,12)"
    )
    time_micros = (
        get_long("hour") * _HOUR
        + get_long("minute") * _MINUTE
        + get_long("second") * _SECOND
    )
    time_micros += (fraction * fraction_unit).cast("long")
    offset_micros = (
        get_long("zoneHour") * _HOUR + get_long("zoneMinute") * _MINUTE
    ) * when(get_group("sign") == "-", -1).otherwise(1)
    return when(
        time_micros <= _DAY,
        timestamp_micros(unix_date(date) * _DAY + time_micros - offset_micros),
    )
