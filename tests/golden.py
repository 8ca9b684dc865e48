"""A small golden dataset with hand-computed results, covering every quarantine reason, band and proposal type."""

import csv
import io
import json
from datetime import date
from decimal import Decimal

from evenkeel.schema import DEBT_FIELDS, FORM_FIELDS
from tests.support import debt, make_file_row, form

# All people and amounts are synthetic.
FORMS = [
    form("P1", "R$ 5.000,00", "1.000,00", "2026-08-01", "Finanças"),
    form("P2", "2000.00", "R$ 1.500,00", "01/08/2026", "saúde"),
    form("P3", "1.000,00", "0", "2026/08/01", "EDUCAÇÃO"),
    form("P4", "4.000,00", "3.000,00", department="financas"),
    form("P5", "-1", "0", "2026-02-30"),
    form("P6", "", "100"),
    form("P7", "3000", "-1"),
    form("P8", "1.000,55", "0", department="Educação"),
    form("", "3000", "100"),
]
FIRST_BATCH = [
    debt("D1", "P1", "1.500,00", "600,00", "banco"),
    debt("D2", "P1", "500.00", "400,00", "Banco"),
    debt("D3", "P2", "R$ 3.000,00", "500", "CARTÃO"),
    debt("D4", "P2", "1.000,00", "300", "varejo"),
    debt("D5", "P3", "900", "700", "servico_publico"),
    debt("D6", "P4", "8000", "400"),
    debt("D7", "P1", "100", "10"),
    debt("D8", "P5", "100", "10"),
]
SECOND_BATCH = [
    debt("D7", "P2", "-5", "10", batch="lote_02"),
    debt("D9", "P1", "0", "10", batch="lote_02"),
    debt("D10", "P1", "100", "x", batch="lote_02"),
    debt("D11", "P1", "100", "10", "outro", batch="lote_02"),
    debt("", "P1", "100", "10", batch="lote_02"),
    debt("D12", None, "100", "10", batch="lote_02"),
    debt("REC-TIME-TRAVEL", "P8", "2.000,00", "600,33", "varejo", batch="lote_02"),
]
DEBTS = FIRST_BATCH + SECOND_BATCH

AUGUST = date(2026, 8, 1)
EXPECTED_REPORT = [
    # P8 is at exactly 60%, which a floating-point comparison would put in the top band.
    (
        AUGUST,
        "EDUCACAO",
        "40-60%",
        "varejo",
        1,
        Decimal("2000"),
        Decimal("600.33"),
        0.0,
        60.0,
    ),
    (
        AUGUST,
        "EDUCACAO",
        "acima de 60%",
        "servico_publico",
        1,
        Decimal("900"),
        Decimal("700"),
        0.0,
        70.0,
    ),
    # The mean is over three debts, at 20%, 20% and 10%; over the two people it would be 15%.
    (
        AUGUST,
        "FINANCAS",
        "0-20%",
        "banco",
        2,
        Decimal("10000"),
        Decimal("1400"),
        3000.0,
        50 / 3,
    ),
    (
        AUGUST,
        "SAUDE",
        "20-40%",
        "cartao",
        1,
        Decimal("3000"),
        Decimal("500"),
        375.0,
        40.0,
    ),
    (
        AUGUST,
        "SAUDE",
        "20-40%",
        "varejo",
        1,
        Decimal("1000"),
        Decimal("300"),
        125.0,
        40.0,
    ),
]


def as_csv(forms, header=FORM_FIELDS) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows([header, *(row[: len(header)] for row in forms)])
    return buffer.getvalue()


def as_json(debts, field_names=DEBT_FIELDS) -> str:
    return json.dumps([dict(zip(field_names, row)) for row in debts])


FORM_FILES = [make_file_row("forms.csv", as_csv(FORMS))]
DEBT_FILES = [
    make_file_row("lote_01.json", as_json(FIRST_BATCH)),
    make_file_row("lote_02.json", as_json(SECOND_BATCH), "lote_02"),
]
