"""Business constants for the debt settlement program."""

from datetime import date
from decimal import Decimal

# Minimum monthly income protected from creditors, regardless of the declared expense.
SUBSISTENCE_FLOOR = Decimal("1200.00")

# The reporting month, and the raw debts version used for time-travel audits.
REPORT_MONTH = date(2026, 8, 1)
AUDITED_DEBTS_VERSION = 6

# Accepted category values, after normalization.
CREDITOR_TYPES = ("banco", "cartao", "varejo", "servico_publico")
DEPARTMENTS = ("FINANCAS", "SAUDE", "EDUCACAO")

# Burden bands in ascending order, and the inclusive upper bounds (in percent) of all but the last.
BANDS = ("0-20%", "20-40%", "40-60%", "acima de 60%")
BAND_LIMITS = (20, 40, 60)

# Maximum amount by which a person's unrounded allocations may exceed their capacity.
CAPACITY_TOLERANCE = 0.01

# The batch used for the initial load of debts; all other batches are appended to it.
FIRST_BATCH = "lote_01"

# Sentinel debt ID that senders include in the later batch to confirm that it arrived.
MARKER_DEBT_ID = "REC-TIME-TRAVEL"

# Quarantine reason codes reported to senders.
MISSING_PERSON = "servidor_id_ausente"
INVALID_MONTH = "mes_referencia_invalido"
INVALID_INCOME = "renda_invalida"
INVALID_EXPENSE = "despesa_basica_invalida"
MISSING_DEBT_ID = "divida_id_ausente"
DUPLICATE_DEBT_ID = "divida_id_duplicado"
INVALID_BALANCE = "saldo_invalido"
INVALID_INSTALLMENT = "parcela_invalida"
INVALID_CREDITOR_TYPE = "tipo_credor_invalido"
