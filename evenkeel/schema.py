"""Column names and types shared by every layer."""

FORMS = "forms"
DEBTS = "debts"

FORM_FIELDS = ("person_id", "ref_month", "department", "net_income", "basic_expense")
DEBT_FIELDS = (
    "debt_id",
    "person_id",
    "creditor",
    "creditor_type",
    "balance",
    "installment",
    "installment_count",
)
SOURCE_FIELDS = {FORMS: FORM_FIELDS, DEBTS: DEBT_FIELDS}
PROVENANCE = ("source_file", "batch", "captured_at")
# Additional captured columns: each record's position in its file, and any fields outside the source schema.
EXTRA_COLUMNS = ("record_no", "unknown_fields")

FORM_AMOUNTS = ("net_income", "basic_expense")
DEBT_AMOUNTS = ("balance", "installment")

# Column mapping for source files with Portuguese field names.
PORTUGUESE_NAMES = {
    "person_id": "servidor_id",
    "ref_month": "mes_referencia",
    "department": "secretaria_municipal",
    "net_income": "renda_liquida",
    "basic_expense": "despesa_basica_informada",
    "debt_id": "divida_id",
    "creditor": "credor",
    "creditor_type": "tipo_credor",
    "balance": "saldo_devedor",
    "installment": "valor_parcela_mensal",
    "installment_count": "qtd_parcelas",
}

# A case is one person's declared financial situation for one month and department.
CASE_KEY = ("person_id", "ref_month", "department")
SUMMARY_KEY = ("ref_month", "department", "band", "creditor_type")

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
