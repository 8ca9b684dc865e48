"""Small synthetic input tables with ties, hot keys, very large amounts and malformed text."""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta

from evenkeel.schema import DEBT_FIELDS, FORM_FIELDS
from evenkeel.sources.tables import TABLE_SCHEMAS
from tests.support import add_parquet_file, make_file_row

CATCH_ALL_ID = "SRV-999"
PEOPLE = [f"SRV-{i:03d}" for i in range(60)] + [
    "SRV-😀",
    "SRV-\N{FULLWIDTH TILDE}",
    "A-7",
    "B-7",
]

EDGE_CASE_IDS = [
    None,
    "",
    "  ",
    " SRV-001 ",
    "srv-002",
    "SRV-3\t",
    "SRV 0004",
    "7",
    "000",
    "sem id",
    "SRV-777",
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    " ",
    "0",
    "-5",
    "0,001",
    "1,234.56",
    "1e3",
    ".5",
    "5.",
    "R$ 9.999.999.999.999,99",
    'a "b",\r\nc',
]
EDGE_CASE_DATES = [
    None,
    "",
    "2026-02-30",
    "15/08/2026",
    "2026-8-1",
    " 2026-08-01",
    "0001-01-01",
    "31/12/9999",
    "1582-10-10",
]
EDGE_CASE_DEPARTMENTS = [None, None, "", "  ", "Obras", "Saúde\t", " finanças ", "a\\"]
EDGE_CASE_CREDITORS = [
    None,
    "",
    " ",
    "---",
    "BANCO AZUL",
    "Banco Azull",
    "Banco Asul",
    "Ótica Sol",
    'Loja "X",\n' * 150,
]
EDGE_CASE_CREDITOR_TYPES = [None, "", "outro", "serviço_publico", " Banco ", "banco\t"]
EDGE_CASE_COUNTS = [
    None,
    "",
    "0",
    "-1",
    "+7",
    "007",
    " 12",
    "12.0",
    "2147483647",
    "2147483648",
]
EDGE_CASE_TIMESTAMPS = [
    "never",
    "2026-08-10T06:00:00",
    "2026-08-10T03:00:00-03:00",
    "2026-08-17T06:00:00Z",
    "2026-02-30T00:00:00Z",
]

START = datetime(2026, 8, 1, tzinfo=UTC)


class RecordGenerator:
    """Generates random records from low-cardinality values, with frequent ties and occasional edge cases."""

    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, values, edge_cases=(), edge_case_rate=0.07):
        return self.random.choice(
            edge_cases
            if edge_cases and self.random.random() < edge_case_rate
            else values
        )

    def provenance(self, batches):
        timestamps = [
            (START + timedelta(hours=42 * step)).isoformat(timespec="microseconds")
            for step in range(12)
        ]
        return (
            f"file {self.pick(range(6))}",
            self.pick(batches),
            self.pick(timestamps, EDGE_CASE_TIMESTAMPS),
        )

    def form(self):
        return (
            self.pick(PEOPLE + [CATCH_ALL_ID] * 5, EDGE_CASE_IDS),
            self.pick(
                ["2026-08-01", "01/08/2026", "2026/07/01", "2026-05-01"],
                EDGE_CASE_DATES,
                0.15,
            ),
            self.pick(
                ["Saúde", "SAUDE", "Educação", "Finanças"], EDGE_CASE_DEPARTMENTS, 0.15
            ),
            self.pick(
                ["1000", "1.280,20", "1500.01", "R$ 2.500,00", "5000", "90000"],
                EDGE_CASE_AMOUNTS,
            ),
            self.pick(["0", "900", "1.200,00", "1300.33"], EDGE_CASE_AMOUNTS),
        )

    def debt(self, index):
        return (
            self.pick(
                [f"D-{index}"],
                [f" D-{index // 2} ", f"D-{index - 1}", "S/N", None, " "],
                0.12,
            ),
            self.pick(PEOPLE[5:] + [CATCH_ALL_ID] * 30, EDGE_CASE_IDS),
            self.pick(
                ["Banco Azul", "Lojas Verde", "Energia Sul", "Ótica Sal", "Gás"],
                EDGE_CASE_CREDITORS,
                0.2,
            ),
            self.pick(
                ["banco", "CARTÃO", "varejo", "servico_publico"],
                EDGE_CASE_CREDITOR_TYPES,
            ),
            self.pick(
                ["100", "101", "101,01", "R$ 1.200,00", "3333.33", "50000"],
                EDGE_CASE_AMOUNTS,
            ),
            self.pick(["0", "10", "100", "256,04", "500"], EDGE_CASE_AMOUNTS),
            self.pick(["1", "2", "12", "60"], EDGE_CASE_COUNTS, 0.2),
        )

    def corrections(self):
        rows = []
        for i in range(120):
            operation = self.pick(
                ["replace", "replace", "withdraw"], [None, "", "Replace"]
            )
            sent_at = START + timedelta(self.pick(range(3)))
            rows.append(
                (i, operation, sent_at, *self.debt(self.pick([*range(40), 5000, 5001])))
            )
        return rows + self.random.sample(rows, 20)

    def history(self):
        """Generate commits and their rows, with a leading append, a version gap, an empty write and an unknown mode."""
        modes = [
            "append",
            "overwrite",
            "append",
            "overwrite",
            "overwrite",
            "append",
            "append",
            "other",
            "append",
        ]
        commits = [
            (100 - i, "debts", i + (i > 6), mode, START + timedelta(i))
            for i, mode in enumerate(modes)
        ]
        commits += [
            (200 + i, "forms", i, modes[i + 1], START + timedelta(1 + 3 * i))
            for i in range(3)
        ]
        commits.append((300, "letters", 0, "overwrite", START))
        base_debts = [self.debt(i) for i in range(150)]
        debts_by_commit = [
            base_debts[:30],
            base_debts[:60],
            base_debts[60:100],
            base_debts[:60],
            base_debts[:60],
            base_debts[60:110],
        ]
        debts_by_commit += [[], base_debts[105:120], base_debts[120:]]
        debts = [
            (
                100 - i,
                *self.pick(
                    [row],
                    [(*row[:4], "77", *row[5:]), (*row[:3], "varejo", *row[4:])],
                    0.2,
                ),
            )
            for i, commit_rows in enumerate(debts_by_commit)
            for row in commit_rows
        ]
        debts += [
            (unmatched_commit_id, *self.debt(i))
            for i, unmatched_commit_id in enumerate([999, 999, 200, 300])
        ]
        forms = [
            (commit_id, *self.form())
            for commit_id in (200, 201, 202, 998)
            for _ in range(50)
        ]
        with_provenance = [
            [row + self.provenance(["lote_01"]) for row in rows]
            for rows in (forms, debts)
        ]
        return commits, *with_provenance

    def form_file(self, index):
        header = self.random.sample([*FORM_FIELDS, "note"], self.pick([5, 6, 6]))
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, quoting=self.pick([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        )
        writer.writerow(header)
        for _ in range(self.pick(range(8))):
            values = [dict(zip(FORM_FIELDS, self.form())).get(name) for name in header]
            writer.writerow(
                self.pick([values], [values[:2], [*values, "surplus"], []], 0.3)
            )
        body = self.pick([buffer.getvalue()], ["", "\N{BOM}" + buffer.getvalue()], 0.3)
        return make_file_row(f"forms {index}.csv", body)

    def debt_file(self, index):
        field_names = self.pick(
            [DEBT_FIELDS], [DEBT_FIELDS[:5], ("Debt_ID", *DEBT_FIELDS[1:])], 0.3
        )
        records = [
            dict(zip(field_names, self.debt(590 + 10 * index + i)))
            for i in range(self.pick(range(8)))
        ]
        text = json.dumps(
            records, indent=self.pick([None, 2]), ensure_ascii=self.pick([True, False])
        )
        body = self.pick(
            [text],
            ["", text[:-5], text + "]", '[{"balance": 5}]', '[{"debt_id": "D-1"}]'],
            0.4,
        )
        return make_file_row(
            f"debts {index}.json", body, self.pick(["lote_01", "lote_02", "lote_03"])
        )


def write_edge_case_tables(data_dir, seed=1):
    generator = RecordGenerator(seed)
    forms = [generator.form() + generator.provenance(["lote_01"]) for _ in range(170)]
    debts = [
        generator.debt(i)
        + generator.provenance(["lote_01", "lote_01", "lote_02", "lote_03"])
        for i in range(600)
    ]
    commits, form_history, debt_history = generator.history()
    tables = {
        "raw_forms": forms + forms[:10],
        "raw_debts": debts + debts[:10] + debts[:1] * 20,
        "form_files": [generator.form_file(i) for i in range(20)],
        "debt_files": [generator.debt_file(i) for i in range(30)],
        "form_history": form_history,
        "debt_history": debt_history,
        "capture_commits": commits,
        "debt_corrections": generator.corrections(),
    }
    for name, rows in tables.items():
        generator.random.shuffle(rows)
        for part in range(3):
            add_parquet_file(data_dir, name, rows[part::3])
    return str(data_dir)


def write_empty_tables(data_dir):
    for name in TABLE_SCHEMAS:
        add_parquet_file(data_dir, name, [])
    return str(data_dir)
