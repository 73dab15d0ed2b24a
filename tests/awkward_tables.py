"""Small random tables covering nulls, ties, duplicates and extreme values.

All values are synthetic, and malformed ones are intentional. They are drawn from short lists so
that equal prices, rounding ties and changes exactly at a threshold are common.
"""

import random
from datetime import date, timedelta
from decimal import Decimal

from quayside.sources.order_files import HEADER_NAMES
from tests.support import utc
from tests.worked_example import make_scenario

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
COUNTRIES = ["United States", "Farland", "Nearland", "Öst, Rep.", " Farland", None]
CODES = ["0010.10", "0010.10", "10.1", "7700.00", "7700.50", None]
SUPPLIER_IDS = [f"S{number}" for number in range(1, 41)] + ["Ｓ", "𝐒"]
SUPPLIER_NAMES = [
    "Acme",
    "Acme",
    "ACME",
    'Bolt, "Nut" & Co',
    "電装",
    "N/A",
    "two\nlines",
    "a|b\\",
    None,
]
INVALID_DATES = [
    "",
    " ",
    None,
    "TBD",
    "2025-02-30",
    "03/04/2025",
    "2025-3-4",
    "0000-01-01",
    "2025",
]
NONSTANDARD_STATUSES = [
    "in transit",
    "In Transit",
    "OPEN",
    "Cancelled",
    "On Hold",
    "",
    None,
]


def generate_edge_case_tables(seed):
    """Return shuffled rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    tables = {
        "supplier_master": generator.suppliers(),
        "tariff_reference": generator.tariffs(),
        "tariff_scenarios": SCENARIOS[:],
        "purchase_orders": generator.submissions(),
        "quality_defects": generator.defects(),
        "scorecard_history": generator.history(),
        "po_updates": generator.updates(),
        "tariff_revisions": generator.revisions(),
        "po_csv_lines": generator.order_lines(),
    }
    for rows in tables.values():
        generator.shuffle(rows)
    return tables


SCENARIOS = [
    make_scenario("Rates hold", "Additive", "0"),
    make_scenario("Trade freeze", "Additive", "0.33")
    | {"description": 'a "hard",\nlong one'},
    make_scenario("Rollback", "Additive", "-0.2"),
    make_scenario("Flat", "Absolute", "0.25"),
    make_scenario("Subsidy", "Absolute", "-0.05"),
    make_scenario("Unknown kind", "Multiplier", "1.5"),
    make_scenario("Lower case", "additive", "0.1"),
    make_scenario("No value", "Absolute", None),
    make_scenario("No kind", None, "0.1"),
]


class _EdgeCaseGenerator(random.Random):
    def one(self, *values):
        return self.choice(values)

    def amount(self, *values):
        value = self.choice(values)
        return None if value is None else Decimal(value)

    def mostly(self, default, *alternatives):
        return default if self.random() < 0.8 else self.choice(alternatives)

    def day(self):
        start_dates = (
            date(2024, 6, 25),
            date(2025, 3, 26),
            date(2025, 12, 20),
            date(2026, 6, 18),
        )
        return self.choice(start_dates) + timedelta(self.randrange(20))

    def day_text(self, day):
        return self.mostly(
            day.isoformat(), f" {day}\t", f"{day}\n", f"{day}T00:00", *INVALID_DATES
        )

    def supplier_id(self):
        return self.mostly(
            self.one("S1", self.choice(SUPPLIER_IDS[1:])), "S2", "s1", "S99", None
        )

    def po_id(self):
        return self.mostly(f"PO-{self.randrange(900)}", "PO-7", "PO-7", "po-7", "PO-7 ")

    def suppliers(self):
        return [
            {
                "supplier_id": supplier_id,
                "supplier_name": self.one(
                    f"Firm {supplier_id}", self.choice(SUPPLIER_NAMES)
                ),
                "country": "Farland" if supplier_id == "S1" else self.choice(COUNTRIES),
                "region": self.one("Domestic", "Offshore", "offshore", None),
                "city": self.mostly("Port Town", None),
                "primary_category": self.one("Racks", "Cables", None),
                "onboarded_date": self.one(
                    date(2020, 1, 31), self.day(), date(2027, 1, 1), None
                ),
                "usmca_qualifying": self.one(
                    "Y", f"{NO_BREAK_SPACE}y", "N", "N/A", None
                ),
            }
            for supplier_id in [*SUPPLIER_IDS, "IDLE"]
        ]

    def tariffs(self):
        return [
            {
                "row_seq": 3 * i,
                "country": self.choice(COUNTRIES),
                "hs_code": self.choice(CODES),
                "product_category": self.mostly("Racks", None),
                "base_mfn_rate": self.amount("0", "0.05", None),
                "section_301_rate": self.amount("0", "0.2", "1.5"),
                "section_122_surcharge": self.amount("0", "0.1", None),
                "usmca_qualifying": self.one("Y", "y ", "N", "N/A", None),
                "base_effective_rate": self.amount(
                    "0", "0.25", "0.35", "0.0333", "-0.03", "1.25", None
                ),
            }
            for i in range(40)
        ]

    def image(self):
        po_date = self.day()
        lead_time_days = self.mostly(self.one(10, 12, 14), 15, 0, -3, 70, 400)
        return {
            "po_id": self.po_id(),
            "supplier_id": self.supplier_id(),
            "product_category": self.mostly(
                "Racks", "\tracks", 'a, "b"\nc', "x" * 3000, "", None
            ),
            "hs_code": self.choice(CODES),
            "po_date": self.day_text(po_date),
            "quantity": self.mostly(self.one(1, 2, 10), 0, -4, 70_000, None),
            "unit_cost_usd": self.mostly(
                self.amount("10", "12.50", "11.01"),
                None,
                self.amount("0", "-5", "0.01", "9999.99"),
            ),
            "incoterm": self.mostly(
                "FOB", " fob ", f"{NO_BREAK_SPACE}DDP", "é", "", None
            ),
            "freight_mode": self.mostly(
                "Ocean", "sea-AIR", "AÉREO", "ro/ro  4x4 o'neil", " ", None
            ),
            "promised_delivery_date": self.day_text(po_date + timedelta(14)),
            "actual_delivery_date": self.day_text(po_date + timedelta(lead_time_days)),
            "customs_clearance_days": self.mostly(self.randrange(5), -1, None),
            "defect_flag": self.mostly("N", "Y", "Y", " y", "maybe", None),
            "po_status": self.mostly(
                self.mostly("Delivered", f"dELIVERED{NO_BREAK_SPACE}"),
                *NONSTANDARD_STATUSES,
            ),
        }

    def submissions(self):
        timestamps = (
            utc(2025, 3, 31, 23, 59),
            utc(2026, 4, 30, 23),
            utc(2026, 5, 1),
            utc(2026, 6, 1),
        )
        row_seqs = self.sample(range(-50_000, 400_000), 700)
        return [
            {"row_seq": row_seq, **self.image(), "entered_at": self.choice(timestamps)}
            for row_seq in row_seqs
        ]

    def updates(self):
        rows = [
            {
                "update_id": i,
                **self.image(),
                "changed_at": utc(2026, 7, self.randint(1, 6)),
            }
            for i in range(250)
        ]
        return rows + self.sample(rows, 20)

    def defects(self):
        rows = [
            {
                "defect_id": f"D{i}",
                "po_id": self.mostly(self.po_id(), None),
                "supplier_id": self.supplier_id(),
                "defect_type": self.one(
                    "Dent", f" dent{NO_BREAK_SPACE}", "Rust", "", None
                ),
                "defect_qty": self.one(1, 1, 3, 0, -1, None),
                "detected_date": self.mostly(self.day() + timedelta(25), None),
                "resolution": self.one("Replaced", "pending\t", "Scrapped", None),
            }
            for i in range(300)
        ]
        return rows + self.sample(rows, 20)

    def history(self):
        rows = []
        for entry_no in self.sample(range(1000), 300):
            run_no = self.one(2, 3, 7, 8, 20)
            rows.append(
                {
                    "entry_no": entry_no,
                    "run_no": run_no,
                    "snapshot_tag": self.mostly(
                        f"2026-0{run_no % 5 + 1}", "2026-02-17"
                    ),
                    "recorded_at": utc(
                        2026, 1, 25 - run_no, 6, 0, 0, self.one(0, 123_456)
                    ),
                    "supplier_id": self.supplier_id() or "GONE",
                    "supplier_name": self.choice(SUPPLIER_NAMES),
                    "composite_risk_score": self.amount(
                        "10.1", "15.1", "25", "30", None
                    ),
                    "rag_status": self.mostly(
                        self.one("Green", "Red"), "Yellow", "red", None
                    ),
                    "on_time_rate": self.amount("0.95", "0.9", "0.8505", "0.05", None),
                    "defect_rate_pct": self.amount("0.01", "0.03", "0.0499", None),
                    "tariff_exposure_pct": self.amount("0.1", "0.15", "-0.03", None),
                }
            )
        return rows

    def revisions(self):
        return [
            {
                "revision_id": revision_id,
                "country": self.choice(COUNTRIES),
                "hs_code": self.choice(CODES),
                "effective_date": self.one(
                    date(2025, 4, 15), self.day(), self.day(), None
                ),
                "base_effective_rate": self.amount("0", "0.25", "0.35", None),
                "published_at": utc(2026, 1, self.one(1, 2)),
            }
            for revision_id in range(200)
        ]

    def order_lines(self):
        standard_header = list(HEADER_NAMES)
        headers = [
            standard_header,
            self.sample(standard_header, len(standard_header)),
            [f'"{name}"' for name in standard_header],
            ["\N{ZERO WIDTH NO-BREAK SPACE}PO_ID", *standard_header[1:]],
            [*standard_header, "Note", "Quantity", '"a,b"', "Note", ""],
            [name for name in standard_header if name != "Customs_Clearance_Days"],
            [name.lower() for name in standard_header],
            ['PO"ID', *standard_header],
            [""],
        ]
        edge_values = [
            "",
            '""',
            "-7",
            "007",
            "+7",
            " 7",
            "7.",
            "1.5",
            "1.555",
            "$5",
            "٣",
            "2147483648",
        ]
        edge_values += [
            "-2147483648",
            "12345678901",
            '"12"',
            '"a, ""b"""',
            'a"b',
            '"open',
            '"a"b',
            "x,y",
        ]
        lines = [
            {
                "file_name": "only a header",
                "line_no": 5,
                "line_text": ",".join(standard_header),
            }
        ]
        for file_idx, header in enumerate(headers):
            line_texts = [",".join(header), "", " ", ",".join(header)]
            for _ in range(40):
                fields = ["7"] * len(header)
                for field_idx in self.choices([5, 6, 11, self.randrange(14)], k=2):
                    fields[field_idx % len(fields)] = self.choice(edge_values)
                line_texts.append(",".join(fields))
            lines += [
                {
                    "file_name": f"site {file_idx}",
                    "line_no": 10 + 2 * line_idx,
                    "line_text": text,
                }
                for line_idx, text in enumerate(line_texts)
            ]
        return lines
