"""Generate a small synthetic dataset with skewed keys and many malformed records.

All names, addresses and malformed lines are synthetic test data. Keys are sampled from small pools,
so requests collide frequently, and a third of the samples from each pool go to a single hot key.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.schemas import LEDGER_FIELDS, TABLES

BIG = 2**40
EMAILS = [f"buyer{n}@made-up.example" for n in range(9)] + [
    "BUYER1@made-up.example",
    "É@x.y",
]
BAD_EMAILS = [
    "",
    " ",
    "\u00a0\t",
    "a@b",
    "a@.b",
    "a@b.",
    "a@b@c.d",
    "a b@c.d",
    "a@b.c\n",
    None,
]
SUPPLIERS = [f"depot{n}@made-up.example" for n in range(9)] + ["DEPOT1@made-up.example"]
SKUS = [f"SKU-{n}" for n in range(10)] + ["sku-1", "\U0001f33f", "\uffee", "", "L" * 31]
NAMES = [
    "Ada",
    "Bo",
    'Panel 7"',
    "a, b",
    "O'Neil\\",
    "e\u0301",
    "",
    " \xa0",
    "x\ny",
    "N" * 101,
    None,
]
PHONES = ["0123", "0124", "555", "556", "557", "000", "", "1" * 16, None]
ADDRESSES = [
    "Road 1 Lima",
    "Av 9 Santa Marta",
    "Quito",
    "lane 2 lima ",
    "a\u00a0b",
    "",
    None,
]
TRANSACTION_IDS = [f"T{n}" for n in range(24)] + ["t1", ""]
AMOUNTS = [
    "0",
    "0.125",
    "-0.004",
    "-8",
    "12.5",
    "1234567.495",
    "10000000",
    "999999999999.999",
]
NUMBER_CELLS = [
    "2.9",
    "3 pcs",
    "-1",
    "+4",
    "1.20E+06",
    "12,50",
    ".5",
    "5.",
    "1e",
    "0.0005",
    " 7\t",
]
BAD_NUMBER_CELLS = ["$5", "n/a", "", None, "1e15", "99999999999999999", "\u0663", "-"]
DATE_CELLS = ["2025-01-05", "2025-01-06", " 2024-02-29\t", "2023-12-31", "1582-10-10"]
BAD_DATE_CELLS = [
    "2025-02-29",
    "2025-1-5",
    "05/01/2025",
    "0000-01-01",
    "2025-01-05\n",
    "",
    None,
]
TIMESTAMPS = [f"2024-05-0{n}T07:08:09.123Z" for n in range(1, 5)]
BAD_TIMESTAMPS = [
    "2024-02-30T07:08:09.123Z",
    "2024-05-06T24:00:00.000Z",
    "2024-05-06T07:08:09Z",
]
JSON_EDGE_CASES = [
    None,
    5,
    0,
    1.5,
    3.0,
    2**31,
    "5",
    "",
    True,
    False,
    [],
    [1, None],
    {},
    {"a": None},
]


class Maker:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, pool, edge_cases=(), edge_case_rate=0.12):
        if edge_cases and self.random.random() < edge_case_rate:
            return self.random.choice(edge_cases)
        return pool[0] if self.random.random() < 1 / 3 else self.random.choice(pool)

    def maybe(self, value, fill_rate=0.5):
        return value if self.random.random() < fill_rate else None

    def money(self):
        return self.maybe(Decimal(self.random.choice(AMOUNTS)), 0.9)

    def some(self, factory, max_count):
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def line_image(self):
        transaction_id = self.pick(TRANSACTION_IDS, [None, "gone"])
        sku = self.pick(SKUS[:8] + SKUS[10:], [None])
        return (
            transaction_id,
            sku,
            self.pick([1, 2, 0, -1, None, 2**31 - 1]),
            self.money(),
        )

    def shop(self) -> dict[str, list]:
        pick = self.pick
        customer_ids = [BIG + 3 * n for n in range(0, 24, 4)]
        return {
            "shop_city": [(1, "Lima"), (2, "Lima"), (5, "lima"), (BIG, "C" * 101)],
            "shop_category": [
                (1, "Ada"),
                (2, "Ada"),
                (3, None),
                (4, "O'Neil\\"),
                (7, ""),
                (9, "b"),
            ],
            "shop_supplier": [
                (BIG + n, pick(NAMES), pick(SUPPLIERS[:6], [None, ""]))
                for n in range(9)
            ],
            "shop_product": [
                (sku, pick(NAMES), pick([1, 2, 3, 4, 7, 8, None]), self.money())
                for sku in SKUS[:7] + SKUS[9:]
            ],
            "shop_product_supplier": [
                (
                    BIG - n,
                    pick(SKUS[:8], [None, ""]),
                    pick([BIG + n for n in range(11)], [None]),
                    pick([9, 1, 2, 4, 7, 20], [0, -3, None], 0.2),
                    self.money(),
                )
                for n in range(26)
            ],
            "shop_customer": [
                (
                    BIG + 3 * n,
                    pick(NAMES),
                    self.random.choice(EMAILS[:7] + EMAILS[9:] + [None, ""]),
                    self.random.choice(PHONES),
                    pick(ADDRESSES),
                    pick([1, 2, BIG, 0, None]),
                )
                for n in range(24)
            ],
            "shop_sale": [
                (
                    transaction_id,
                    pick(
                        [date(2024, 3, 5), date(2023, 11, 26), date(2024, 3, 6)],
                        [None],
                        0.2,
                    ),
                    pick(customer_ids, [None, BIG + 70, 2**63 - 1], 0.3),
                    self.money(),
                )
                for transaction_id in TRANSACTION_IDS[:16] + TRANSACTION_IDS[24:]
            ],
            "shop_sale_product": [(BIG + 2 * n, *self.line_image()) for n in range(60)],
        }

    def ledger_cells(self) -> list:
        pick = self.pick
        return [
            pick(TRANSACTION_IDS + [f"N{n}" for n in range(12)], [None, " T1"]),
            pick(DATE_CELLS, BAD_DATE_CELLS),
            pick(NAMES),
            pick(EMAILS, BAD_EMAILS),
            pick(ADDRESSES),
            pick(PHONES),
            pick(NAMES),
            pick(SKUS, [None, " SKU-1"]),
            pick(NAMES),
            *[pick(NUMBER_CELLS, BAD_NUMBER_CELLS, 0.07) for _ in range(3)],
            pick(NAMES),
            pick(SUPPLIERS, BAD_EMAILS),
        ]

    def csv_line(self) -> str:
        cells = [(cell or "").replace("\n", " ") for cell in self.ledger_cells()]
        quoted = [' "' + cell.replace('"', '""') + '"\t' for cell in cells]
        fields = [
            q if set(c) & set('",') else self.pick([c, c, q])
            for c, q in zip(cells, quoted)
        ]
        line = ",".join(fields)
        header = ",".join(["transaction_id", '"date"', *LEDGER_FIELDS[2:]])
        malformed = [
            "",
            " \t",
            header,
            line + ",",
            line[:30],
            '"' + line,
            line + 'x"',
            "#",
            '"a" b',
        ]
        return self.pick([line], malformed, 0.2)

    def spoil(self, fields: dict) -> dict:
        """Randomly drop a few fields or replace their values with JSON edge cases."""
        retained = {
            name: value for name, value in fields.items() if self.random.random() > 0.05
        }
        return {
            name: self.pick([value], JSON_EDGE_CASES, 0.08)
            for name, value in retained.items()
        }

    def elements(self, factory, max_count=4) -> list:
        return self.some(
            lambda: self.pick([self.spoil(factory())], JSON_EDGE_CASES, 0.06), max_count
        )

    def document(self, folder: str) -> dict:
        pick = self.pick

        def make_product():
            names = {"product_name": pick(NAMES), "product_category": pick(NAMES)}
            return {"product_sku": pick(SKUS), **names}

        def make_purchase():
            pricing = {
                "quantity": pick([1, 2, 2.0]),
                "unit_price": pick([2.0005, 1e16, 7]),
            }
            line_total = {"total_line_value": pick([0, 0.125, 12.5, 0.1254, -8])}
            sale = {"transaction_id": pick(TRANSACTION_IDS), "date": pick(DATE_CELLS)}
            return sale | make_product() | pricing | line_total

        def make_transaction():
            return {
                "transaction_id": "T1",
                "date": pick(TIMESTAMPS, BAD_TIMESTAMPS),
                "products": [],
                "total": 1,
            }

        def make_line_item():
            return {
                "sku": pick(SKUS),
                "quantity": pick([1, 3.0, -2, 2**31 - 1]),
                "gift": True,
            }

        customer = {
            "customer_email": pick(EMAILS, BAD_EMAILS),
            "customer_name": pick(NAMES),
        }
        return {
            "suppliers": {
                "supplier_email": pick(SUPPLIERS, BAD_EMAILS),
                "supplier_name": pick(NAMES),
                "products_supplied": self.elements(make_product),
            },
            "histories": customer
            | {"product_history": self.elements(make_purchase, 24)},
            "statements": customer | {"transactions": self.elements(make_transaction)},
            "sale_bodies": customer | {"products": self.elements(make_line_item)},
            "audit": {
                name: pick(NAMES)
                for name in ("action", "entity", "entity_key", "performed_by")
            }
            | {
                "payload": self.random.choice(JSON_EDGE_CASES),
                "created_at": pick(TIMESTAMPS, BAD_TIMESTAMPS),
            },
        }[folder]

    def json_line(self, folder: str) -> str:
        line = json.dumps(
            self.spoil(self.document(folder)), ensure_ascii=self.random.random() < 0.5
        )
        return self.pick(
            [line, f" {line} "],
            ["", "null", f"[{line}]", line[:-1], line + " x", line * 2],
        )

    def request(self) -> dict:
        pick, maybe = self.pick, self.maybe
        entity = self.random.choice(
            ["customer", "product", "supplier", "sale"] * 2 + ["cart", "history"]
        )
        crud_verbs = ["create", "update", "update", "delete"] * 2 + ["get"]
        verbs_by_entity = {
            "customer": [*crud_verbs, "delete", "get_by_id"],
            "sale": ["create"] * 5 + ["get"],
            "cart": ["add"],
            "history": ["get"],
        }
        verb = self.random.choice(verbs_by_entity.get(entity, crud_verbs))
        fill_rate = 0.97 if verb in ("create", "add") else 0.5
        keys = {
            "product": SKUS[6:],
            "supplier": SUPPLIERS,
            "sale": TRANSACTION_IDS,
        }.get(entity, EMAILS)

        def make_line_item():
            sku = pick(SKUS[:8], ["", " ", None, "SKU-9"], 0.05)
            return sku, pick([1, 2, 3, 5], [0, None, 40], 0.05)

        return {
            "performed_by": pick(["clerk"], ["", None], 0.3),
            "entity": entity,
            "verb": verb,
            "path_key": pick(keys, [None, ""], 0.05),
            "customer_id": pick([BIG, BIG + 3, 1, None]),
            "customer_email": maybe(pick(EMAILS, BAD_EMAILS), fill_rate),
            "customer_name": maybe(pick(NAMES), fill_rate),
            "customer_phone": maybe(pick(PHONES), fill_rate),
            "customer_address": maybe(pick(ADDRESSES), fill_rate),
            "city": maybe(pick([1, BIG], [0, 3], 0.25)),
            "sku": (
                make_line_item()[0]
                if entity == "cart"
                else pick(SKUS[6:], [None, "\t"])
            ),
            "product_name": maybe(pick(NAMES), fill_rate),
            "category_id": maybe(pick([1, 3, 9], [0, 8]), fill_rate),
            "unit_price": maybe(self.money(), fill_rate),
            "supplier_email": maybe(
                self.random.choice(SUPPLIERS + BAD_EMAILS[:1]), fill_rate + 0.3
            ),
            "supplier_name": maybe(pick(NAMES), fill_rate),
            "quantity": make_line_item()[1],
            "products": pick(
                [[make_line_item(), *self.some(make_line_item, 3)]],
                [None, [], [None]],
                0.06,
            ),
        }

    def numbered(self, factory, count: int, timestamp_col: str) -> list[dict]:
        """Generate records with gaps in `seq`, out-of-order timestamps and duplicate deliveries."""
        start = datetime(2025, 4, 1, 23, 30)
        records = [
            {
                "seq": BIG + 7 * n,
                timestamp_col: start + timedelta(minutes=self.random.randrange(999)),
            }
            | factory()
            for n in range(count)
        ]
        return records + self.random.sample(records, count // 10)

    def line_change(self) -> dict:
        row_images = {
            name: self.maybe(self.line_image(), 0.85) for name in ("old_row", "new_row")
        }
        op = self.pick(["update", "insert", "delete"])
        return {"op": op, "line_id": BIG + self.pick(range(0, 140, 5))} | row_images

    def tables(self) -> dict[str, list]:
        lines = [("ledger", self.csv_line()) for _ in range(120)]
        for folder in ("suppliers", "histories", "statements", "audit", "sale_bodies"):
            lines += [
                (folder, self.json_line(folder))
                for _ in range(130 if folder == "audit" else 40)
            ]
        tables = self.shop() | {
            "ledger_rows": [(5 * n - 40, *self.ledger_cells()) for n in range(160)],
            "file_lines": [
                (BIG + 2 * n, f, f"{f}-{n // 50}", text)
                for n, (f, text) in enumerate(lines)
            ],
            "api_requests": self.numbered(self.request, 450, "received_at"),
            "line_changes": self.numbered(self.line_change, 24, "changed_at"),
        }
        for rows in tables.values():
            self.random.shuffle(rows)
        return tables


def write_folder(data_dir: Path, tables: dict[str, list]) -> str:
    """Write each table's rows (tuples or dicts) to Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.fieldNames(), row))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
