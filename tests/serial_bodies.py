"""Plain Python reference implementation that decodes and applies raw request bodies in order."""

import json
from collections.abc import Iterable
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path
from tempfile import TemporaryDirectory

from tests.made_up import write_folder
from tests.serial_shop import SerialShop
from tests.support import run_statement

# Maps each JSON field name to its column in a typed request.
BODY_FIELDS = {
    "customer": {
        name: name
        for name in "customer_email customer_name customer_phone customer_address city".split()
    },
    "product": {
        "sku": "sku",
        "name": "product_name",
        "categoryId": "category_id",
        "unitPrice": "unit_price",
    },
    "supplier": {"supplier_email": "supplier_email", "supplier_name": "supplier_name"},
}
OPTIONAL_FIELDS = ("customer_phone", "customer_address", "city")


def _cast_to_column_type(column: str, value):
    """Cast the value to the column's type, or return None if it is incompatible or out of range."""
    if column not in ("city", "category_id", "unit_price"):
        return value if isinstance(value, str) else None
    if not isinstance(value, Decimal):
        return None
    if column == "unit_price":
        return (
            value.quantize(Decimal("0.001"), ROUND_HALF_UP)
            if abs(value) < 10**15
            else None
        )
    return int(value) if -(2**63) <= value < 2**63 and value == int(value) else None


def decode_body(request: dict) -> dict:
    row = {name: request[name] for name in ("seq", "entity", "verb")} | {"errors": ""}
    row |= {
        column: None for fields in BODY_FIELDS.values() for column in fields.values()
    }
    if request["verb"] == "delete":
        return row
    try:
        body = json.loads(request["body"] or "", parse_int=Decimal, parse_float=Decimal)
    except ValueError:
        body = None
    if not isinstance(body, dict):
        return row | {"errors": "not_object"}
    if request["verb"] == "update":
        body = {
            k: v
            for k, v in body.items()
            if k != "sku" and (k, v) != ("customer_email", None)
        }
    errors, values = [], {}
    for name, column in BODY_FIELDS[request["entity"]].items():
        values[column] = _cast_to_column_type(column, body.get(name))
        if name in body and values[column] is None:
            errors.append(f"{name}:type")
        elif (
            name not in body
            and name not in OPTIONAL_FIELDS
            and request["verb"] == "create"
        ):
            errors.append(f"{name}:missing")
    return row | ({"errors": ",".join(errors)} if errors else values)


def apply_bodies(folder: str, requests: Iterable[dict]) -> list[dict]:
    decoded = [request | decode_body(request) for request in requests]
    tables = SerialShop(folder).tables | {
        "api_requests": [r for r in decoded if not r["errors"]]
    }
    with TemporaryDirectory() as tmp_dir:
        shop = SerialShop(write_folder(Path(tmp_dir), tables))
        validation_results = (
            run_statement(tmp_dir, f"validate_{name}_requests") for name in BODY_FIELDS
        )
        errors_by_seq = {
            row["seq"]: row["errors"] for rows in validation_results for row in rows
        }
    results = []
    for request in decoded:
        outcome, row = ("malformed", {}) if request["errors"] else shop.change(request)
        is_audited = shop.audit and shop.audit[-1]["seq"] == request["seq"]
        results.append(
            {name: request[name] for name in ("seq", "entity", "verb")}
            | {
                "outcome": outcome,
                "errors": errors_by_seq.get(request["seq"], request["errors"]),
            }
            | {"row_name": row.get(f"{request['entity']}_name")}
            | {"audit_action": request["verb"] if is_audited else None}
        )
    return results
