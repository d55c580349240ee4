"""Brute-force reference model of the shop that processes requests sequentially in plain Python."""

import json
from collections import defaultdict
from decimal import Decimal

from tests.support import run_sql, run_statement
from tillbook.schemas import SHOP_TABLES

PATCH_FIELDS = {
    "customer": ["customer_name", "customer_phone", "customer_address", "city"],
    "product": ["product_name", "category_id", "unit_price"],
    "supplier": ["supplier_email", "supplier_name"],
}


def _index(rows: list[dict], key_fn) -> dict:
    index = defaultdict(list)
    for row in rows:
        if key_fn(row) is not None:
            index[key_fn(row)].append(row)
    return index


def _lower(text: str | None) -> str | None:
    return text and text.lower()


class SerialShop:
    def __init__(self, folder: str):
        tables = {
            name: run_sql(folder, f"FROM {name} ORDER BY 1") for name in SHOP_TABLES
        }
        self.log = run_sql(folder, "SELECT DISTINCT * FROM api_requests ORDER BY seq")
        self.invalid = {
            row["seq"]
            for entity in ("customer", "product", "supplier", "sale")
            for row in run_statement(folder, f"validate_{entity}_requests")
            if not row["is_valid"]
        }
        self.holders = {
            "customer": _index(
                tables["shop_customer"], lambda row: _lower(row["customer_email"])
            ),
            "product": _index(tables["shop_product"], lambda row: row["product_sku"]),
            "supplier": _index(
                tables["shop_supplier"], lambda row: row["supplier_email"]
            ),
        }
        self.tables = tables
        self.stock = _index(
            tables["shop_product_supplier"], lambda row: row["product_sku"]
        )
        self.buyers = {row["customer"] for row in tables["shop_sale"]}
        self.used_skus = set(self.stock) | {
            row["product_sku"] for row in tables["shop_sale_product"]
        }
        self.stored_suppliers = {row["supplier_id"] for row in tables["shop_supplier"]}
        stock_supplier_ids = {
            row["supplier_id"] for row in tables["shop_product_supplier"]
        }
        customer_ids = {row["customer_id"] for row in tables["shop_customer"]}
        self.last_id = {
            "customer": max(
                (customer_ids | self.buyers) - {None, 2**63 - 1}, default=0
            ),
            "supplier": max(
                (self.stored_suppliers | stock_supplier_ids) - {None}, default=0
            ),
        }
        self.audit = []

    def requests(self, entities, verbs=("create", "update", "delete")) -> list[dict]:
        return [r for r in self.log if r["entity"] in entities and r["verb"] in verbs]

    def _new_row(self, request: dict) -> dict:
        entity = request["entity"]
        if entity == "product":
            values = [request[name] for name in ("sku", *PATCH_FIELDS[entity])]
            return dict(zip(SHOP_TABLES["shop_product"].fieldNames(), values))
        self.last_id[entity] += 1
        row = {
            name: request[name] or None
            for name in (f"{entity}_email", *PATCH_FIELDS[entity])
        }
        return {f"{entity}_id": self.last_id[entity]} | row

    def _note(self, request: dict, before: dict, patch: dict | None) -> None:
        entity = request["entity"]
        payload = before if patch is None else {"before": before, "after": patch}
        self.audit.append(
            {
                "seq": request["seq"],
                "audit_action": request["verb"],
                "entity": entity.capitalize(),
                "entity_key": request["path_key"],
                "performed_by": request["performed_by"] or "system",
                "created_at": request["received_at"],
                "row_key": before[
                    "product_sku" if entity == "product" else f"{entity}_email"
                ],
                "row_name": before[f"{entity}_name"],
                "fields_set": None if patch is None else ",".join(patch),
                "payload": json.dumps(payload, default=float),
            }
        )

    def change(self, request: dict) -> tuple[str, dict]:
        """Apply a create, update or delete. Return the outcome and a copy of the response row."""
        entity, verb = request["entity"], request["verb"]
        if request["seq"] in self.invalid:
            return "invalid", {}
        rows_by_key = self.holders[entity]
        table = self.tables[f"shop_{entity}"]
        body_key = request["sku" if entity == "product" else f"{entity}_email"]
        key = body_key if verb == "create" else request["path_key"]
        matches = rows_by_key[_lower(key) if entity == "customer" else key]
        if verb == "create":
            if matches:
                return "duplicate" if entity == "customer" else "exists", dict(
                    matches[0]
                )
            matches.append(self._new_row(request))
            table.append(matches[0])
            return "inserted", dict(matches[0])
        if not matches:
            return "not_found", {}
        row = matches[0]
        if verb == "delete":
            if entity == "customer" and row["customer_id"] in self.buyers:
                return "referenced", dict(row)
            if entity == "product" and key in self.used_skus:
                return "referenced", dict(row)
            matches.remove(row)
            table.remove(row)
            self._note(request, row, None)
            return "deleted", row
        patch = {
            name: request[name]
            for name in PATCH_FIELDS[entity]
            if request[name] is not None
        }
        if patch.get("supplier_email", key) != key:
            if rows_by_key[body_key]:
                return "duplicate", dict(row)
            rows_by_key[body_key].append(matches.pop(0))
        self._note(request, row, patch)
        for match in matches if entity == "customer" else [row]:
            match.update(
                {
                    name.replace("category_id", "product_category"): patch[name]
                    for name in patch
                }
            )
        return "updated" if patch else "unchanged", dict(row)

    def price_of(self, sku: str) -> Decimal | None:
        products = self.holders["product"][sku]
        return (products[0]["unit_price"] or Decimal(0)) if products else None

    def take(self, sku: str, quantity: int) -> tuple[int, str, dict | None]:
        """Allocate stock for one item. Return the prior availability, outcome and stock row used."""
        available = sum(row["quantity"] or 0 for row in self.stock[sku])
        if quantity > available:
            return available, "rejected", None
        for row in self.stock[sku]:
            if (row["quantity"] or 0) >= quantity:
                row["quantity"] -= quantity
                return available, "allocated", row
        return available, "unallocated", None

    def take_all(self, items: list[dict]) -> tuple[bool, list]:
        """Allocate stock for all items. Return whether any was rejected and each item's stock row."""
        allocations = [self.take(item["sku"], item["quantity"]) for item in items]
        return any(outcome == "rejected" for _, outcome, _ in allocations), [
            row for *_, row in allocations
        ]

    def put_back(self, items: list[dict], stock_rows: list) -> None:
        for item, row in zip(items, stock_rows):
            if row:
                row["quantity"] += item["quantity"]

    def revalue(self, sku: str) -> None:
        price = self.price_of(sku)
        for row in self.stock[sku] if price is not None else []:
            row["total_line_value"] = (
                None if row["quantity"] is None else row["quantity"] * price
            )

    def quote(self, request: dict) -> dict:
        if request["seq"] in self.invalid:
            return {"outcome": "invalid"}
        accounts = self.holders["customer"][request["customer_email"].lower()]
        prices = [self.price_of(item["sku"]) for item in request["products"]]
        if not accounts or None in prices:
            return {"outcome": "unknown_product" if accounts else "unknown_customer"}
        sub_totals = [
            price * item["quantity"] for price, item in zip(prices, request["products"])
        ]
        return {
            "outcome": "priced",
            "customer_id": accounts[0]["customer_id"],
            "sale_date": request["received_at"].date(),
            "items_count": len(prices),
            "total": sum(sub_totals),
            "sub_totals": sub_totals,
        }

    def sell(self, request: dict) -> dict:
        quote = self.quote(request)
        items = request["products"]
        if quote["outcome"] != "priced":
            return quote
        has_shortage, stock_rows = self.take_all(items)
        if has_shortage:
            self.put_back(items, stock_rows)
            return {"outcome": "insufficient_stock"}
        self.buyers.add(quote["customer_id"])
        self.used_skus.update(item["sku"] for item in items)
        for row in filter(None, stock_rows):
            self.revalue(row["product_sku"])
        units = sum(item["quantity"] for item, row in zip(items, stock_rows) if row)
        return quote | {"outcome": "inserted", "units_taken": units, "rows": stock_rows}
