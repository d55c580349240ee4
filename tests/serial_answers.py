"""Expected results for order-dependent queries, computed with the SerialShop reference model."""

import json
from collections import Counter, defaultdict
from datetime import datetime

from tests.serial_shop import SerialShop
from tests.support import run_sql, run_statement
from tillbook.queries import sql


def _select_fields(row: dict, *names: str) -> dict:
    return {name: row.get(name) for name in names}


def _responses(
    shop: SerialShop, entity: str, verbs=("create", "update", "delete")
) -> list[dict]:
    results = [
        (request, *shop.change(request)) for request in shop.requests([entity], verbs)
    ]
    return [
        _select_fields(request, "seq", "verb") | {"outcome": outcome} | row
        for request, outcome, row in results
    ]


def apply_customer_requests(folder: str) -> list[dict]:
    columns = ("seq", "verb", "outcome", "customer_name", "customer_address")
    return [
        _select_fields(row, *columns)
        for row in _responses(SerialShop(folder), "customer")
    ]


def apply_product_requests(folder: str) -> list[dict]:
    columns = (
        "seq",
        "verb",
        "outcome",
        "product_name",
        "product_category",
        "unit_price",
    )
    return [
        _select_fields(row, *columns)
        for row in _responses(SerialShop(folder), "product")
    ]


def apply_supplier_requests(folder: str) -> list[dict]:
    shop = SerialShop(folder)
    return [
        _select_fields(row, "seq", "verb", "outcome", "supplier_email", "supplier_name")
        | {
            "stored_id": min(
                {row.get("supplier_id")} & shop.stored_suppliers, default=None
            )
        }
        for row in _responses(shop, "supplier")
    ]


def delete_customers(folder: str) -> list[dict]:
    buyer_ids = [
        row["customer"] for row in run_sql(folder, "SELECT customer FROM shop_sale")
    ]
    return [
        _select_fields(row, "seq", "outcome", "customer_id", "customer_email")
        | {
            "sale_count": (
                buyer_ids.count(row["customer_id"]) if "customer_id" in row else None
            )
        }
        for row in _responses(SerialShop(folder), "customer", ["delete"])
    ]


def _audit(folder: str, action: str, **aliases: str) -> list[dict]:
    shop = SerialShop(folder)
    for request in shop.requests(["customer", "product", "supplier"]):
        shop.change(request)
    common_columns = (
        "seq",
        "audit_action",
        "entity",
        "entity_key",
        "performed_by",
        "created_at",
        "payload",
    )
    return [
        _select_fields(entry, *common_columns)
        | {name: entry[source] for name, source in aliases.items()}
        for entry in shop.audit
        if entry["audit_action"] == action
    ]


def audit_updates(folder: str) -> list[dict]:
    return _audit(folder, "update", name_before="row_name", fields_set="fields_set")


def audit_deletes(folder: str) -> list[dict]:
    return _audit(folder, "delete", removed_key="row_key", removed_name="row_name")


def stream_product_requests(folder: str) -> list[dict]:
    shop = SerialShop(folder)
    upserted = [
        row
        for row in _responses(shop, "product")
        if row["outcome"] in ("inserted", "updated")
    ]
    last_seq_by_sku = {row["product_sku"]: row["seq"] for row in upserted}
    return [
        row | {"last_seq": last_seq_by_sku.get(row["product_sku"])}
        for row in shop.tables["shop_product"]
    ]


def _allocate(shop: SerialShop) -> list[dict]:
    results = []
    for request in shop.requests(["sale"], ["create"]):
        for item_no, item in enumerate(request["products"] or [], 1):
            if item and item["sku"] is not None and (item["quantity"] or 0) > 0:
                available, outcome, row = shop.take(item["sku"], item["quantity"])
                if row:
                    shop.revalue(item["sku"])
                demand = {"seq": request["seq"], "item_no": item_no, "sku": item["sku"]}
                allocation = {
                    "available": available,
                    "outcome": outcome,
                    "stock_id": row and row["id"],
                }
                results.append(demand | {"requested": item["quantity"]} | allocation)
    return results


def allocate_stock(folder: str) -> list[dict]:
    return _allocate(SerialShop(folder))


def stream_stock_ledger(folder: str) -> list[dict]:
    shop = SerialShop(folder)
    rows = shop.tables["shop_product_supplier"]
    initial_quantities = [row["quantity"] or 0 for row in rows]
    _allocate(shop)
    return [
        row | {"units_taken": initial - (row["quantity"] or 0)}
        for row, initial in zip(rows, initial_quantities)
    ]


def record_sales(folder: str) -> list[dict]:
    shop = SerialShop(folder)
    columns = (
        "outcome",
        "customer_id",
        "sale_date",
        "items_count",
        "total",
        "units_taken",
    )
    return [
        _select_fields(r, "seq") | _select_fields(shop.sell(r), *columns)
        for r in shop.requests(["sale"], ["create"])
    ]


def stream_record_sales(folder: str) -> list[dict]:
    shop = SerialShop(folder)
    results = [
        (request, shop.sell(request)) for request in shop.requests(["sale"], ["create"])
    ]
    return [
        {"seq": request["seq"], "item_no": item_no, "product_sku": item["sku"]}
        | {
            "amount": item["quantity"],
            "sub_total": sub_total,
            "stock_id": row and row["id"],
        }
        | _select_fields(sale, "customer_id", "total")
        for request, sale in results
        if sale["outcome"] == "inserted"
        for item_no, (item, sub_total, row) in enumerate(
            zip(request["products"], sale["sub_totals"], sale["rows"]), 1
        )
    ]


def record_sales_in_rounds(folder: str) -> list[dict]:
    shop = SerialShop(folder)
    priced = [
        r
        for r in shop.requests(["sale"], ["create"])
        if shop.quote(r)["outcome"] == "priced"
    ]
    results = {
        r["seq"]: {"seq": r["seq"], "total": shop.quote(r)["total"]} for r in priced
    }
    round_no = 0
    while True:
        round_no += 1
        allocations = [
            (request, *shop.take_all(request["products"])) for request in priced
        ]
        for request, has_shortage, rows in allocations:
            units = sum(
                item["quantity"] for item, row in zip(request["products"], rows) if row
            )
            results[request["seq"]].update(
                outcome="insufficient_stock" if has_shortage else "inserted",
                dropped_in_round=round_no if has_shortage else None,
                units_taken=0 if has_shortage else units,
            )
            shop.put_back(request["products"], rows)
        priced = [
            request for request, has_shortage, _ in allocations if not has_shortage
        ]
        if len(priced) == len(allocations):
            return list(results.values())


def _is_valid_order(email: str, items: list[dict]) -> bool:
    local, _, domain = email.partition("@")
    is_valid_email = (
        local and "@" not in domain and "." in domain[1:-1] and email.split() == [email]
    )
    return bool(
        is_valid_email
        and items
        and all(i["sku"].strip() and i["quantity"] > 0 for i in items)
    )


def checkout_carts(folder: str) -> list[dict]:
    shop, carts, results = SerialShop(folder), {}, []
    for line in shop.requests(["cart"], ["add"]):
        if line["customer_email"] and line["sku"] and (line["quantity"] or 0) > 0:
            carts.setdefault(line["customer_email"], []).append(line)
    for email, lines in carts.items():
        if not _is_valid_order(email, lines):
            shop.invalid.add(lines[0]["seq"])
        sale = _select_fields(
            shop.sell(lines[0] | {"products": lines}), "outcome", "total"
        )
        for item_no, line in enumerate(lines, 1):
            line_fields = _select_fields(
                line, "seq", "customer_email", "sku", "quantity"
            )
            results.append(line_fields | {"item_no": item_no} | sale)
    return results


def replay(shop: SerialShop) -> list[dict]:
    responses = []
    for request in shop.requests(["customer", "product", "supplier", "sale"]):
        is_sale = request["entity"] == "sale"
        result = shop.sell(request) if is_sale else {"outcome": shop.change(request)[0]}
        responses.append(
            _select_fields(request, "seq", "entity", "verb")
            | _select_fields(result, "outcome", "total")
        )
    return responses


def replay_request_log(folder: str) -> list[dict]:
    return replay(SerialShop(folder))


def replay_lookups(folder: str) -> list[dict]:
    shop = SerialShop(folder)
    results = []
    last_write_seq = {}
    cities = {row["city_id"]: row["city_name"] for row in shop.tables["shop_city"]}
    categories = {
        row["category_id"]: row["category_name"] for row in shop.tables["shop_category"]
    }
    id_columns = {
        "customer": "customer_id",
        "product": "product_sku",
        "supplier": "supplier_id",
    }
    for request in shop.requests(
        [*id_columns, "sale"], ["create", "update", "delete", "get"]
    ):
        entity, verb, key = request["entity"], request["verb"], request["path_key"]
        if entity == "sale":
            if verb == "create":
                shop.sell(request)
            continue
        matches = shop.holders[entity][
            key and key.lower() if entity == "customer" else key
        ]
        if verb != "get":
            outcome, row = shop.change(request)
            if outcome in ("inserted", "updated"):
                rows = matches if (entity, verb) == ("customer", "update") else [row]
                last_write_seq |= {
                    (entity, record[id_columns[entity]]): request["seq"]
                    for record in rows
                }
            continue
        row = matches[0] if matches else {}
        results.append(
            _select_fields(request, "seq", "entity")
            | _select_fields(row, "customer_phone", "customer_address", "unit_price")
            | {
                "is_found": bool(row),
                "row_key": row.get(f"{entity}_email", row.get("product_sku")),
            }
            | {
                "row_name": row.get(f"{entity}_name"),
                "city_name": cities.get(row.get("city")),
            }
            | {"category_name": categories.get(row.get("product_category"))}
            | {"changed_seq": last_write_seq.get((entity, row.get(id_columns[entity])))}
        )
    return results


def record_sale_bodies(folder: str, sort_key=lambda line_no: line_no) -> list[dict]:
    shop, results = SerialShop(folder), []
    columns = (
        "outcome",
        "customer_id",
        "sale_date",
        "items_count",
        "total",
        "units_taken",
    )
    lines = run_statement(folder, "sale_bodies_decode")
    for line in sorted(lines, key=lambda row: sort_key(row["line_no"])):
        body = line["body"] and json.loads(line["body"])
        if body and _is_valid_order(body["customer_email"], body["products"]):
            sale = shop.sell(body | {"seq": None, "received_at": datetime(2025, 5, 1)})
        else:
            sale = {"outcome": "invalid" if body else line["status"]}
        results.append(_select_fields(line, "line_no") | _select_fields(sale, *columns))
    return results


def stream_sale_bodies(folder: str) -> list[dict]:
    lines = run_sql(
        folder, "FROM file_lines WHERE folder = 'sale_bodies' ORDER BY line_no DESC"
    )
    file_names = {line["line_no"]: line["file_name"] for line in lines}
    first_line_by_file = {name: line_no for line_no, name in file_names.items()}
    receipts = record_sale_bodies(
        folder, lambda line_no: (first_line_by_file[file_names[line_no]], line_no)
    )
    accounts = run_sql(
        folder, "SELECT customer_id, lower(customer_email) AS e FROM shop_customer"
    )
    email_by_id = {row["customer_id"]: row["e"] for row in accounts}
    item_counts = Counter(
        {email: len(values) for email, values in _stored_purchases(folder).items()}
    )
    inserted = [receipt for receipt in receipts if receipt["outcome"] == "inserted"]
    for receipt in inserted:
        item_counts[email_by_id[receipt["customer_id"]]] += receipt["items_count"]
    for receipt in inserted:
        receipt["history_items"] = item_counts[email_by_id[receipt["customer_id"]]]
    return [
        {"file_name": file_names[row["line_no"]], "history_items": None} | row
        for row in receipts
    ]


def _stored_purchases(
    folder: str, value_expr: str = "coalesce(sub_total, 0)"
) -> dict[str, list]:
    """Return `value_expr` for each stored sale line of a known product, by lowercase email."""
    purchases = defaultdict(list)
    statement = f"""
        SELECT lower(customer_email) AS buyer, {value_expr} AS value FROM shop_customer
        JOIN shop_sale ON customer = customer_id JOIN shop_sale_product ON sale = transaction_id
        JOIN shop_product USING (product_sku)"""
    for row in run_sql(folder, statement):
        purchases[row["buyer"]].append(row["value"])
    return purchases


def serve_history_requests(folder: str) -> list[dict]:
    columns = "source synced_seq customer_name transaction_count item_count total_spent".split()
    shop = SerialShop(folder)
    reports = defaultdict(list)
    histories = {}
    results = []
    sub_totals = _stored_purchases(folder)
    sales = _stored_purchases(folder, "sale")
    for row in run_statement(folder, "customer_history_report"):
        reports[row["customer_email"]].append(row)
    for email, rows in reports.items():
        counts = max(row["transaction_no"] for row in rows), sum(
            row["item_no"] > 0 for row in rows
        )
        name = rows[0]["customer_name"]
        total_spent = rows[0]["total_spent"]
        histories[email] = "imported", None, name, *counts, total_spent
    for request in shop.log:
        request_type = (request["entity"], request["verb"])
        seq = request["seq"]
        if request_type == ("history", "get"):
            history = histories.get(request["path_key"], ["not_found"])
            results.append(
                {"seq": seq} | _select_fields(dict(zip(columns, history)), *columns)
            )
        elif (
            request_type == ("sale", "create")
            and (sale := shop.sell(request))["outcome"] == "inserted"
        ):
            email_key = request["customer_email"].lower()
            sales[email_key].append(seq)
            sub_totals[email_key] += [
                value if abs(value) < 10**15 else 0 for value in sale["sub_totals"]
            ]
            customer = shop.holders["customer"][email_key][0]
            metrics = (
                len(set(sales[email_key])),
                len(sub_totals[email_key]),
                sum(sub_totals[email_key]),
            )
            histories[customer["customer_email"]] = (
                "rebuilt",
                seq,
                customer["customer_name"],
                *metrics,
            )
    return results


def sale_sync_status(folder: str) -> list[dict]:
    shop = SerialShop(folder)
    inserted = []
    synced_counts = {}
    pending_sync = set()
    is_down = False
    item_counts = Counter(
        {email: len(lines) for email, lines in _stored_purchases(folder).items()}
    )
    for request in shop.requests(["sale"], ["create"]):
        is_down = is_down or request["received_at"] >= datetime(2025, 4, 21)
        if (sale := shop.sell(request))["outcome"] == "inserted":
            email = request["customer_email"].lower()
            item_counts[email] += sale["items_count"]
            if is_down:
                pending_sync.add(email)
            else:
                synced_counts[email] = item_counts[email]
            response = _select_fields(request, "seq") | _select_fields(
                sale, "customer_id", "total"
            )
            inserted.append((email, response | {"is_synced": not is_down}))
    return [
        row
        | {
            "is_owed": key in pending_sync,
            "items_before": synced_counts.get(key),
            "items_after": item_counts[key],
        }
        for key, row in inserted
    ]


def stream_request_log(folder: str) -> list[dict]:
    shop = SerialShop(folder)
    purchases = _stored_purchases(folder)
    responses = []
    known_skus = {row["product_sku"] for row in shop.tables["shop_product"]}
    for request in shop.requests(["customer", "product", "supplier", "sale"]):
        is_sale, email = request["entity"] == "sale", None
        result = shop.sell(request) if is_sale else {"outcome": shop.change(request)[0]}
        if is_sale and result["outcome"] == "inserted":
            email = request["customer_email"].lower()
            lines = zip(request["products"], result["sub_totals"])
            purchases[email] += [
                value for item, value in lines if item["sku"] in known_skus
            ]
        response = _select_fields(request, "seq", "entity", "verb") | _select_fields(
            result, "outcome", "total"
        )
        responses.append((email, response))
    return [
        row
        | {
            "history_email": email
            and shop.holders["customer"][email][0]["customer_email"],
            "history_items": email and len(purchases[email]),
            "history_value": email and sum(purchases[email]),
        }
        for email, row in responses
    ]


def refresh_stored_reports(folder: str) -> list[dict]:
    reports = f"""
        SELECT 'product' AS report, product_sku AS row_key, times_sold AS sale_count,
               total_quantity_sold AS units, total_revenue AS revenue, rank_no
        FROM ({sql.statement("top_products_by_category")})
        UNION ALL
        SELECT 'customer', customer_id::VARCHAR, total_transactions, total_items_purchased,
               total_spent, rank_no
        FROM ({sql.statement("customer_totals")})"""
    script = f"""
        CREATE TABLE earlier AS {reports};
        CREATE TABLE new_lines AS {sql.statement("merge_line_changes")};
        CREATE TABLE new_sales AS SELECT transaction_id, datesale, customer, recomputed.total
        FROM shop_sale JOIN ({sql.statement("recompute_sale_totals")}) recomputed
            USING (transaction_id);
        CREATE OR REPLACE VIEW shop_sale_product AS FROM new_lines;
        CREATE OR REPLACE VIEW shop_sale AS FROM new_sales;
        SELECT later.*, earlier.revenue AS old_revenue, earlier.rank_no AS old_rank_no
        FROM ({reports}) later JOIN earlier USING (report, row_key)"""
    return run_sql(folder, script)
