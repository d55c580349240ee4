"""Schema definitions for the raw inputs and the eight shop tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(18, 3)
# Higher precision for sums and products that could overflow MONEY.
WIDE_MONEY = DecimalType(38, 3)


def record(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The first column of each table is its primary key.
SHOP_TABLES = {
    "shop_city": record(city_id=ID, city_name=TEXT),
    "shop_category": record(category_id=ID, category_name=TEXT),
    "shop_supplier": record(supplier_id=ID, supplier_name=TEXT, supplier_email=TEXT),
    "shop_product": record(
        product_sku=TEXT, product_name=TEXT, product_category=ID, unit_price=MONEY
    ),
    "shop_product_supplier": record(
        id=ID, product_sku=TEXT, supplier_id=ID, quantity=INT, total_line_value=MONEY
    ),
    "shop_customer": record(
        customer_id=ID,
        customer_name=TEXT,
        customer_email=TEXT,
        customer_phone=TEXT,
        customer_address=TEXT,
        city=ID,
    ),
    "shop_sale": record(transaction_id=TEXT, datesale=DATE, customer=ID, total=MONEY),
    "shop_sale_product": record(
        line_id=ID, sale=TEXT, product_sku=TEXT, amount=INT, sub_total=MONEY
    ),
}

# Ledger CSV columns, in file order.
LEDGER_FIELDS = (
    "transaction_id",
    "sale_date",
    "customer_name",
    "customer_email",
    "customer_address",
    "customer_phone",
    "product_category",
    "product_sku",
    "product_name",
    "unit_price",
    "quantity",
    "total_line_value",
    "supplier_name",
    "supplier_email",
)

LINE_IMAGE = record(sale=TEXT, product_sku=TEXT, amount=INT, sub_total=MONEY)

INPUT_TABLES = {
    "ledger_rows": record(seq=ID, **dict.fromkeys(LEDGER_FIELDS, TEXT)),
    "file_lines": record(line_no=ID, folder=TEXT, file_name=TEXT, line_text=TEXT),
    "api_requests": record(
        seq=ID,
        received_at=TIMESTAMP_NTZ,
        performed_by=TEXT,
        entity=TEXT,
        verb=TEXT,
        path_key=TEXT,
        customer_id=ID,
        customer_email=TEXT,
        customer_name=TEXT,
        customer_phone=TEXT,
        customer_address=TEXT,
        city=ID,
        sku=TEXT,
        product_name=TEXT,
        category_id=ID,
        unit_price=MONEY,
        supplier_email=TEXT,
        supplier_name=TEXT,
        quantity=INT,
        products=ArrayType(record(sku=TEXT, quantity=INT)),
    ),
    "line_changes": record(
        seq=ID,
        changed_at=TIMESTAMP_NTZ,
        op=TEXT,
        line_id=ID,
        old_row=LINE_IMAGE,
        new_row=LINE_IMAGE,
    ),
}

TABLES = SHOP_TABLES | INPUT_TABLES

# Schema of a customer, product or supplier request before its JSON body is parsed.
RAW_REQUEST = record(
    seq=ID,
    received_at=TIMESTAMP_NTZ,
    performed_by=TEXT,
    entity=TEXT,
    verb=TEXT,
    path_key=TEXT,
    body=TEXT,
)


def columns_of(table: str) -> list[str]:
    return TABLES[table].fieldNames()


def primary_key(table: str) -> str:
    return columns_of(table)[0]


def money_column(table: str) -> str | None:
    """Return the name of a shop table's only MONEY column, or None if it has none."""
    return next(
        (field.name for field in SHOP_TABLES[table] if field.dataType == MONEY), None
    )
