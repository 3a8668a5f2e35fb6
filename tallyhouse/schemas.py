"""Declared schemas, keys, required columns, relations and length limits.

Source tables are the operational extracts the load reads; warehouse tables
are what it writes.  The integrity checks and the staging extract are driven
from these declarations.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, TS = T.LongType(), T.StringType(), T.TimestampNTZType()
QTY, PRICE, COST = T.DecimalType(10, 0), T.DecimalType(12, 4), T.DecimalType(12, 2)
MONEY = T.DecimalType(18, 2)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "states": _struct(("state_code", S), ("state_name", S)),
    "cities": _struct(("city_id", L), ("state_code", S), ("city_name", S)),
    "addresses": _struct(
        ("address_id", L), ("state_code", S), ("city_id", L), ("street", S),
        ("street_number", S), ("complement", S), ("landmark", S), ("district", S),
        ("postal_code", S),
    ),
    "stores": _struct(
        ("store_id", L), ("address_id", L), ("parent_store_id", L), ("tax_id", S),
        ("state_registration", S),
    ),
    "employees": _struct(
        ("employee_id", L), ("store_id", L), ("address_id", L), ("employee_name", S),
        ("born_at", S), ("tax_id", S), ("id_document", S), ("status", S),
        ("hired_at", S), ("left_at", S),
    ),
    "customers": _struct(
        ("customer_id", L), ("customer_name", S), ("home_phone", S), ("mobile_phone", S)
    ),
    "legacy_customers": _struct(("customer_id", L), ("customer_name", S)),
    "categories": _struct(("category_id", L), ("category_name", S)),
    "products": _struct(("product_id", L), ("category_id", L), ("product_name", S)),
    "suppliers": _struct(
        ("supplier_id", L), ("legal_name", S), ("trade_name", S), ("phone", S),
        ("address_id", L),
    ),
    "purchases": _struct(
        ("purchase_id", L), ("product_id", L), ("supplier_id", L), ("purchased_at", TS),
        ("quantity", QTY), ("unit_cost", COST),
    ),
    "sale_records": _struct(
        ("sale_id", L), ("customer_id", L), ("product_id", L), ("employee_id", L),
        ("sold_at", TS), ("quantity", QTY), ("unit_price", PRICE),
    ),
    "employee_roles": _struct(
        ("employee_id", L), ("role_id", L), ("role_pay", T.DecimalType(10, 2)),
        ("commission_rate", T.DecimalType(5, 2)), ("promoted_at", TS),
    ),
    "shelf_labels": _struct(("product_id", L), ("label", S)),
    "sale_corrections": _struct(
        ("correction_id", L), ("sale_id", L), ("cancelled", T.BooleanType()), ("quantity", QTY),
        ("unit_price", PRICE),
    ),
    "door_counts": _struct(("count_id", L), ("store_id", L), ("counted_from", TS), ("visitors", L)),
}

# The ten source tables the warehouse load reads.
LOAD_TABLES = (
    "states", "cities", "addresses", "stores", "employees", "customers",
    "legacy_customers", "categories", "products", "sale_records",
)

# Primary keys declared by the source schema.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "states": ("state_code",),
    "cities": ("city_id", "state_code"),
    "addresses": ("address_id",),
    "stores": ("store_id",),
    "employees": ("employee_id",),
    "customers": ("customer_id",),
    "legacy_customers": ("customer_id",),
    "categories": ("category_id",),
    "products": ("product_id",),
    "suppliers": ("supplier_id",),
    "purchases": ("purchase_id",),
    "sale_records": ("sale_id",),
}

# Columns the source schema allows to be null; every other column is NOT NULL.
SOURCE_NULLABLE: dict[str, tuple[str, ...]] = {
    "addresses": ("complement", "landmark"),
    "stores": ("address_id", "parent_store_id", "state_registration"),
    "employees": ("left_at",),
    "customers": ("mobile_phone",),
    "legacy_customers": ("customer_name",),
    "suppliers": ("legal_name", "trade_name", "phone", "address_id"),
    "purchases": ("purchased_at", "quantity", "unit_cost"),
}


def required_columns(table: str) -> list[str]:
    nullable = set(SOURCE_NULLABLE.get(table, ()))
    return [f.name for f in SOURCE_SCHEMAS[table].fields if f.name not in nullable]


# Declared source foreign keys: (child table, child columns, parent table, parent columns).
SOURCE_RELATIONS: tuple[tuple[str, tuple[str, ...], str, tuple[str, ...]], ...] = (
    ("cities", ("state_code",), "states", ("state_code",)),
    ("addresses", ("city_id", "state_code"), "cities", ("city_id", "state_code")),
    ("stores", ("address_id",), "addresses", ("address_id",)),
    ("employees", ("store_id",), "stores", ("store_id",)),
    ("employees", ("address_id",), "addresses", ("address_id",)),
    ("suppliers", ("address_id",), "addresses", ("address_id",)),
    ("products", ("category_id",), "categories", ("category_id",)),
    ("purchases", ("product_id",), "products", ("product_id",)),
    ("purchases", ("supplier_id",), "suppliers", ("supplier_id",)),
    ("sale_records", ("customer_id",), "customers", ("customer_id",)),
    ("sale_records", ("product_id",), "products", ("product_id",)),
    ("sale_records", ("employee_id",), "employees", ("employee_id",)),
)


def relation_name(child: str, child_cols, parent: str) -> str:
    return f"{child}.{'+'.join(child_cols)}->{parent}"


# Warehouse schemas.  `fact_sales` carries a `grain` tag naming its aggregation level.
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": _struct(
        ("date_key", T.IntegerType()), ("date", T.DateType()), ("day", T.IntegerType()),
        ("month", T.IntegerType()), ("year", T.IntegerType()),
    ),
    "dim_category": _struct(("category_id", L), ("category_name", S)),
    "dim_product_type": _struct(("type_id", T.IntegerType()), ("type_name", S)),
    "dim_product": _struct(
        ("product_id", L), ("category_id", L), ("product_name", S), ("type_id", T.IntegerType())
    ),
    "dim_store": _struct(
        ("store_id", L), ("state_registration", S), ("address", S), ("tax_id", S)
    ),
    "dim_customer": _struct(("customer_id", S), ("customer_name", S)),
    "dim_employee": _struct(("employee_id", L), ("employee_name", S), ("tax_id", S)),
    "fact_sales": _struct(
        ("quantity", L), ("amount", MONEY), ("product_id", L), ("store_id", L),
        ("date_key", T.IntegerType()), ("customer_id", S), ("employee_id", L), ("grain", S),
    ),
}

WAREHOUSE_TABLES = tuple(WAREHOUSE_SCHEMAS)

WAREHOUSE_KEYS: dict[str, tuple[str, ...]] = {
    "dim_date": ("date_key",),
    "dim_category": ("category_id",),
    "dim_product_type": ("type_id",),
    "dim_product": ("product_id",),
    "dim_store": ("store_id",),
    "dim_customer": ("customer_id",),
    "dim_employee": ("employee_id",),
}

# Warehouse columns that must be unique, not null, or fit a length (code points).
WAREHOUSE_UNIQUE = {"dim_store": ("tax_id",), "dim_employee": ("tax_id",)}
WAREHOUSE_NOT_NULL = {"dim_customer": ("customer_name",), "dim_employee": ("employee_name",)}
WAREHOUSE_MAX_LENGTH = {
    "dim_customer": {"customer_id": 11, "customer_name": 100},
    "dim_employee": {"employee_name": 100},
    "dim_store": {"address": 255},
}

# Fact columns that reference a dimension key.
FACT_REFERENCES = (
    ("product_id", "dim_product", "product_id"),
    ("store_id", "dim_store", "store_id"),
    ("customer_id", "dim_customer", "customer_id"),
    ("employee_id", "dim_employee", "employee_id"),
)

# The references that rows of each grain carry; the other key columns are null there.
GRAIN_REFERENCES = {
    "product": ("product_id",),
    "customer": ("customer_id",),
    "employee_store": ("employee_id", "store_id"),
    "store_day": ("store_id",),
    "last_purchase": ("customer_id",),
}

FACT_GRAINS = ("product", "customer", "employee_store", "store_day", "last_purchase")
