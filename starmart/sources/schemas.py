"""Logical names and declared schemas of the source tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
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

SALES = "src_sales"
PRODUCTS = "src_product"
STATES = "src_state"
REGIONS = "src_region"
OPERATIONAL_TABLES = (SALES, PRODUCTS, STATES, REGIONS)

PRODUCT_CHANGES = "product_changes"
ORDER_CHANGES = "order_changes"
SALES_EXPORT = "sales_export"

SHOP_SALES = "shop_sales"
PROMOTION_CALENDAR = "promotion_calendar"

STORED_PRODUCTS = "stored_dim_product"
STORED_STATES = "stored_dim_state"
STORED_FLAGS = "stored_dim_flags"

_ID = LongType()
_TEXT = StringType()
_MONEY = DecimalType(18, 2)
_TIME = TimestampNTZType()

_SALE = {
    "order_number": _TEXT,
    "order_date": DateType(),
    "ship_date": DateType(),
    "product_id": _ID,
    "customer_state_id": _ID,
    "quantity": IntegerType(),
    "unit_price": _MONEY,
    "discount_amount": _MONEY,
    "promotion_code": _TEXT,
}
_PRODUCT = {
    "product_sku": _TEXT,
    "product_name": _TEXT,
    "product_category": _TEXT,
    "item_group": _TEXT,
    "kit_type": _TEXT,
    "channels": IntegerType(),
    "demographic": _TEXT,
    "retail_price": _MONEY,
}
_STATE = {
    "state_code": _TEXT,
    "state_name": _TEXT,
    "time_zone": _TEXT,
    "region_id": _ID,
}
_FLAGS = {
    "promotion_code": _TEXT,
    "has_discount": BooleanType(),
    "is_promo": BooleanType(),
}
_VALIDITY = {
    "start_date": _TIME,
    "end_date": _TIME,
    "is_current": BooleanType(),
    "hash_diff": BinaryType(),
}
_CHANGE = {"change_id": _ID, "changed_at": _TIME, "change_type": _TEXT}

SALE_COLUMNS = tuple(_SALE)
PRODUCT_ATTRIBUTES = tuple(_PRODUCT)
STATE_ATTRIBUTES = (*_STATE, "region_name")
FLAG_ATTRIBUTES = tuple(_FLAGS)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    SALES: _schema(**_SALE, recorded_at=_TIME),
    PRODUCTS: _schema(product_id=_ID, **_PRODUCT),
    STATES: _schema(state_id=_ID, **_STATE),
    REGIONS: _schema(region_id=_ID, region_name=_TEXT),
    PRODUCT_CHANGES: _schema(**_CHANGE, product_id=_ID, **_PRODUCT),
    ORDER_CHANGES: _schema(**_CHANGE, **_SALE),
    SALES_EXPORT: _schema(line_id=_ID, file_name=_TEXT, line_text=_TEXT),
    SHOP_SALES: _schema(**_SALE),
    PROMOTION_CALENDAR: _schema(
        promotion_id=_ID,
        promotion_code=_TEXT,
        first_day=DateType(),
        last_day=DateType(),
    ),
    STORED_PRODUCTS: _schema(
        product_key=_ID, product_id_nk=_ID, **_PRODUCT, **_VALIDITY
    ),
    STORED_STATES: _schema(
        state_key=_ID, state_id_nk=_ID, **_STATE, region_name=_TEXT, **_VALIDITY
    ),
    STORED_FLAGS: _schema(flags_key=_ID, **_FLAGS, **_VALIDITY),
}

PRIMARY_KEYS = {
    PRODUCTS: "product_id",
    STATES: "state_id",
    REGIONS: "region_id",
    STORED_PRODUCTS: "product_key",
    STORED_STATES: "state_key",
    STORED_FLAGS: "flags_key",
}
