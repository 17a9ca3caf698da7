"""Definition of the retail sales table that the bundled jobs and reports replicate."""

from rowtide.functions.conversions import (
    BIGINT,
    COORDINATE,
    INSTANT_AS_DATE,
    PADDED_TEXT,
    TEXT,
    WIDE_INTEGER,
)
from rowtide.spec import TableSpec

# Source database and broker identifiers. Despite its name, "customers" holds sales line items.
SOURCE_SCHEMA = "C##DBZUSER"
SOURCE_TABLE = "C##DBZUSER.CUSTOMERS"
TOPIC_PREFIX = "server1"
SALES_TOPIC = "server1.C__DBZUSER.CUSTOMERS"

# Columns containing names whose spelling varies across point-of-sale terminals.
NAME_COLUMNS = (
    "provider",
    "gd_name",
    "city",
    "province",
    "month_name",
    "gd_cat",
    "gd_brand",
)

# The source table's columns, in table order.
SALES = TableSpec(
    name="customers",
    key=("id",),
    view="FACT_SALES",
    columns={
        "id": BIGINT,
        "provider": TEXT,
        "quantity": WIDE_INTEGER,
        "gd_barcode": TEXT,
        "gd_name": TEXT,
        "p_date": TEXT,
        "invoice_id": TEXT,
        "ncode_masked": PADDED_TEXT,
        "mobile_masked": PADDED_TEXT,
        "year": WIDE_INTEGER,
        "month": WIDE_INTEGER,
        "day": WIDE_INTEGER,
        "city": TEXT,
        "province": TEXT,
        "m_date": INSTANT_AS_DATE,
        "latitude": COORDINATE,
        "longitude": COORDINATE,
        "province_code": TEXT,
        "month_name": TEXT,
        "gd_cat": TEXT,
        "gd_brand": TEXT,
    },
)
