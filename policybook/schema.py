"""Declared schemas of the book's tables and of the request feeds.

The four stored tables form a star: one sales fact (``policies_sold``) and three
dimensions (``policy_catalog``, ``agents``, ``policyholders``).  Keys are 64-bit,
zips and commission rates are 32-bit integers, amounts are exact decimals.
"""

from __future__ import annotations

from pyspark.sql import types as T

POLICY = "policy_catalog"
AGENTS = "agents"
CLIENTS = "policyholders"
SALES = "policies_sold"
REQUESTS = "requests"
SALE_INTAKE = "sale_intake"
LOOKUPS = "lookups"

BOOK_TABLES = (POLICY, AGENTS, CLIENTS, SALES)

AMOUNT_TYPE = T.DecimalType(12, 2)
COMMISSION_TYPE = T.DecimalType(26, 4)
TOTAL_COMMISSION_TYPE = T.DecimalType(36, 4)
TOTAL_AMOUNT_TYPE = T.DecimalType(22, 2)

# The stored text columns were declared as char(50).
MAX_TEXT_LENGTH = 50
# The stored amount was declared as decimal(6,2): its largest absolute value.
DEFAULT_MAX_AMOUNT = "9999.99"


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


POLICY_SCHEMA = _struct(
    ("policy_id", T.LongType()),
    ("name", T.StringType()),
    ("type", T.StringType()),
    ("commission_percentage", T.IntegerType()),
)
AGENTS_SCHEMA = _struct(
    ("a_id", T.LongType()),
    ("a_name", T.StringType()),
    ("a_city", T.StringType()),
    ("a_zip", T.IntegerType()),
)
CLIENTS_SCHEMA = _struct(
    ("c_id", T.LongType()),
    ("c_name", T.StringType()),
    ("c_city", T.StringType()),
    ("c_zip", T.IntegerType()),
)
SALES_SCHEMA = _struct(
    ("purchase_id", T.LongType()),
    ("agent_id", T.LongType()),
    ("client_id", T.LongType()),
    ("policy_id", T.LongType()),
    ("date_purchased", T.DateType()),
    ("amount", AMOUNT_TYPE),
)
REQUESTS_SCHEMA = _struct(
    ("request_id", T.LongType()),
    ("kind", T.StringType()),
    ("name", T.StringType()),
    ("city", T.StringType()),
    ("zip", T.StringType()),
    ("client_id", T.LongType()),
    ("type", T.StringType()),
    ("agent_id", T.LongType()),
    ("policy_id", T.LongType()),
    ("amount", T.StringType()),
    ("purchase_id", T.LongType()),
    ("issued_at", T.TimestampType()),
    ("received_at", T.TimestampType()),
)
# The partner feed is read as text so that every malformed value survives the read.
SALE_INTAKE_SCHEMA = _struct(
    ("request_id", T.LongType()),
    ("purchase_id", T.StringType()),
    ("agent_id", T.StringType()),
    ("client_id", T.StringType()),
    ("policy_id", T.StringType()),
    ("date_purchased", T.StringType()),
    ("amount", T.StringType()),
    ("source_file", T.StringType()),
    ("received_at", T.TimestampType()),
)
LOOKUPS_SCHEMA = _struct(
    ("request_id", T.LongType()),
    ("name", T.StringType()),
    ("city", T.StringType()),
    ("type", T.StringType()),
    ("asked_at", T.TimestampType()),
)

SCHEMAS: dict[str, T.StructType] = {
    POLICY: POLICY_SCHEMA,
    AGENTS: AGENTS_SCHEMA,
    CLIENTS: CLIENTS_SCHEMA,
    SALES: SALES_SCHEMA,
    REQUESTS: REQUESTS_SCHEMA,
    SALE_INTAKE: SALE_INTAKE_SCHEMA,
    LOOKUPS: LOOKUPS_SCHEMA,
}

# Primary key of each stored table (its first column).
KEYS = {POLICY: "policy_id", AGENTS: "a_id", CLIENTS: "c_id", SALES: "purchase_id"}

# Columns that may hold NULL: only the three foreign keys of the sales table.
NULLABLE = {SALES: ("agent_id", "client_id", "policy_id")}

# Text columns of each stored table, limited to MAX_TEXT_LENGTH characters.
TEXT_COLUMNS = {
    POLICY: ("name", "type"),
    AGENTS: ("a_name", "a_city"),
    CLIENTS: ("c_name", "c_city"),
    SALES: (),
}

# Foreign keys of the sales table: (column, constraint, parent column, parent table).
FOREIGN_KEYS = (
    ("agent_id", "fk_agent", "a_id", AGENTS),
    ("client_id", "fk_client", "c_id", CLIENTS),
    ("policy_id", "fk_policy", "policy_id", POLICY),
)

# First id handed out for new clients, agents and sales when a table holds nothing larger.
FIRST_IDS = {CLIENTS: 150, AGENTS: 250, SALES: 450}


def required_columns(table: str) -> list[str]:
    """Columns of a stored table that must never be NULL."""
    nullable = NULLABLE.get(table, ())
    return [f.name for f in SCHEMAS[table].fields if f.name not in nullable]
