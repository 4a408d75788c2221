"""Declared schemas of the source tables.

Reading with a declared schema keeps a job from silently running on
whatever types the files happen to carry; :func:`servicelens.sources.tables.read_table`
also checks that every declared column is present.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "string": StringType(),
    "double": DoubleType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _schema(columns: str) -> StructType:
    """A nullable schema from ``"name type, name type, ..."`` with the four types used here."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

SERVICE_REQUESTS = _schema(
    "request_id bigint, folio string, registered_at timestamp_ntz, registered_time string, "
    "location_id bigint, reporter_id bigint, category_id bigint, machine_id bigint, hour_meter double, "
    "serviced_at string, delivered_at string, urgency_raw string, owner_id bigint, cost string, "
    "service_type string, repairer_id bigint, provider_raw string, description string, status string, "
    "user_id bigint, facility_id bigint, assigned string, updated_at timestamp_ntz"
)
LOCATIONS = _schema("location_id bigint, name string")
CATEGORIES = _schema("category_id bigint, classification string, name string")
FACILITIES = _schema("facility_id bigint, name string")
PROVIDER_ALIASES = _schema("alias string, canonical string")
EMPLOYEES = _schema("employee_id bigint, first_name string, last_name string")
USER_ACCOUNTS = _schema("user_id bigint, employee_id bigint")
MACHINES = _schema("machine_id bigint, asset_no string, specification string")
MODEL_REPLIES = _schema("batch_id bigint, called_at timestamp_ntz, reply string, error string")

SCHEMAS: dict[str, StructType] = {
    "service_requests": SERVICE_REQUESTS,
    "locations": LOCATIONS,
    "categories": CATEGORIES,
    "facilities": FACILITIES,
    "provider_aliases": PROVIDER_ALIASES,
    "employees": EMPLOYEES,
    "user_accounts": USER_ACCOUNTS,
    "machines": MACHINES,
    "model_replies": MODEL_REPLIES,
}

# Lookups whose size is fixed by the business (they do not grow with the request
# feed), so joining them by broadcast is always safe.
FIXED_LOOKUPS = ("locations", "categories", "facilities", "provider_aliases")
