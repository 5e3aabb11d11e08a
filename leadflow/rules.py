"""Declarative business rules: source labels, field mappings and warehouse table constraints."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql.types import StructType

from leadflow.schemas import TABLES

# Lead provenance in the warehouse: source labels, source flag columns and the ERP ID prefix.
BOTH, CRM, ERP = "Both", "Salesforce", "ERP"
CRM_FLAG, ERP_FLAG = "issalesforce", "issaleslt"
ERP_ID_PREFIX = "ERP-"

# Default run timestamp, which callers can override. Jobs never read the system clock, so reruns
# are deterministic.
RUN_TIME = datetime(2025, 1, 1)


class MappedField(NamedTuple):
    """Mapping from a lead field to its CRM and ERP source columns."""

    name: str
    crm: str
    erp: str


# Fields present in both sources.
FIELD_MAPPING = (
    MappedField("firstname", crm="firstname", erp="firstname"),
    MappedField("lastname", crm="lastname", erp="lastname"),
    MappedField("fullname", crm="name", erp="fullname"),
    MappedField("phone", crm="phone", erp="phonenumber"),
    MappedField("address", crm="mailingstreet", erp="addressline1"),
    MappedField("city", crm="mailingcity", erp="city"),
    MappedField("state", crm="mailingstate", erp="stateprovince"),
    MappedField("postalcode", crm="mailingpostalcode", erp="postalcode"),
    MappedField("country", crm="mailingcountry", erp="country"),
)

LEAD_FIELDS = tuple(field.name for field in FIELD_MAPPING)
ADDRESS_FIELDS = ("address", "city", "state", "postalcode", "country")
PROVENANCE_COLUMNS = (CRM_FLAG, ERP_FLAG, "source", "sourceid")
LEAD_COLUMNS = ("email", *LEAD_FIELDS, *PROVENANCE_COLUMNS)


@dataclass(frozen=True)
class TableSpec:
    """Warehouse table definition: schema, unique key, surrogate key, length limits and defaults.

    Generated IDs are greater than all existing IDs and ``id_floor``.
    """

    schema: StructType
    key: str
    id_column: str
    max_chars: Mapping[str, int]
    defaults: Mapping[str, object]
    id_floor: int = 0

    def loadable(self, columns: Iterable[str]) -> list[str]:
        """Return the writable subset of ``columns``, using the table schema's order and casing."""
        input_columns = {name.lower() for name in columns}
        return [
            name
            for name in self.schema.names
            if name.lower() in input_columns and name != self.id_column
        ]


LEADS_TABLE = TableSpec(
    schema=TABLES["leads"],
    key="email",
    id_column="leadid",
    # Maximum lengths of the warehouse's string columns, in characters.
    max_chars={
        "email": 255,
        "firstname": 100,
        "lastname": 100,
        "fullname": 255,
        "phone": 50,
        "address": 255,
        "city": 100,
        "state": 100,
        "postalcode": 20,
        "country": 100,
        "source": 20,
        "sourceid": 255,
    },
    defaults={CRM_FLAG: False, ERP_FLAG: False},
)
