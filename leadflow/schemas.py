"""Explicit schemas for input tables and job outputs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
REAL = DoubleType()
TEXT = StringType()
FLAG = BooleanType()
TIME = TimestampNTZType()
DAY = DateType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_CONTACT = dict(
    id=TEXT,
    firstname=TEXT,
    lastname=TEXT,
    name=TEXT,
    email=TEXT,
    phone=TEXT,
    mailingstreet=TEXT,
    mailingcity=TEXT,
    mailingstate=TEXT,
    mailingpostalcode=TEXT,
    mailingcountry=TEXT,
    title=TEXT,
    donotcall=FLAG,
    lastmodifieddate=TEXT,
)

_LEAD = dict(
    email=TEXT,
    firstname=TEXT,
    lastname=TEXT,
    fullname=TEXT,
    phone=TEXT,
    address=TEXT,
    city=TEXT,
    state=TEXT,
    postalcode=TEXT,
    country=TEXT,
    issalesforce=FLAG,
    issaleslt=FLAG,
    source=TEXT,
    sourceid=TEXT,
    createddate=TIME,
    modifieddate=TIME,
)

CONTACT_COLUMNS = tuple(_CONTACT)

TABLES = {
    "crm_contacts": schema(seq=BIGINT, **_CONTACT),
    "crm_responses": schema(
        responseno=BIGINT, fetchedat=TIME, statuscode=INT, body=TEXT
    ),
    "erp_customers": schema(
        customerid=BIGINT,
        personid=BIGINT,
        storeid=BIGINT,
        territoryid=BIGINT,
        accountnumber=TEXT,
        modifieddate=TIME,
    ),
    "erp_persons": schema(
        businessentityid=BIGINT,
        persontype=TEXT,
        title=TEXT,
        firstname=TEXT,
        middlename=TEXT,
        lastname=TEXT,
        modifieddate=TIME,
    ),
    "erp_emails": schema(businessentityid=BIGINT, emailaddress=TEXT),
    "erp_phones": schema(
        businessentityid=BIGINT, phonenumber=TEXT, phonenumbertypeid=BIGINT
    ),
    "erp_address_links": schema(businessentityid=BIGINT, addressid=BIGINT),
    "erp_addresses": schema(
        addressid=BIGINT,
        addressline1=TEXT,
        addressline2=TEXT,
        city=TEXT,
        postalcode=TEXT,
        stateprovinceid=BIGINT,
    ),
    "erp_lookups": schema(
        lookupid=BIGINT, kind=TEXT, name=TEXT, countryregioncode=TEXT
    ),
    "erp_orders": schema(salesorderid=BIGINT, customerid=BIGINT, orderdate=TIME),
    "leads": schema(leadid=BIGINT, **_LEAD),
    "lead_batches": schema(
        seq=BIGINT, batchno=INT, **_LEAD, customerid=BIGINT, donotcall=FLAG
    ),
}

CUSTOMER_PROFILE = schema(
    customerid=BIGINT,
    accountnumber=TEXT,
    storeid=BIGINT,
    businessentityid=BIGINT,
    persontype=TEXT,
    title=TEXT,
    firstname=TEXT,
    middlename=TEXT,
    lastname=TEXT,
    fullname=TEXT,
    emailaddress=TEXT,
    phonenumber=TEXT,
    phonetype=TEXT,
    addressline1=TEXT,
    addressline2=TEXT,
    city=TEXT,
    postalcode=TEXT,
    stateprovince=TEXT,
    country=TEXT,
    territoryid=BIGINT,
    territory=TEXT,
    countryregioncode=TEXT,
    lastorderdate=TIME,
    firstorderdate=TIME,
    totalorders=BIGINT,
    modifieddate=TIME,
    customermodifieddate=TIME,
    issaleslt=FLAG,
    source=TEXT,
    extracteddate=TEXT,
)
