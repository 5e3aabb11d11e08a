"""Read and parse saved CRM query responses, each a JSON body containing an array of records."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from leadflow.functions.text import null_if_empty, quoted, strip
from leadflow.schemas import TEXT, schema

# Contact fields requested from the CRM, using the CRM's field names.
CONTACT_FIELDS = (
    "Id",
    "FirstName",
    "LastName",
    "Name",
    "Email",
    "Phone",
    "MailingStreet",
    "MailingCity",
    "MailingState",
    "MailingPostalCode",
    "MailingCountry",
    "Title",
    "DoNotCall",
    "LastModifiedDate",
)
HTTP_OK = 200
UNUSABLE_OUTCOMES = ("failed", "unreadable")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
_SENTINEL = uuid.uuid4().hex
_BODIES_FIELD = f"bodies_{_SENTINEL}"


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder with one response body per file, using the schema of the responses table.

    The last number in a file's name is its response number, as in ``page-0017.json``.
    """
    response_number = F.regexp_extract("path", r"(\d+)[^/\d]*$", 1).try_cast("bigint")
    missing_number_error = F.raise_error(
        F.concat(F.lit("No response number in the file name "), "path")
    )
    files_df = spark.read.format("binaryFile").load(folder)
    return files_df.select(
        F.coalesce(response_number, missing_number_error).alias("responseno"),
        F.convert_timezone(None, F.lit("UTC"), "modificationTime").alias("fetchedat"),
        F.lit(HTTP_OK).alias("statuscode"),
        F.col("content").cast("string").alias("body"),
    )


def parse_responses(
    responses_df: DataFrame, fields: Sequence[str] = CONTACT_FIELDS
) -> DataFrame:
    """Parse each response, adding its ``outcome`` and, if that is ``ok``, its ``records``.

    The outcome is ``failed`` (status is not 200), ``unreadable`` (not exactly one complete JSON object),
    ``empty`` or ``ok``. Only ``fields`` are parsed, so record metadata is never materialised.
    """
    field_types = dict.fromkeys(
        [*fields, *(["EmailAddress"] if "Email" in fields else [])], TEXT
    )
    body_schema = schema(records=ArrayType(schema(**field_types)), seal=TEXT)
    # Spark stops parsing after the first JSON value. To detect trailing content, wrap the body in an array
    # followed by a random sentinel; the body is exactly one value if the sentinel is the second element.
    envelope = F.concat(
        F.lit(f'{{"{_BODIES_FIELD}":['), "body", F.lit(f',{{"seal":"{_SENTINEL}"}}]}}')
    )
    envelope_schema = schema(**{_BODIES_FIELD: ArrayType(body_schema)}, malformed=TEXT)
    outcome_sql = f"""
        CASE WHEN NOT statuscode <=> {HTTP_OK} THEN 'failed'
             WHEN _json.malformed IS NOT NULL OR NOT get(_json.{_BODIES_FIELD}, 1).seal <=> '{_SENTINEL}'
                  OR get(_json.{_BODIES_FIELD}, 0) IS NULL THEN 'unreadable'
             WHEN size(_json.{_BODIES_FIELD}[0].records) > 0 THEN 'ok'
             ELSE 'empty' END"""
    return (
        responses_df.withColumn(
            "_json", F.from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn("outcome", F.expr(outcome_sql))
        .withColumn(
            "records",
            F.expr(f"IF(outcome = 'ok', _json.{_BODIES_FIELD}[0].records, NULL)"),
        )
        .drop("_json")
    )


def filter_usable_responses(responses_df: DataFrame) -> DataFrame:
    """Filter out failed and unreadable responses."""
    # The explode blocks predicate pushdown, which would otherwise parse each body once per condition.
    classified_df = parse_responses(responses_df, ["Id"]).selectExpr(
        *responses_df.columns, "explode(array(outcome)) AS outcome"
    )
    return classified_df.filter(~F.col("outcome").isin(*UNUSABLE_OUTCOMES)).drop(
        "outcome"
    )


def _build_field_expr(field: str) -> str:
    """Build the SQL expression that reads one field of ``record``."""
    if field == "Email":
        return "coalesce(record.Email, record.EmailAddress)"
    if field == "DoNotCall":
        return "try_cast(record.DoNotCall AS boolean)"
    return f"record.{quoted(field)}"


def _build_select_exprs(fields: Sequence[str]) -> list[str]:
    return [
        f"{_build_field_expr(field)} AS {quoted(field.lower())}" for field in fields
    ]


def flatten_records(
    parsed_df: DataFrame, fields: Sequence[str] = CONTACT_FIELDS
) -> DataFrame:
    """Explode parsed responses into one row per record, with its array index and a column per field."""
    records_df = parsed_df.selectExpr(
        "responseno", "posexplode_outer(records) AS (recordno, record)"
    )
    # An inner explode would add a filter on the array, causing every body to be parsed twice.
    return records_df.filter("recordno IS NOT NULL").selectExpr(
        "responseno", "recordno", *_build_select_exprs(fields)
    )


def extract_response_records(
    responses_df: DataFrame, fields: Sequence[str] = CONTACT_FIELDS
) -> DataFrame:
    """Extract all records from usable responses, including opt-outs and duplicates."""
    return flatten_records(parse_responses(responses_df, fields), fields)


def build_record_count_columns() -> dict[str, Column]:
    """Build columns counting the total, opted-out and missing-email records in each parsed response."""
    emails = F.expr(f"transform(records, record -> {_build_field_expr('Email')})")
    arrays = {
        "record_count": F.col("records"),
        "opted_out": F.expr(
            f"filter(records, record -> {_build_field_expr('DoNotCall')})"
        ),
        "without_email": F.filter(
            emails, lambda email: F.isnull(null_if_empty(strip(email)))
        ),
    }
    return {
        name: F.zeroifnull(F.array_size(array)).cast("bigint")
        for name, array in arrays.items()
    }


def classify_records(
    responses_df: DataFrame, fields: Sequence[str] = CONTACT_FIELDS
) -> DataFrame:
    """Return one row per record and per unusable response, with a rejection ``reason`` on invalid rows.

    The reason is ``failed`` or ``unreadable`` for a response, which retains its ``body``, ``no_id``
    for a record without an ID, and null for a valid record.
    """
    parsed_df = parse_responses(responses_df, fields).withColumn(
        "reason", F.when(F.col("outcome").isin(*UNUSABLE_OUTCOMES), F.col("outcome"))
    )
    records_df = (
        parsed_df.selectExpr(
            "responseno",
            "reason",
            "IF(reason IS NULL, NULL, body) AS body",
            "posexplode_outer(records) AS (recordno, record)",
        )
        .filter("recordno IS NOT NULL OR reason IS NOT NULL")
        .selectExpr(
            "responseno", "recordno", *_build_select_exprs(fields), "reason", "body"
        )
    )
    return records_df.withColumn(
        "reason", F.coalesce("reason", F.when(F.isnull(null_if_empty("id")), "no_id"))
    )
