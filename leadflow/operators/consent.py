"""Do-not-call consent: current status and point-in-time lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.times import crm_instant
from leadflow.operators.conform import union_by_name, filter_not_null, with_email_key
from leadflow.operators.dedup import count_keys, last_per_key
from leadflow.operators.joins import broadcast_if_small, lookup_join, tiled_join
from leadflow.operators.ordered import SKEW_THRESHOLD_ROWS, carry_forward
from leadflow.operators.profile import PERSON_ID_COL, person_email_keys
from leadflow.sources.tables import Tables
from leadflow.workspace import checkpoint, checkpoint_with_metrics

# Up to this count, an email's consent records are always replicated to every person with that email.
MAX_COPIED_CHOICES = 16


def get_consent_records(contacts: DataFrame) -> DataFrame:
    """Return normalized ``email``, ``donotcall``, ``decided_at`` and ``seq`` for contacts with a non-null flag."""
    return with_email_key(contacts.filter("donotcall IS NOT NULL")).select(
        "email", "donotcall", crm_instant().alias("decided_at"), "seq"
    )


def consent_register(contacts: DataFrame) -> DataFrame:
    """Return the latest consent record per email, with ``ever_opted_out``. Null timestamps rank lowest."""
    return last_per_key(
        get_consent_records(contacts),
        "email",
        ["decided_at", "seq"],
        ever_opted_out=F.bool_or("donotcall"),
    )


def opted_out_emails(contacts: DataFrame) -> DataFrame:
    """Return the distinct normalized emails with at least one opt-out."""
    return with_email_key(contacts.filter("donotcall")).select("email").distinct()


def get_person_consent_flags(tables: Tables) -> DataFrame:
    """For each ``personid`` with an email, flag whether any of its emails is ``in_crm`` or ``opted_out``."""
    crm = (
        with_email_key(tables["crm_contacts"])
        .groupBy("email")
        .agg(F.expr("bool_or(donotcall) IS TRUE AS refused"))
    )
    return (
        lookup_join(with_email_key(tables["erp_emails"], "emailaddress"), crm, "email")
        .groupBy(F.col(PERSON_ID_COL).alias("personid"))
        .agg(
            F.expr("count(refused) > 0 AS in_crm"),
            F.expr("bool_or(refused) IS TRUE AS opted_out"),
        )
    )


def orders_with_consent(
    tables: Tables,
    crowded_rows: int = SKEW_THRESHOLD_ROWS,
    max_copied: int = MAX_COPIED_CHOICES,
) -> DataFrame:
    """Return each dated order with the customer's ``donotcall`` flag as of the order date, or null if unknown.

    The as-of join unions orders and consent records into one timeline per person and forward-fills consent.
    Orders that predate all consent records, or whose customer has none, bypass the join.
    """
    timestamped = filter_not_null(
        get_consent_records(tables["crm_contacts"]), "decided_at"
    )
    choices, consent_metrics = checkpoint_with_metrics(
        timestamped.selectExpr("email", "struct(decided_at, seq, donotcall) AS choice"),
        first_day=F.expr("zeroifnull(unix_date(to_date(min(choice.decided_at))))"),
    )
    person_emails, size_metrics = checkpoint_with_metrics(
        lookup_join(
            person_email_keys(tables["erp_emails"]),
            count_keys(choices, "email"),
            "email",
            "inner",
        ).selectExpr(f"{PERSON_ID_COL} AS personid", "email", "occurrences AS choices"),
        bytes=F.expr("zeroifnull(sum(32 + octet_length(email)))"),
    )
    person_emails = broadcast_if_small(person_emails, size_metrics["bytes"])
    accounts = (
        tables["erp_customers"]
        .join(person_emails, "personid", "left_semi")
        .select("customerid", "personid")
    )
    predates_consent = (
        F.unix_date(F.to_date("orderdate")) < consent_metrics["first_day"]
    )
    orders = tables["erp_orders"].filter(~predates_consent)

    matched_orders = checkpoint(orders.join(accounts, "customerid"))
    person_consent = checkpoint(
        _get_person_consent_records(
            person_emails, choices, matched_orders, crowded_rows, max_copied
        )
    )
    enriched_orders = _as_of_join(
        union_by_name(matched_orders, person_consent), "personid", crowded_rows
    )
    return union_by_name(
        enriched_orders.selectExpr(*orders.columns, "choice.donotcall"),
        orders.join(accounts, "customerid", "left_anti"),
        tables["erp_orders"].filter(predates_consent),
    )


def _get_person_consent_records(
    holders: DataFrame,
    choices: DataFrame,
    orders: DataFrame,
    crowded_rows: int,
    max_copied: int,
) -> DataFrame:
    """Return (``personid``, ``choice``) rows for the consent records that may apply to each person's orders.

    An email's consent records are either replicated to the person or looked up by an as-of join on the
    person's distinct order times. Above ``max_copied`` records, each person-email pair uses whichever
    produces fewer rows, which limits join fan-out from placeholder emails and large accounts.
    """
    hot_email_persons = holders.filter(f"choices > {max_copied}").select("personid")
    order_times = (
        orders.join(hot_email_persons, "personid", "left_semi")
        .select("personid", "orderdate")
        .distinct()
    )
    use_lookup = F.expr(f"choices > {max_copied} AND zeroifnull(occurrences) < choices")
    pairs, row_counts = checkpoint_with_metrics(
        lookup_join(holders, count_keys(order_times, "personid"), "personid"),
        visits=F.zeroifnull(F.sum(F.when(use_lookup, F.col("occurrences")))),
        copies=F.zeroifnull(F.sum(F.when(~use_lookup, F.col("choices")))),
    )
    replicated = tiled_join(
        [pairs.filter(~use_lookup), choices],
        "email",
        tile_rows=crowded_rows,
        at_most=row_counts["copies"],
    )
    replicated = replicated.select("personid", "choice")
    if not row_counts["visits"]:
        return replicated

    lookup_pairs = pairs.filter(use_lookup).select("personid", "email")
    probes = tiled_join(
        [order_times, lookup_pairs],
        "personid",
        tile_rows=crowded_rows,
        at_most=row_counts["visits"],
    )
    lookup_choices = lookup_join(
        choices, lookup_pairs.select("email").distinct(), "email", "left_semi"
    )
    timelines = checkpoint(
        union_by_name(probes.withColumn("salesorderid", F.lit(0)), lookup_choices)
    )
    matched = _as_of_join(timelines, "email", crowded_rows).filter("choice IS NOT NULL")
    return union_by_name(replicated, matched.select("personid", "choice").distinct())


def _as_of_join(timeline: DataFrame, key: str, crowded_rows: int) -> DataFrame:
    """Given a union of orders and consent records, return each order with its key's ``choice`` as of that time."""
    # On timestamp ties, consent records sort first because their order ID is null.
    order_by = [
        F.coalesce("orderdate", "choice.decided_at"),
        "salesorderid",
        "choice.seq",
    ]
    filled = carry_forward(timeline, key, order_by, "choice", "latest", crowded_rows)
    return (
        filled.filter("orderdate IS NOT NULL")
        .drop("choice")
        .withColumnRenamed("latest", "choice")
    )
