"""Flags, labels and ids that identify a lead's source systems."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.functions.text import ColumnOrName, as_column, null_if_empty
from leadflow.rules import BOTH, CRM, ERP, ERP_ID_PREFIX


def is_true(flag: ColumnOrName) -> Column:
    """Check for boolean true or the case-insensitive string ``true``; ``1``, ``yes`` and null are false."""
    return F.lower(as_column(flag).cast("string")).eqNullSafe("true")


def source_label(in_crm: ColumnOrName, in_erp: ColumnOrName) -> Column:
    """Derive the source label from the CRM and ERP flags; null if neither is set."""
    in_crm = as_column(in_crm)
    in_erp = as_column(in_erp)
    return F.when(in_crm & in_erp, BOTH).when(in_crm, CRM).when(in_erp, ERP)


def source_rank(label: ColumnOrName) -> Column:
    """Return the source priority for deduplicating leads: both sources, then CRM, then anything else."""
    label = as_column(label)
    return F.when(label == BOTH, 0).when(label == CRM, 1).otherwise(2)


def source_id(crm_id: ColumnOrName, customer_id: ColumnOrName) -> Column:
    """Return the CRM id, falling back to the prefixed customer id; an empty id and customer 0 count as missing."""
    erp_id = F.concat(
        F.lit(ERP_ID_PREFIX), F.nullif(customer_id, F.lit(0)).cast("string")
    )
    return F.coalesce(null_if_empty(crm_id), erp_id)


def is_label_mismatch(label: ColumnOrName, expected: ColumnOrName) -> Column:
    """Return true if ``label`` does not contain ``expected``, ignoring case; null if ``expected`` is null."""
    return ~F.contains(F.lower(F.coalesce(label, F.lit(""))), F.lower(expected))
