"""Phone masking for stored orders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_phone(tel: Column) -> Column:
    """First four characters followed by eight asterisks.

    The mask ignores the length of the number: 11 digits become 12 characters,
    and values of four characters or fewer stay fully visible. Null stays null.
    """
    return F.when(tel.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.substring(tel, 1, 4), F.lit("********"))
    )
