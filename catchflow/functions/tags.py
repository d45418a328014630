"""Category tags derived from codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Six-digit customs code of fish meal and pellets unfit for human consumption.
FISHMEAL_HS6 = "230120"


def tag_domestic_foreign(zone: Column | str, flag: Column | str) -> Column:
    """'domestic' when the catch zone is the fleet's own country, else 'foreign'.

    This is plain equality, not null-safe: a missing zone or flag is foreign.
    """
    zone = F.col(zone) if isinstance(zone, str) else zone
    flag = F.col(flag) if isinstance(flag, str) else flag
    return F.when(zone == flag, F.lit("domestic")).otherwise(F.lit("foreign"))


def tag_fishmeal(hs6: Column | str, code: str = FISHMEAL_HS6) -> Column:
    """'fishmeal' for the fishmeal code, 'nonfishmeal' for any other code.

    A missing product code stays missing.
    """
    hs6 = F.col(hs6) if isinstance(hs6, str) else hs6
    return F.when(hs6 == code, F.lit("fishmeal")).when(hs6 != code, F.lit("nonfishmeal"))
