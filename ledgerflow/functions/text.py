"""Number formatting for report sentences.

``format_number`` rounds half to even, while the report rounds half up, so
values are rounded with ``round`` (half up) before formatting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_dollars(value: Column) -> Column:
    """'$1,234,567' rounded half up; negatives read '-$1,234'; NULL reads '$0'."""
    r = F.round(F.coalesce(value, F.lit(0)).cast("decimal(38,2)"), 0)
    sign = F.when(r < 0, F.lit("-$")).otherwise(F.lit("$"))
    return F.concat(sign, F.format_number(F.abs(r), 0))


def percent(share: Column) -> Column:
    """A share in percent as a decimal: as a double, 0.145 times 100 falls just short of 14.5."""
    return share.cast("decimal(28,12)") * 100


def whole_percent(share: Column) -> Column:
    """A share as a whole percentage, half up, without the sign: 0.375 gives '38'."""
    return F.round(percent(F.coalesce(share, F.lit(0.0))), 0).cast("bigint").cast("string")


def one_decimal_percent(share: Column) -> Column:
    """A share as a percentage with one decimal and a '%' sign: 0.1234 gives '12.3%'."""
    return F.concat(F.round(percent(share), 1).cast("decimal(28,1)").cast("string"), F.lit("%"))
