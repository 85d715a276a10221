"""Display labels for dashboard figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shown in place of the peak hour when there is none (U+2014 EM DASH).
NO_HOUR = "—"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def comma_grouped(c: Column | str) -> Column:
    """Round half to even to a whole number and group thousands with ',' (e.g. '12,138,250')."""
    return F.format_number(_col(c), 0)


def dot_grouped(c: Column | str) -> Column:
    """Truncate to a whole number and group thousands with '.' (e.g. '1.234.567')."""
    return F.translate(F.format_number(_col(c).cast("long"), 0), ",", ".")


def hour_label(c: Column | str) -> Column:
    """Unpadded hour followed by ':00' ('7:00', '0:00'), or an em dash when the hour is null."""
    return F.coalesce(F.concat(_col(c).cast("string"), F.lit(":00")), F.lit(NO_HOUR))
