"""School owner types. Counts use exact matches, while maps show every non-private school as municipal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Owner type values used in the statistics, and the default for sources without that column.
PRIVATE = "Enskild"
MUNICIPAL = "Kommunal"
UNKNOWN = "Unknown"


def is_private() -> Column:
    """Return whether ``owner_type`` equals ``PRIVATE``, using a null-safe comparison."""
    return F.col("owner_type").eqNullSafe(PRIVATE)


def is_municipal() -> Column:
    """Return whether ``owner_type`` equals ``MUNICIPAL``, using a null-safe comparison."""
    return F.col("owner_type").eqNullSafe(MUNICIPAL)


def owner_type_label() -> Column:
    """Return the owner type label shown in map popups."""
    return F.when(is_private(), "Private (Enskild)").otherwise("Municipal (Kommunal)")
