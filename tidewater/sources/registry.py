"""The source registry: one row per source feed, rebuilt from the source specs.

The registry is configuration (a handful of rows, one per feed), so the bronze
job reads it on the driver to decide which files to load and how.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators.audit import RunStamp
from tidewater.operators.keys import surrogate_key

REQUIRED_SPEC_COLUMNS = [
    "source_name",
    "source_file_name",
    "file_extension",
    "destination_schema",
    "destination_table",
    "field_terminator",
    "row_terminator",
]

# Registry defaults applied where a spec leaves a value NULL.
DEFAULT_FIRST_ROW = 2
DEFAULT_LOAD_TYPE = "FULL"
DEFAULT_HEADER_PRESENT = True
DEFAULT_ACTIVE = True


def source_registry(specs: DataFrame, stamp: RunStamp) -> DataFrame:
    """Registry rows: the spec columns with defaults filled, a ``source_id`` 1..n, creation time and user.

    A spec missing one of the required values fails the job when it runs.
    """
    checked = []
    for f in schemas.SOURCE_SPECS.fields:
        c = F.col(f.name)
        if f.name in REQUIRED_SPEC_COLUMNS:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"source_registry: NULL {f.name} in a source spec"))).otherwise(c)
        elif f.name == "first_row":
            c = F.coalesce(c, F.lit(DEFAULT_FIRST_ROW))
        elif f.name == "load_type":
            c = F.coalesce(c, F.lit(DEFAULT_LOAD_TYPE))
        elif f.name == "is_header_present":
            c = F.coalesce(c, F.lit(DEFAULT_HEADER_PRESENT))
        elif f.name == "is_active":
            c = F.coalesce(c, F.lit(DEFAULT_ACTIVE))
        checked.append(c.cast(f.dataType).alias(f.name))
    keyed = surrogate_key(specs.select(*checked), "source_id", key_type="int")
    return keyed.select(
        *[F.col(f.name) for f in schemas.SOURCE_METADATA.fields if f.name not in ("created_date", "created_by")],
        stamp.column().alias("created_date"),
        F.current_user().alias("created_by"),
    )
