"""Writers for text folders, dated CSV exports and quarantine tables."""

from iplens.sinks.files import (
    LOCATION_HEADER,
    MONTH_NAMES,
    dated_csv_name,
    read_location_csv,
    write_location_csv,
    write_numbers_as_text,
    write_table,
)

__all__ = [
    "LOCATION_HEADER",
    "MONTH_NAMES",
    "dated_csv_name",
    "read_location_csv",
    "write_location_csv",
    "write_numbers_as_text",
    "write_table",
]
