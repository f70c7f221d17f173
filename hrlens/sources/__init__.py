"""Sources (raw extracts) and sinks (stored tables)."""

from hrlens.sources.extracts import (
    ALL_EXTRACTS,
    APPLICATIONS,
    DEPARTMENTS,
    DIMENSIONS,
    EMPLOYEE_EVENTS,
    FACTS,
    JOBS,
    LOCATIONS,
    REQUISITIONS,
    SNAPSHOTS,
    STAGE_EVENTS,
    read_extract,
    read_extracts,
)
from hrlens.sources.store import TableStore

__all__ = [
    "ALL_EXTRACTS",
    "APPLICATIONS",
    "DEPARTMENTS",
    "DIMENSIONS",
    "EMPLOYEE_EVENTS",
    "FACTS",
    "JOBS",
    "LOCATIONS",
    "REQUISITIONS",
    "SNAPSHOTS",
    "STAGE_EVENTS",
    "TableStore",
    "read_extract",
    "read_extracts",
]
