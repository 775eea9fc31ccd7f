"""Reading raw extracts and storing models."""

from erpflow.sources.raw import (
    RAW_KEYS,
    RAW_SCHEMAS,
    SourceSchemaError,
    load_sources,
    read_source,
    source_validation_report,
)
from erpflow.sources.store import job_dir, read_model, work_dir, write_model

__all__ = [
    "RAW_KEYS",
    "RAW_SCHEMAS",
    "SourceSchemaError",
    "job_dir",
    "load_sources",
    "read_model",
    "read_source",
    "source_validation_report",
    "work_dir",
    "write_model",
]
