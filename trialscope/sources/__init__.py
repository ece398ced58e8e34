"""Schemas, scans, page parsing and sinks."""

from trialscope.sources.files import (
    export_marts,
    publish,
    read_raw_csv,
    to_raw_text,
    write_raw_csv,
    write_table,
)
from trialscope.sources.schemas import (
    CONDITION_MAP_SCHEMA,
    PAGE_DDL,
    PAGE_FILES_SCHEMA,
    RAW_NAMES,
    RAW_SCHEMA,
)
from trialscope.sources.storage import ensure_checkpoint_dir, fresh_dir, shared_root
from trialscope.sources.tables import (
    read_condition_map,
    read_mapping_csv,
    read_page_files,
    read_trial_extract,
    table_path,
)

__all__ = [
    "CONDITION_MAP_SCHEMA",
    "PAGE_DDL",
    "PAGE_FILES_SCHEMA",
    "RAW_NAMES",
    "RAW_SCHEMA",
    "ensure_checkpoint_dir",
    "export_marts",
    "fresh_dir",
    "publish",
    "read_condition_map",
    "read_mapping_csv",
    "read_page_files",
    "read_raw_csv",
    "read_trial_extract",
    "shared_root",
    "table_path",
    "to_raw_text",
    "write_raw_csv",
    "write_table",
]
