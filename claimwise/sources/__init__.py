"""Input schemas, readers and sinks."""

from claimwise.sources.readers import Tables, read_all_strings_csv, read_table
from claimwise.sources.schemas import SCHEMAS
from claimwise.sources.writers import checkpoint_root, job_folder, write_csv, write_table

__all__ = [
    "SCHEMAS",
    "Tables",
    "checkpoint_root",
    "job_folder",
    "read_all_strings_csv",
    "read_table",
    "write_csv",
    "write_table",
]
