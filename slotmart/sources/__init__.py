"""Reading tables and the call log; writing and publishing job outputs."""

from slotmart.sources.calls import CALL_ORDER, distinct_calls, read_calls
from slotmart.sources.store import OutputFolder, checkpoint_root, new_run_folder
from slotmart.sources.tables import read_db, read_table, table_path

__all__ = [
    "CALL_ORDER",
    "OutputFolder",
    "checkpoint_root",
    "distinct_calls",
    "new_run_folder",
    "read_calls",
    "read_db",
    "read_table",
    "table_path",
]
