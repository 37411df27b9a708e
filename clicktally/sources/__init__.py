"""Reading inputs (line tables, text folders, the message feed) and writing text reports."""

from clicktally.sources.tables import read_table, scratch_dir
from clicktally.sources.textfiles import read_lines, read_text_lines
from clicktally.sources.reports import write_ordered_report, write_report, write_table

__all__ = [
    "read_lines",
    "read_table",
    "read_text_lines",
    "scratch_dir",
    "write_ordered_report",
    "write_report",
    "write_table",
]
