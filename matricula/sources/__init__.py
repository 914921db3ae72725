"""Readers: staged sheet tables, stored tables and spreadsheet workbooks."""

from matricula.sources.tables import read_sheet, read_table, with_row_id

__all__ = ["read_sheet", "read_table", "with_row_id"]
