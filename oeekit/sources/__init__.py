"""Readers: stored tables, raw CSV report lines, workbook cells and `.xlsx` files."""
