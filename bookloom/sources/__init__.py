"""Readers and writers: stored tables, job outputs, XLSX uploads, the column mapping and the CSV extract."""
