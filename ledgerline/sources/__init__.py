"""Table schemas, catalog access, and file and database readers and writers."""

from ledgerline.sources.tables import SCHEMAS, Warehouse, job_dir, read_table, work_root

__all__ = ["SCHEMAS", "Warehouse", "job_dir", "read_table", "work_root"]
