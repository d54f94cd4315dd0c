"""Table schemas and readers, report and keyed-table writers, and the shared
work folder for job outputs."""
