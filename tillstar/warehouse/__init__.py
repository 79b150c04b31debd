"""The star-schema warehouse: its tables, insert-only loads, audits and published KPIs."""
