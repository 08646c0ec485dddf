"""Pre-filing data quality checks on the warehouse and audits of filed reports."""
