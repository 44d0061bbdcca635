"""Data quality audits that find and explain dropped, duplicated, invalid or late rows in the sources and reports."""
