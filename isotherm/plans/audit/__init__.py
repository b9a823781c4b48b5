"""Audits of the data that the report's rules silently drop, duplicate or distort."""
