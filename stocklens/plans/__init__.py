"""End-to-end jobs: each reads the ERP tables from a folder and returns one result."""
