"""End-to-end jobs that write to tables, and utilities to run, log and resume them."""
