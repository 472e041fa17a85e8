"""Compositions of operators into the warehouse's jobs and reports."""
