"""Readers and writers: typed table scans, register CSV files and exports."""
