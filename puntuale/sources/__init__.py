"""Readers: stored Parquet tables, snapshot documents, timetable CSV and archives."""
