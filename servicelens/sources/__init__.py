"""Readers and writers: tables, line exports, scoring requests, models and reports."""
