"""Data sources and sinks: tables, stores, raw text and message feeds."""
