"""Readers and writers: table schemas, text files, CSV sheets and logs, band output files."""
