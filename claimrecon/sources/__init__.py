"""Readers and writers: declared extract schemas, table loading, CSV, workbook and JDBC ingest, sinks."""
