"""Stage 1: ingest raw CSV files into a cleaned table with constraints, and export it to Avro."""
