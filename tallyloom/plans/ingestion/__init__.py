"""Ingestion jobs for zipped booking exports, file library mirroring and table-to-table copies."""
