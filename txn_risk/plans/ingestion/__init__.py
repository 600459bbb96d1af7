"""Transaction ingestion and publishing: CSV exports, validation and topics."""
