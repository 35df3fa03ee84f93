"""Readers with declared schemas, format conversion, validated ingestion and output storage."""
