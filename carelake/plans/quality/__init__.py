"""Data quality audits of the extracts as delivered, so that errors can be fixed at the source."""
