"""Writers: alert folders, quarantine tables, topic stores and upserted tables."""
