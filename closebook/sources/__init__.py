"""Data sources and sinks: Parquet tables, landing directories, external databases and the ledger store."""
