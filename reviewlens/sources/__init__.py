"""Sources: the Parquet tables, the tagged comment sheet and detector results."""
