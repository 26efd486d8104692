"""Data sources and sinks: the export, the warehouse, dumps and the source database."""
