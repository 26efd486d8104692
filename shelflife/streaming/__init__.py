"""Streaming jobs that incrementally update warehouse metrics as export files arrive."""
