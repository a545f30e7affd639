"""Incremental and streaming maintenance of the clean claims."""
