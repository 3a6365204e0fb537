"""Shared file system utilities: scratch space, atomic writes and small logs."""
