"""Shared utilities for corpus operators: array kernels, model fitting and task execution."""
