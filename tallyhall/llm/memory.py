"""Memory of Python workers, which Spark keeps and uses again for other work."""

from __future__ import annotations

import ctypes


def return_memory() -> None:
    """Return what this worker freed to the system, where the C library can; otherwise it stays with the worker."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)
