"""Column expressions shared by the operators."""

from tidewater.functions.digest import HIGH_DATE, as_text, digest, key_struct

__all__ = [
    "HIGH_DATE",
    "as_text",
    "digest",
    "key_struct",
]
