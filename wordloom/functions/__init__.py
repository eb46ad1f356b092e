"""Column expressions shared by the operators."""

from wordloom.functions.text import (
    body_terms,
    file_name,
    is_side_file,
    line_tokens,
    unix_day,
)
from wordloom.functions.numeric import presented

__all__ = [
    "body_terms",
    "file_name",
    "is_side_file",
    "line_tokens",
    "presented",
    "unix_day",
]
