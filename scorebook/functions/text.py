"""Text extraction from variant documents, with the file format's null tokens."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Literal values that the match file format reads as NULL: the empty string,
# lower-case null, and the two characters backslash and n.
NULL_TOKENS = ("", "null", "\\n")


def null_if_tokens(col: Column) -> Column:
    """NULL when ``col`` equals one of the null tokens exactly, else ``col``."""
    return F.when(~col.isin(*NULL_TOKENS), col)


def variant_text(v: Column | str, path: str) -> Column:
    """The value at ``path`` rendered as text, with null tokens applied.

    Strings come back as they are, numbers by their digits; a missing path or a
    JSON null gives NULL.
    """
    return null_if_tokens(F.variant_get(v, path, "string"))


def variant_long(v: Column | str, path: str) -> Column:
    """The value at ``path`` as a bigint; a value that cannot be cast fails the job."""
    return F.variant_get(v, path, "bigint")


def capitalize_first(col: Column) -> Column:
    """First character upper case, the rest lower case (``FIELD`` -> ``Field``)."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(F.substring(col, 2, 1 << 30)))
