"""Text expressions.  All are native Column expressions and stay inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(c: Column) -> Column:
    """Remove white space (any ``\\s``) at both ends; ``trim`` only removes spaces."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def match_key(c: Column) -> Column:
    """Comparison key that ignores case and surrounding white space."""
    return F.lower(strip(c))


def join_present(sep: str, *cols: Column) -> Column:
    """Join the non-NULL parts with ``sep`` (NULL parts are skipped, never printed)."""
    return F.concat_ws(sep, *cols)


def capitalised(c: Column) -> Column:
    """First character upper case, the rest lower case."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def initcap_words(c: Column) -> Column:
    """Capitalise every run of letters and digits, as a word starts after any
    other character (``o'neil-smith`` gives ``O'Neil-Smith``); Spark's
    ``initcap`` only starts words after spaces."""
    runs = F.regexp_extract_all(c, F.lit(r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"), 1)
    return F.when(c.isNotNull(), F.array_join(F.transform(runs, lambda x: capitalised(x)), ""))


def list_items(c: Column, sep: str = ",") -> Column:
    """Items of a delimited list, trimmed, with empty items dropped, in written order."""
    parts = F.split(c, F.lit(sep.replace("\\", "\\\\").replace("|", "\\|").replace(".", "\\.")), -1)
    return F.filter(F.transform(parts, lambda x: strip(x)), lambda x: x != "")


def truncate(c: Column, n: int) -> Column:
    """Cast to a bounded text type by cutting to ``n`` characters."""
    return F.substring(c, 1, n)
