"""Name preparation as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One non-space character followed by the rest of its word; (?U) makes \S and
# \s follow Unicode white space, like Python's str.split().
_WORD_HEAD = r"(?U)(\S)\S*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def joined_name(surnames: Column | str, given_names: Column | str) -> Column:
    """Surnames, one space, given names; NULL parts skipped, '' if both are NULL."""
    return F.concat_ws(" ", _col(surnames), _col(given_names))


def filled_full_name(
    full_name: Column | str, surnames: Column | str, given_names: Column | str
) -> Column:
    """The supplied full name unless NULL or '', else the joined parts, else NULL."""
    return F.coalesce(
        F.nullif(_col(full_name), F.lit("")),
        F.nullif(joined_name(surnames, given_names), F.lit("")),
    )


def initials(name: Column | str) -> Column:
    """Upper-cased first character of each whitespace-separated word.

    NULL or '' gives NULL; a name of only white space gives ''.
    """
    heads = F.regexp_extract_all(F.nullif(_col(name), F.lit("")), F.lit(_WORD_HEAD), 1)
    return F.upper(F.array_join(heads, ""))


def username(name: Column | str) -> Column:
    """Lower-cased name with every space replaced by an underscore."""
    return F.replace(F.lower(_col(name)), F.lit(" "), F.lit("_"))
