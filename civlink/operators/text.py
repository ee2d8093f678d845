"""Text aggregation operators: markup token counts and HTML list rendering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def markup_token_count(html: Column | str) -> Column:
    """Tokens starting with '<' when text is cut before every '<' and after every '>'.

    Every '<' starts exactly one such token, so this is the number of '<'
    characters; NULL or empty text gives 0.
    """
    h = F.coalesce(_col(html), F.lit(""))
    return (F.length(h) - F.length(F.replace(h, F.lit("<"), F.lit("")))).cast("long")


def count_markup_tokens(df: DataFrame, keys: Sequence[str], html: str) -> DataFrame:
    """Markup tokens per group of rows, summed map-side."""
    return df.groupBy(*keys).agg(F.sum(markup_token_count(html)).cast("long").alias("markup_tokens"))


def html_escape(text: Column | str) -> Column:
    """Replace '&' by '&amp;' first, then '<' by '&lt;' and '>' by '&gt;'."""
    t = F.replace(_col(text), F.lit("&"), F.lit("&amp;"))
    t = F.replace(t, F.lit("<"), F.lit("&lt;"))
    return F.replace(t, F.lit(">"), F.lit("&gt;"))


def html_list(df: DataFrame, keys: Sequence[str], order: str, text: str) -> DataFrame:
    """One '<ul>' string per group: a '<li>' per non-NULL text, in `order` order.

    Items are ordered by `order` (NULLs last), ties by text. The items of a
    group are gathered as (order, text) pairs and sorted inside the group; the
    result is one string per group, so the group is its natural unit.
    """
    item = F.when(
        F.col(text).isNotNull(),
        F.struct(
            F.col(order).isNull().alias("_null_last"),
            F.col(order).alias("_o"),
            F.col(text).alias("_t"),
            F.concat(F.lit("<li>"), html_escape(text), F.lit("</li>\n")).alias("_li"),
        ),
    )
    grouped = df.groupBy(*keys).agg(F.array_sort(F.collect_list(item)).alias("_items"))
    body = F.array_join(F.transform("_items", lambda x: x["_li"]), "")
    return grouped.select(*keys, F.concat(F.lit("<ul>\n"), body, F.lit("</ul>")).alias("html"))
