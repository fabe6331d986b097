"""SQL helpers for the DuckDB reference queries in each package's ``expected`` module.

The reference queries define expected results as directly as possible, ignoring performance, over views named after
the tables in a dataset folder. Tests compare the Spark queries against them. The library never runs them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from textwrap import dedent

from gridledger.sources.feeds import Feed


def statement(ctes: Mapping[str, str], query: str) -> str:
    """Prefix ``query`` with the CTEs it depends on. Each CTE may reference earlier ones."""
    required_ctes: dict[str, str] = {}
    for name, cte in reversed(list(ctes.items())):
        if re.search(rf"\b{name}\b", " ".join([query, *required_ctes.values()])):
            required_ctes[name] = cte
    clauses = ",\n".join(
        f"{name} AS ({dedent(cte)})" for name, cte in reversed(required_ctes.items())
    )
    return (
        f"WITH RECURSIVE {clauses}\n{dedent(query)}" if required_ctes else dedent(query)
    )


def union_feeds_sql(feeds: Iterable[Feed], build_query: Callable[[Feed], str]) -> str:
    return "\nUNION ALL ".join(f"({build_query(feed)})" for feed in feeds)


def number(expr: str) -> str:
    whitespace = r"[ \t\n\v\f\r]*"
    return rf"CASE WHEN regexp_full_match({expr}, '{whitespace}-?\d+(\.\d+)?([eE][-+]?\d+)?{whitespace}') THEN {expr}::DOUBLE END"


def parse_date_sql(expr: str) -> str:
    date_part = f"split_part({expr}, ' ', 1)"
    return rf"""(CASE WHEN regexp_matches({date_part}, '^0000|/0000$') THEN NULL
        WHEN regexp_full_match({date_part}, '\d{{4}}-\d\d-\d\d') THEN try_strptime({date_part}, '%Y-%m-%d')
        WHEN regexp_full_match({date_part}, '\d{{4}}/\d\d/\d\d') THEN try_strptime({date_part}, '%Y/%m/%d')
        WHEN regexp_full_match({date_part}, '\d\d?/\d\d?/\d{{4}}') THEN try_strptime({date_part}, '%m/%d/%Y') END)::DATE"""


def cast_decimal_sql(amount: str) -> str:
    return f"TRY_CAST(({amount})::VARCHAR AS DECIMAL(30, 15))"


def total(amount: str) -> str:
    """Return SQL for a sum rounded half up to three decimals, using decimal arithmetic when the amounts fit."""
    return f"IF(max(abs({amount})) < 1e12, round(sum({cast_decimal_sql(amount)}), 3)::DOUBLE, round(sum({amount}), 3))"


def rounded_difference_sql(minuend: str, subtrahend: str) -> str:
    return f"coalesce(round({cast_decimal_sql(minuend)} - {cast_decimal_sql(subtrahend)}, 3)::DOUBLE, {minuend} - {subtrahend})"


def record_text_sql(feed: Feed) -> str:
    return " || '|' || ".join(f"coalesce({name}, '')" for name in feed.columns)


def order_columns_desc_sql(feed: Feed) -> str:
    return ", ".join(f"{name} DESC NULLS LAST" for name in feed.schema.names)
