"""SQL fragments shared by the DuckDB statements of the analyses."""

from __future__ import annotations


def mean_to_cents_sql(amount: str) -> str:
    """Exact mean of ``amount`` rounded half up to cents, as integer arithmetic."""
    cents = f"CAST(SUM({amount} * 100) AS HUGEINT)"
    n = f"NULLIF(COUNT({amount}), 0)"
    return (
        f"CAST(CAST(SIGN({cents}) * ((2 * ABS({cents}) + {n}) // (2 * {n})) AS DECIMAL(18,0)) "
        f"* 0.01 AS DECIMAL(12,2))"
    )


def tokens_sql(product_ids: str) -> str:
    """Tokens of a product list: spaces removed, split on commas, empties dropped."""
    return f"list_filter(string_split(replace({product_ids}, ' ', ''), ','), lambda x: x <> '')"


def valid_coordinate_sql(text: str, limit: int) -> str:
    """True if ``text``, without spaces around it, is a plain decimal number from ``-limit`` to ``limit``."""
    number = f"regexp_full_match(trim({text}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')"
    return f"coalesce({number} AND abs(TRY_CAST(trim({text}) AS DECIMAL(38,10))) <= {limit}, FALSE)"
