"""SQL expressions for date and quarter arithmetic.

A quarter has two representations: its id, year * 100 + quarter, which reports show as `yyyyqt`,
and its index, year * 4 + quarter - 1, which numbers quarters consecutively.
"""


def quarter_index(date_expr: str) -> str:
    return f"(year({date_expr}) * 4 + quarter({date_expr}) - 1)"


def index_of_quarter(quarter: str) -> str:
    return f"int({quarter} div 100 * 4 + {quarter} % 100 - 1)"


def quarter_id(index: str) -> str:
    return f"int(({index}) div 4 * 100 + ({index}) % 4 + 1)"


def quarter_start(index: str) -> str:
    return f"make_date(int(({index}) div 4), ({index}) % 4 * 3 + 1, 1)"


def year_of_quarter(quarter: str) -> str:
    return f"int({quarter} div 100)"


def accident_year(year_month: str) -> str:
    """Extract the year as the first four digits of a yyyymm number, even if it has extra digits."""
    return f"int(substr(string({year_month}), 1, 4))"


def accident_quarter(year_month: str) -> str:
    """Convert a yyyymm number to a quarter id. Month 00 maps to quarter 1 and month 13 to quarter 5."""
    return (
        f"int({accident_year(year_month)} * 100 + ({year_month} % 100 - 1) div 3 + 1)"
    )


def year_length(date_expr: str) -> str:
    """Count the days until the same date next year; 29 February maps to 28 February."""
    return f"datediff(add_months({date_expr}, 12), {date_expr})"
