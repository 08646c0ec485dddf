"""SQL expressions that parse strings without failing the job on malformed input."""

from stakefile.functions.sql import TOTAL_TYPE


def try_parse_integer(text: str) -> str:
    """Parse ASCII digits with an optional minus sign as a bigint. Invalid input yields null."""
    return (
        rf"CASE WHEN {text} RLIKE r'\A-?[0-9]+\z' THEN try_cast({text} AS bigint) END"
    )


def try_parse_amount(text: str) -> str:
    """Parse a plain number with up to two decimals as an amount. Invalid input yields null."""
    pattern = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"
    return (
        f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({text} AS {TOTAL_TYPE}) END"
    )


def sum_valid_amounts(texts: str) -> str:
    """Sum the valid amounts in an array of strings. Overflow yields null."""
    merge_expr = (
        f"try_cast(so_far + coalesce({try_parse_amount('amount')}, 0) AS {TOTAL_TYPE})"
    )
    return (
        f"aggregate({texts}, CAST(0 AS {TOTAL_TYPE}), (so_far, amount) -> {merge_expr})"
    )


def try_parse_date(text: str) -> str:
    """Parse a calendar date in yyyy-MM-dd format. Invalid input yields null."""
    pattern = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
    return f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({text} AS date) END"


def phone_prefix(msisdn: str) -> str:
    """Extract the reported dialling code: the first three characters, without validation."""
    return f"left({msisdn}, 3)"
