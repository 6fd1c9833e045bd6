"""Audit checks that validate a job's output, and the error they raise."""


class AuditError(RuntimeError):
    """An output table failed an audit check. It is left in place for inspection and must not be used."""


def require(condition: bool, message: str) -> None:
    """Raise `AuditError` unless the condition holds."""
    if not condition:
        raise AuditError(message)


def require_rows(table: str, actual: int, expected: int) -> None:
    """Raise `AuditError` unless a table has the expected row count."""
    require(actual == expected, f"{table} has {actual} rows instead of {expected}")
