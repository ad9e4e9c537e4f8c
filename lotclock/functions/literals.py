"""Format Python values as SQL literals.

Large expressions are built as SQL strings, which take one JVM call instead of one per operator.
These literals are lossless and safe for any value, regardless of the SQL parser configuration.
"""


def text_literal(value: str) -> str:
    """Return a SQL string literal, hex-encoded to avoid escaping."""
    return f"string(X'{value.encode().hex()}')"


def double_literal(value: float) -> str:
    """Return a SQL double literal. Supports infinity and NaN."""
    return f"double('{float(value)!r}')"
