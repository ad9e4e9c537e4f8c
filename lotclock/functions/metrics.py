"""Regression metrics as aggregate expressions, so all can be computed per group in a single pass.

Each metric returns null for empty input and ignores rows with a null error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_pop, when


def error(prediction_col: str = "prediction", label_col: str = "days") -> Column:
    """Return the signed error per row; positive values are overpredictions."""
    return col(prediction_col) - col(label_col)


def mse(errors: Column) -> Column:
    """Return the mean squared error."""
    return avg(errors * errors)


def rmse(errors: Column) -> Column:
    """Return the root mean squared error."""
    return sqrt(mse(errors))


def mae(errors: Column) -> Column:
    """Return the mean absolute error."""
    return avg(F.abs(errors))


def r2(errors: Column, label_col: str = "days") -> Column:
    """Return the coefficient of determination (R-squared), or null if all labels are equal."""
    return when(
        F.min(label_col) < F.max(label_col),
        1 - try_divide(mse(errors), var_pop(label_col)),
    )


def regression_metrics(
    prediction_col: str = "prediction", label_col: str = "days"
) -> list[Column]:
    """Return the ``n_rows``, ``mse``, ``rmse``, ``mae`` and ``r2`` aggregate columns."""
    errors = error(prediction_col, label_col)
    return [
        count("*").alias("n_rows"),
        mse(errors).alias("mse"),
        rmse(errors).alias("rmse"),
        mae(errors).alias("mae"),
        r2(errors, label_col).alias("r2"),
    ]


def error_summary(errors: Column) -> list[Column]:
    """Return the ``bias`` (mean signed error), ``mae`` and ``rmse`` aggregate columns."""
    return [
        avg(errors).alias("bias"),
        mae(errors).alias("mae"),
        rmse(errors).alias("rmse"),
    ]
