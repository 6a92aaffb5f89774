"""Split questions into training and holdout sets."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Return whether a row is in the holdout set. Splitting by question id keeps a question's rows in the same set."""
    return expr(f"question_id % {HOLDOUT_MODULUS} = 0")
