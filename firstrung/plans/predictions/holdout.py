"""Deterministic train/holdout split for postings."""

from pyspark.sql import Column
from pyspark.sql.functions import col

_HOLDOUT_MODULUS = 5


def is_training_job() -> Column:
    """Return whether a posting is in the 80% training split; never null.

    Splitting by job ID prevents duplicate postings from leaking between training and holdout sets.
    """
    return col("job_id").isNotNull() & (col("job_id") % _HOLDOUT_MODULUS != 0)
