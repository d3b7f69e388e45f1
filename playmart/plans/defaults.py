"""Default query settings. Timestamps are fixed so that runs are reproducible."""

from datetime import datetime

from pyspark.sql import SparkSession

from playmart.session import new_scratch_path

# Logical run time, used for load timestamps, snapshot epochs and freshness checks.
RUN_TIME = datetime(2025, 2, 3)
# End timestamp for chart periods.
AS_OF = datetime(2025, 2, 1)
# Models are trained on plays before this timestamp and evaluated on the rest.
TRAINING_CUTOFF = datetime(2025, 1, 1)
SEED = 42


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, or a new path in the cluster's shared scratch directory."""
    return output_dir or new_scratch_path(spark, "output")
