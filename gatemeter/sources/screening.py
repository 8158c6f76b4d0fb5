"""Result type for schema validation."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class ValidationResult(NamedTuple):
    """Accepted and rejected rows. Every input row is in exactly one of the two DataFrames."""

    accepted: DataFrame
    rejected: DataFrame

    def quarantine(self, path: str) -> DataFrame:
        """Write rejected rows to ``path`` for repair and return accepted rows. The path must not exist."""
        self.rejected.write.parquet(path)
        return self.accepted
