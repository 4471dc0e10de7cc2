"""Exceptions that abort a pipeline run."""


class QualityError(ValueError):
    """Raised when a layer fails a data quality check. Retrying on the same data will not help.

    If the message cannot list every violation, ``details_path`` points to a Parquet directory
    with the full list.
    """

    def __init__(
        self,
        layer: str,
        check: str,
        column: str | None,
        observed: int,
        problem: str,
        details_path: str | None = None,
    ):
        super().__init__(layer, check, column, observed, problem, details_path)
        self.layer = layer
        self.check = check
        self.column = column
        self.observed = observed
        self.problem = problem
        self.details_path = details_path

    def __str__(self) -> str:
        details = (
            f". All are listed in {self.details_path}" if self.details_path else ""
        )
        return f"{self.layer} fails the {self.check} check: {self.problem}{details}"

    def facts(self) -> dict[str, str | int | None]:
        """Return the failure details as a dict for logging or alerting."""
        return {
            name: getattr(self, name)
            for name in ("layer", "check", "column", "observed")
        }


class IncompleteLayerError(RuntimeError):
    """Raised when a layer is missing or its write did not complete."""
