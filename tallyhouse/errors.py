"""Exceptions raised to abort a job."""

from collections.abc import Sequence


class QualityGateError(RuntimeError):
    """Raised when an enforced quality gate fails. ``problems`` lists each failed check with its metrics."""

    def __init__(self, gate: str, problems: Sequence[str]):
        super().__init__(f"{gate} failed: " + "; ".join(problems))
        self.gate = gate
        self.problems = list(problems)


class RefreshStageError(RuntimeError):
    """Raised when the nightly refresh fails at ``stage``. A rerun resumes from that stage."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"refresh stopped at stage '{stage}': {cause}")
        self.stage = stage
