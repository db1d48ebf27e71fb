"""Severity buckets and the score cutoffs that define them."""

from dataclasses import dataclass, replace

from alertsift.functions.text import double

BUCKETS = ("Critical", "High", "Medium", "Low")

# Score quantiles used to derive each model's Critical, High and Medium cutoffs.
CUTOFF_QUANTILES = (0.995, 0.99, 0.97)
# Offset used to separate tied cutoffs.
CUTOFF_GAP = 1e-6


@dataclass(frozen=True)
class Ladder:
    """Minimum score for each bucket. Cutoffs may be tied or out of order; the most severe matching bucket is used."""

    critical: float
    high: float
    medium: float

    def bucket(self, score: str = "risk_score") -> str:
        """Map a score to its bucket. Null is Low, as is NaN, which Spark would otherwise sort above every number."""
        bucket_cutoffs = zip(BUCKETS, (self.critical, self.high, self.medium))
        when_clauses = " ".join(
            f"WHEN {score} >= {double(cutoff)} THEN '{name}'"
            for name, cutoff in bucket_cutoffs
        )
        return f"CASE WHEN isnan({score}) THEN 'Low' {when_clauses} ELSE 'Low' END"

    def raised_to(self, threshold: float | None) -> "Ladder":
        """Raise the Medium cutoff to at least the model's decision threshold, if there is one."""
        return (
            self
            if threshold is None
            else replace(self, medium=max(self.medium, threshold))
        )

    def separated(self) -> "Ladder":
        """Separate tied cutoffs by ``CUTOFF_GAP``. Quantiles can coincide when many scores are identical."""
        high = (
            self.high
            if self.high < self.critical
            else max(self.medium, self.critical - CUTOFF_GAP)
        )
        return Ladder(
            self.critical,
            high,
            self.medium if self.medium < high else max(0.0, high - CUTOFF_GAP),
        )


# Fixed presets for reports, online scoring, anomaly scoring and incremental batch scoring.
REPORT_CUTOFFS = Ladder(0.90, 0.70, 0.40)
ONLINE_CUTOFFS = Ladder(0.95, 0.85, 0.50)
ANOMALY_CUTOFFS = Ladder(0.95, 0.80, 0.50)
INCREMENTAL_CUTOFFS = Ladder(0.99, 0.90, 0.50)
