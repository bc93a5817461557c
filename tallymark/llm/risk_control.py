"""Calibrate cutoffs for rejection rules with a guaranteed bound on the false rejection rate.

Each rule checks one *signal*, an integer percentage, and rejects a document whose signal exceeds
the rule's cutoff. The rules are fixed in advance, so all labelled documents serve as a holdout set.

Within each stratum, a cutoff shared by a subset of the rules is lowered from 100 while an exact
binomial test shows that the subset rejects less than the allowed fraction of good documents.
Fixed-sequence testing needs no multiple-testing correction; the error probability is split across
strata and subsets with a Bonferroni correction (Angelopoulos et al., "Learn then test", 2021).
Every subset is tested, since a rule may not suit a stratum at all, and the one with the most net
rejections (bad minus good) is selected. Raising a cutoff never rejects more documents, so each
selected rule's cutoff is then raised to the value that best separates good from bad.
"""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, col, posexplode

from tallymark.llm.tasks import Columns, map_groups

# No signal exceeds this cutoff, so it disables a rule.
NO_CUTOFF = 100

# A subset's share of the error probability is multiplied by this factor for each omitted rule.
_MISSING_RULE_FRACTION = 1 / 16


@dataclass(frozen=True)
class RiskGuarantee:
    """Bound the false rejection rate of all strata by ``max_rejection`` at this ``confidence``."""

    max_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self):
        if not (0 < self.max_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError("the share and the confidence must lie between 0 and 1")

    def errors(self, n_strata: int, n_rules: int) -> dict[tuple[int, ...], float]:
        """Return the per-stratum significance level of each rule subset, largest subset first."""
        sizes = range(n_rules, 0, -1)
        subsets = [
            subset for size in sizes for subset in combinations(range(n_rules), size)
        ]
        weights = [
            _MISSING_RULE_FRACTION ** (n_rules - len(subset)) for subset in subsets
        ]
        base_alpha = (1 - self.confidence) / max(n_strata, 1) / sum(weights)
        return {subset: base_alpha * weight for subset, weight in zip(subsets, weights)}

    def least_labels(self, n_strata: int, n_rules: int) -> int:
        """Return the minimum number of good documents a stratum needs for any cutoff to pass."""
        alpha = max(self.errors(n_strata, n_rules).values())
        return math.ceil(math.log(alpha) / math.log1p(-self.max_rejection))


def calibrate(
    holdout: DataFrame, guarantee: RiskGuarantee, n_strata: int, n_rules: int
) -> DataFrame:
    """Compute ``stratum, cutoffs`` from labelled rows of ``stratum, signals, is_good``.

    ``n_strata`` must be at least the number of strata. Each stratum is aggregated into fixed-size
    histograms.
    """
    alphas = guarantee.errors(n_strata, n_rules)
    subsets = list(alphas)
    max_signals = [
        array_max(array(*[col("signals")[rule] for rule in subset]))
        for subset in subsets
    ]
    exploded = holdout.select(
        "*", posexplode(array(*max_signals)).alias("team", "percent")
    )
    histograms = exploded.groupBy("stratum", "is_good", "team", "percent").count()

    def select_cutoffs(bins: pa.Table) -> Columns:
        indices = [
            bins[name].to_numpy().astype(int) for name in ("is_good", "team", "percent")
        ]
        counts = np.zeros((2, len(subsets), NO_CUTOFF + 1), int)
        counts[*indices] = bins["count"].to_numpy()
        bad_rejected, good_rejected = counts.sum(axis=2, keepdims=True) - counts.cumsum(
            axis=2
        )
        p_values = binomial_cdf(
            good_rejected, counts[1, 0].sum(), guarantee.max_rejection
        )
        # Lowering a cutoff never reduces false rejections, so the failing cutoffs are the lowest.
        min_cutoffs = (
            (p_values.T > list(alphas.values())).sum(axis=0).clip(max=NO_CUTOFF)
        )
        gains = bad_rejected - good_rejected
        best_index = max(
            range(len(subsets)), key=lambda i: gains[i, min_cutoffs[i] :].max()
        )
        cutoffs = [NO_CUTOFF] * n_rules
        for rule in subsets[best_index]:
            rule_gains = gains[subsets.index((rule,))]
            cutoffs[rule] = min_cutoffs[best_index] + _select_max_margin_cutoff(
                rule_gains[min_cutoffs[best_index] :]
            )
        return {"stratum": bins["stratum"][:1], "cutoffs": [cutoffs]}

    stratum_type = holdout.schema["stratum"].dataType.simpleString()
    return map_groups(
        histograms,
        "stratum",
        select_cutoffs,
        f"stratum {stratum_type}, cutoffs array<int>",
    )


def binomial_cdf(successes: np.ndarray, trials: int, p: float) -> np.ndarray:
    """Return the exact binomial probability ``P(X <= k)`` for each ``k`` in ``successes``."""
    # Terms more than 40 standard deviations from the mean underflow a double.
    mean = trials * p
    radius = 40 * math.sqrt(trials * p * (1 - p)) + 400
    lower = max(int(mean - radius), 0)
    upper = min(int(mean + radius), trials)
    counts = np.arange(lower, upper)
    log_ratios = np.log((trials - counts) / (counts + 1) * p / (1 - p))
    log_terms = np.concatenate([[0], np.cumsum(log_ratios)])
    cum_sums = np.concatenate([[0], np.cumsum(np.exp(log_terms - log_terms.max()))])
    return cum_sums[np.clip(successes - lower + 1, 0, len(cum_sums) - 1)] / cum_sums[-1]


def _select_max_margin_cutoff(gains: np.ndarray) -> int:
    """Return the middle cutoff among those with the highest gain, to maximize the margin."""
    best_cutoffs = np.flatnonzero(gains == gains.max())
    return best_cutoffs[len(best_cutoffs) // 2]
