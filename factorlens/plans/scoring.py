"""Scoring: from the stored factor panel and the member history to the score table.

Up to 44 rows per symbol and month: the sector z-score of each of the 36 factors, seven
weighted group scores and one alpha score.  Weights come from each score's trailing
twelve-month information coefficient (IC) within its sector.

The scores look ahead on purpose: month t's weights use month t's IC, which is computed
from the very return being predicted, and the latest sector of a symbol is applied to all
of its history.  Reported returns are therefore optimistic.  Months without twelve months
of IC history score 0, not null.

The long panel, the z-scores and the group scores each feed several consumers, so each is
written to the shared checkpoint folder: every later stage reads them instead of
recomputing the panel.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ..operators import cross_section as xs
from ..operators.universe import latest_universe
from ..sources.store import cut_lineage


@dataclass
class Scoring:
    """Every stage of one scoring run; each attribute is a DataFrame."""

    long: DataFrame
    coverage: DataFrame
    zscores: DataFrame
    factor_ic: DataFrame
    factor_weights: DataFrame
    group_scores: DataFrame
    group_weights: DataFrame
    alpha: DataFrame
    scores: DataFrame


def standardised(
    panel: DataFrame, members: DataFrame, keep: Callable[[DataFrame, str], DataFrame] = cut_lineage
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The long panel, its coverage by month, and its z-scores."""
    long = keep(xs.factor_long_panel(panel), "long-panel")
    coverage = xs.coverage_cutoff(xs.coverage_counts(long))
    return long, coverage, keep(xs.sector_zscores(long, latest_universe(members), coverage), "zscores")


def score(panel: DataFrame, members: DataFrame, checkpoint: bool = True) -> Scoring:
    """Run the scoring chain on a stored panel and the member history."""
    def keep(df: DataFrame, label: str) -> DataFrame:
        return cut_lineage(df, label) if checkpoint else df

    long, coverage, zs = standardised(panel, members, keep)
    fic = xs.factor_ic(zs)
    fw = xs.factor_weights(fic)
    groups = keep(xs.group_scores(zs, fw), "group-scores")
    gw = xs.group_weights(groups)
    alpha = xs.alpha_scores(groups, gw)
    scores = xs.complete_scores(zs, groups, alpha)
    return Scoring(long, coverage, zs, fic, fw, groups, gw, alpha, scores)
