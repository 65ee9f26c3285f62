"""The Population Stability Index (PSI) of two histograms.

Both formulas read ``ref_counts`` and ``cur_counts``, the bin counts of the baseline and the
current data, and ``n_ref`` and ``n_cur``, their total row counts. The totals include rows
that fall outside every bin, so values outside the baseline's range raise the score. The score
is null if either histogram is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _sum_over_bins(proportion_sql: str, term_sql: str) -> Column:
    """Sum ``term_sql``, an expression in the bin proportions ``p`` and ``q``, over all bins.

    ``proportion_sql`` computes a proportion from the bin count ``c`` and the total ``{n}``.
    """
    return F.expr(f"""aggregate(
            zip_with(
                transform(ref_counts, c -> {proportion_sql.format(n="n_ref")}),
                transform(cur_counts, c -> {proportion_sql.format(n="n_cur")}),
                (p, q) -> {term_sql}),
            0D, (total, term) -> total + term)""")


def smoothed_psi(epsilon: float = 1e-6) -> Column:
    """Compute PSI with ``epsilon`` added to both proportions inside the logarithm."""
    return _sum_over_bins(
        "c / {n}", f"(p - q) * ln((p + {epsilon}D) / (q + {epsilon}D))"
    )


def floored_psi(floor: float = 1e-6) -> Column:
    """Compute PSI using ``floor`` as the proportion of each empty bin."""
    return _sum_over_bins(f"if(c = 0, {floor}D, c / {{n}})", "(p - q) * ln(p / q)")
