"""Fixed scoring formulas used as stand-in models.

A scorer here is a function from a DataFrame to a Column, so an explanation or
assessment job can run against a formula or against a fitted pipeline's
prediction column alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _settled(linear: Column) -> Column:
    """Round a linear predictor to 1e-10 so that inputs whose terms sum to the same
    value score bit-for-bit alike; ranking ties then fall to the tie-break column."""
    return F.round(linear, 10)


def price_formula(liv_coef: float = 0.0004, intercept: float = 11.0, qual_coef: float = 0.1,
                  garage_coef: float = 0.05, garage_cap: float = 3.0):
    """exp(intercept + liv_coef * gr_liv_area + qual_coef * overall_qual
    + garage_coef * min(garage_cars, garage_cap)), a null input counting as 0."""

    def score(cols: dict[str, Column]) -> Column:
        liv = F.coalesce(cols["gr_liv_area"].cast("double"), F.lit(0.0))
        qual = F.coalesce(cols["overall_qual"].cast("double"), F.lit(0.0))
        cars = F.least(F.coalesce(cols["garage_cars"].cast("double"), F.lit(0.0)), F.lit(garage_cap))
        return F.exp(_settled(F.lit(intercept) + F.lit(liv_coef) * liv + F.lit(qual_coef) * qual + F.lit(garage_coef) * cars))

    score.inputs = ("gr_liv_area", "overall_qual", "garage_cars")
    return score


def second_price_formula():
    """exp(11.5 + 0.00045 gr_liv_area + 0.08 overall_qual), nulls as 0."""

    def score(cols: dict[str, Column]) -> Column:
        liv = F.coalesce(cols["gr_liv_area"].cast("double"), F.lit(0.0))
        qual = F.coalesce(cols["overall_qual"].cast("double"), F.lit(0.0))
        return F.exp(_settled(F.lit(11.5) + F.lit(0.00045) * liv + F.lit(0.08) * qual))

    score.inputs = ("gr_liv_area", "overall_qual")
    return score


def apply_scorer(df: DataFrame, scorer, out: str = "predicted", overrides: dict[str, Column] | None = None) -> DataFrame:
    """Add the scorer's value as a column; `overrides` replace inputs for scoring only."""
    cols = {c: F.col(c) for c in df.columns}
    if overrides:
        cols.update(overrides)
    return df.withColumn(out, scorer(cols))


def default_probability(int_rate: Column, dti: Column) -> Column:
    """Stand-in default score 1 / (1 + exp(-(-3 + 0.1 int_rate + 0.02 dti))); null when dti is null."""
    z = F.lit(-3.0) + F.lit(0.1) * int_rate + F.lit(0.02) * dti
    return F.when(dti.isNotNull() & int_rate.isNotNull(), F.lit(1.0) / (F.lit(1.0) + F.exp(-z)))


def stream_default_probability(df_cols: dict[str, Column]) -> Column:
    """Scoring formula for arriving loan records:
    z = -3 + 0.1 int_rate + 0.02 dti + 0.3 [term = 60] - 0.2 ln(annual_inc / 50000);
    null when dti, term_length or annual_inc is null or income is not positive."""
    ir, dti, term, inc = (df_cols[c] for c in ("int_rate", "dti", "term_length", "annual_inc"))
    z = (F.lit(-3.0) + F.lit(0.1) * ir + F.lit(0.02) * dti
         + F.lit(0.3) * (term == F.lit(60.0)).cast("double")
         - F.lit(0.2) * F.log(inc / F.lit(50000.0)))
    ok = dti.isNotNull() & term.isNotNull() & inc.isNotNull() & (inc > 0) & ir.isNotNull()
    return F.when(ok, F.lit(1.0) / (F.lit(1.0) + F.exp(-z)))
