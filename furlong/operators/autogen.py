"""Automatic feature generation and selection.

Generation builds every candidate in one ``select``: pairwise arithmetic,
polynomial terms or unary transforms of the source columns.  Selection needs
only column-level statistics, computed in two aggregates over the table (means,
then centred co-moments of the mean-filled columns); the k-by-k result is small
and decided on the driver.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.functions.numeric import finite

# Aggregates computed in one pass; wider pools take more passes.
AGGREGATES_PER_PASS = 2000


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def arithmetic_pairs(cols: list[str]) -> dict[str, Column]:
    """``a_plus_b``, ``a_minus_b``, ``a_times_b``, ``a_div_b`` for each pair in order.

    A null operand gives null; a zero divisor or non-finite quotient gives null.
    """
    out: dict[str, Column] = {}
    for a, b in itertools.combinations(cols, 2):
        x, y = finite(_q(a)), finite(_q(b))
        out[f"{a}_plus_{b}"] = finite(x + y)
        out[f"{a}_minus_{b}"] = finite(x - y)
        out[f"{a}_times_{b}"] = finite(x * y)
        out[f"{a}_div_{b}"] = finite(F.try_divide(x, y))
    return out


def _power_name(col: str, p: int) -> str:
    return {1: col, 2: f"{col}_squared", 3: f"{col}_cubed"}.get(p, f"{col}^{p}")


def polynomial_terms(cols: list[str], degree: int = 2, interaction_only: bool = False) -> dict[str, Column]:
    """Monomials of degree 2 to ``degree`` with missing values taken as 0.

    Names: ``a_squared``, ``a_cubed``, ``a^4``, joined by ``_times_`` for
    products, in the usual graded order.
    """
    out: dict[str, Column] = {}
    filled = {c: F.coalesce(finite(_q(c)), F.lit(0.0)) for c in cols}
    for d in range(2, degree + 1):
        for combo in itertools.combinations_with_replacement(range(len(cols)), d):
            counts = {i: combo.count(i) for i in sorted(set(combo))}
            if interaction_only and any(v > 1 for v in counts.values()):
                continue
            name = "_times_".join(_power_name(cols[i], p) for i, p in counts.items())
            e = None
            for i, p in counts.items():
                term = filled[cols[i]] if p == 1 else F.pow(filled[cols[i]], F.lit(float(p)))
                e = term if e is None else e * term
            out[name] = e
    return out


def unary_transforms(cols: list[str]) -> dict[str, Column]:
    """Natural logarithm, sine and cosine of each column (log of x <= 0 is null)."""
    out: dict[str, Column] = {}
    for c in cols:
        v = finite(_q(c))
        out[f"NATURAL_LOGARITHM({c})"] = F.when(v > 0, F.ln(v))
        out[f"SINE({c})"] = F.sin(v)
        out[f"COSINE({c})"] = F.cos(v)
    return out


def _aggregate(df: DataFrame, columns: list) -> dict:
    """Global aggregates, AGGREGATES_PER_PASS at a time."""
    out = {}
    for at in range(0, len(columns), AGGREGATES_PER_PASS):
        out.update(df.agg(*columns[at:at + AGGREGATES_PER_PASS]).first().asDict())
    return out


def filled_statistics(df: DataFrame, cols: list[str]) -> tuple[dict, dict, dict]:
    """Population variance and pairwise Pearson r of the mean-filled columns.

    Non-finite values are missing and missing values take the column mean.
    Returns (variance by column, r by (a, b), mean by column); a column with no
    value has variance None; a constant column has r = 0 with every column.
    """
    vals = {c: finite(_q(c)) for c in cols}
    first = _aggregate(df, [F.count(F.lit(1)).alias("n"), *(
        f(vals[c]).alias(f"{k}{i}") for i, c in enumerate(cols) for k, f in (("m", F.avg), ("lo", F.min), ("hi", F.max)))])
    means = {c: first[f"m{i}"] for i, c in enumerate(cols)}
    n = first["n"]
    centred = {c: F.coalesce(vals[c] - F.lit(means[c]), F.lit(0.0)) if means[c] is not None
               else F.lit(0.0) for c in cols}
    aggs = [F.sum(centred[c] * centred[c]).alias(f"v{i}") for i, c in enumerate(cols)]
    pairs = list(itertools.combinations(range(len(cols)), 2))
    aggs += [F.sum(centred[cols[i]] * centred[cols[j]]).alias(f"c{i}_{j}") for i, j in pairs]
    second = _aggregate(df, aggs) if n else None
    var = {}
    for i, c in enumerate(cols):
        # a rounded mean leaves a constant column a tiny variance
        constant = first[f"lo{i}"] == first[f"hi{i}"]
        var[c] = None if means[c] is None or not n else 0.0 if constant else second[f"v{i}"] / n
    corr = {}
    for i, j in pairs:
        a, b = cols[i], cols[j]
        va, vb = var[a], var[b]
        if not va or not vb:
            r = 0.0
        else:
            r = (second[f"c{i}_{j}"] / n) / math.sqrt(va * vb)
            r = max(-1.0, min(1.0, r))
        corr[(a, b)] = corr[(b, a)] = r
    return var, corr, means


def select_features(df: DataFrame, pool: list[str], variance_threshold: float | None = 0.0,
                    correlation_threshold: float = 1.0) -> dict:
    """Variance filter, then the correlation filter in pool order.

    A column survives the variance filter when its filled population variance
    is above the threshold (no variance filter when the threshold is None).  Among survivors, a column is dropped when its
    |r| with any earlier survivor (dropped later or not) is above the
    correlation threshold.  Returns per-column variance, max |r| with earlier
    columns and the kept list.
    """
    var, corr, _ = filled_statistics(df, pool)
    if variance_threshold is None:
        after_var = list(pool)
    else:
        after_var = [c for c in pool if var[c] is not None and var[c] > variance_threshold]
    kept, max_r = [], {}
    for j, c in enumerate(after_var):
        earlier = after_var[:j]
        m = max((abs(corr[(e, c)]) for e in earlier), default=None)
        max_r[c] = m
        if m is None or m <= correlation_threshold:
            kept.append(c)
    return {"variance": var, "max_abs_corr_earlier": max_r, "kept": kept, "correlation": corr}


def generate(df: DataFrame, method: str, cols: list[str], degree: int = 2,
             interaction_only: bool = False) -> dict[str, Column]:
    if method == "arithmetic":
        return arithmetic_pairs(cols)
    if method == "polynomial":
        return polynomial_terms(cols, degree, interaction_only)
    if method == "featuretools":
        return unary_transforms(cols)
    raise ValueError(f"unknown generation method {method!r}")


def fit_auto_features(df: DataFrame, method: str, sources: list[str],
                      variance_threshold: float = 0.0, correlation_threshold: float = 1.0,
                      degree: int = 2, interaction_only: bool = False) -> list[str]:
    """Names of the generated features that survive selection.

    Sources compete in the pool for arithmetic and unary generation, not for
    polynomial terms.
    """
    missing = [c for c in sources if c not in df.columns]
    if missing:
        raise ValueError(f"source columns not found: {missing}")
    gen = generate(df, method, sources, degree, interaction_only)
    wide = df.select(*[_q(c) for c in sources], *[e.alias(n) for n, e in gen.items()])
    pool = (list(sources) if method != "polynomial" else []) + list(gen)
    result = select_features(wide, pool, variance_threshold, correlation_threshold)
    return sorted(c for c in result["kept"] if c in gen)


def apply_auto_features(df: DataFrame, method: str, sources: list[str], survivors: list[str],
                        degree: int = 2, interaction_only: bool = False) -> DataFrame:
    """Add only the surviving features; a survivor that cannot be computed is 0."""
    have = [c for c in sources if c in df.columns]
    gen = generate(df, method, have, degree, interaction_only) if have else {}
    exprs = {n: gen[n] if n in gen else F.lit(0.0) for n in survivors}
    return df.withColumns(exprs)
