"""Scalar tail probabilities and quantiles for hypothesis tests and confidence intervals."""

import math

# Smaller p-values carry no useful extra information and are reported as 0.
MIN_P_VALUE = 1e-9

# Above this many degrees of freedom, a corrected normal approximation is more accurate.
_NORMAL_APPROX_DOF = 1e6


def two_sided_p_value(statistic: float, degrees: float = math.inf) -> float:
    """Return P(|T| >= |statistic|) for Student's t (standard normal if ``degrees`` is omitted)."""
    if math.isnan(statistic) or degrees <= 0:
        return math.nan
    t_squared = statistic * statistic
    if t_squared in (0, math.inf):
        return float(t_squared == 0)
    if degrees > _NORMAL_APPROX_DOF:
        z = (
            abs(statistic)
            * (1 - 0.25 / degrees)
            / math.sqrt(1 + 0.5 * t_squared / degrees)
        )
        return math.erfc(z / math.sqrt(2))
    odds = t_squared / degrees
    if t_squared < 3:
        return 1 - _incomplete_beta(0.5, degrees / 2, odds)
    return _incomplete_beta(degrees / 2, 0.5, 1 / odds)


def p_value(statistic: float, degrees: float = math.inf) -> float:
    """Return the two-sided p-value for a coefficient table, or 0 if below `MIN_P_VALUE`."""
    p = two_sided_p_value(statistic, degrees)
    return 0.0 if p < MIN_P_VALUE else p


def critical_value(level: float, degrees: float = math.inf) -> float:
    """Return the two-sided critical value for a confidence level, computed by bisection."""
    if not 0 < level < 1:
        raise ValueError("the confidence level must lie between 0 and 1")
    if degrees <= 0:
        return math.nan
    low, high = 0.0, 1.0
    while two_sided_p_value(high, degrees) > 1 - level:
        low, high = high, 2 * high
    while high - low > 1e-14 * high:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if two_sided_p_value(mid, degrees) > 1 - level else (low, mid)
        )
    return high


def _incomplete_beta(a: float, b: float, odds: float, n_terms: int = 200) -> float:
    """Compute regularised I_x(a, b) at x = odds / (1 + odds) by continued fraction DLMF 8.17.22."""
    x = odds / (1 + odds)
    fraction = 1.0
    for m in range(n_terms, -1, -1):
        fraction = (
            1 - (a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)) / fraction
        )
        if m:
            fraction = 1 + m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)) / fraction
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(-a * math.log1p(1 / odds) - b * math.log1p(odds) - log_beta) / (
        a * fraction
    )
