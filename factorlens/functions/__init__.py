"""Column expressions: safe arithmetic, labels, formats and windowed statistics."""

from .exprs import (
    NOISE,
    age_text,
    clip_score,
    factor_labels,
    finite,
    growth,
    month_label,
    percent_text,
    rolling,
    running,
    safe_div,
    series,
    sign,
    utc_date,
    zero_noise,
)

__all__ = [
    "NOISE",
    "age_text",
    "clip_score",
    "factor_labels",
    "finite",
    "growth",
    "month_label",
    "percent_text",
    "rolling",
    "running",
    "safe_div",
    "series",
    "sign",
    "utc_date",
    "zero_noise",
]
