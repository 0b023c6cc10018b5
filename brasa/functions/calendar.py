"""Calendar features of a date."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_parts(date_col: str = "Data") -> dict[str, Column]:
    """Year, month, day of month and day of year (all 1-based)."""
    d = F.col(date_col)
    return {
        "Ano": F.year(d),
        "Mes": F.month(d),
        "Dia": F.dayofmonth(d),
        "DiaAno": F.dayofyear(d),
    }


def cyclical_encoding(month: str | Column = "Mes", day_of_year: str | Column = "DiaAno",
                      year_length: int = 365) -> dict[str, Column]:
    """Sine and cosine of month (period 12) and day of year (period 365, leap years too)."""
    m = F.col(month) if isinstance(month, str) else month
    d = F.col(day_of_year) if isinstance(day_of_year, str) else day_of_year
    tau = 2.0 * math.pi
    return {
        "Mes_sin": F.sin(F.lit(tau) * m / F.lit(12.0)),
        "Mes_cos": F.cos(F.lit(tau) * m / F.lit(12.0)),
        "DiaAno_sin": F.sin(F.lit(tau) * d / F.lit(float(year_length))),
        "DiaAno_cos": F.cos(F.lit(tau) * d / F.lit(float(year_length))),
    }
