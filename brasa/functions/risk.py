"""Risk class of a municipality-day from its summed fire radiative power."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brasa.schema import RISK_HIGH, RISK_HIGH_FROM, RISK_LOW, RISK_MEDIUM, RISK_MEDIUM_FROM


def risk_class(frp: str | Column = "FRP", medium_from: float = RISK_MEDIUM_FROM,
               high_from: float = RISK_HIGH_FROM) -> Column:
    """``Baixo`` below 100, ``Médio`` from 100, ``Alto`` from 500; NULL stays NULL."""
    f = F.col(frp) if isinstance(frp, str) else frp
    return (
        F.when(f < F.lit(medium_from), F.lit(RISK_LOW))
        .when(f < F.lit(high_from), F.lit(RISK_MEDIUM))
        .when(f >= F.lit(high_from), F.lit(RISK_HIGH))
    )
