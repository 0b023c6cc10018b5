"""DuckDB SQL stating the repaired detections and daily tables, used to check the jobs.

The statements are built from the typed-detection CTE; ``per_file`` adds
``source_file`` to every key, as the per-file jobs do.
"""

from __future__ import annotations

from brasa.plans.detections import TYPED_CTE_SQL

_COLS = ("row_id, source_file, line_no, DataHora, Data, Satelite, Pais, Estado, Municipio, "
         "Bioma, DiaSemChuva, Precipitacao, RiscoFogo, FRP, Latitude, Longitude")
_VALID = ("coalesce(Pais = 'Brasil' AND Bioma = 'Amazônia' AND DataHora IS NOT NULL "
          "AND Satelite IS NOT NULL AND DiaSemChuva >= 0 AND Precipitacao >= 0 "
          "AND RiscoFogo >= 0 AND FRP >= 0 AND Latitude IS NOT NULL "
          "AND Longitude IS NOT NULL, false)")
_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in [
    "DataHora", "Data", "Satelite", "Pais", "Estado", "Municipio", "Bioma", "DiaSemChuva",
    "Precipitacao", "RiscoFogo", "FRP", "Latitude", "Longitude"])
HAVERSINE_SQL = """2 * 6371 * asin(sqrt(least(1.0,
    pow(sin(radians(d.Latitude - r.Latitude) / 2), 2)
    + cos(radians(r.Latitude)) * cos(radians(d.Latitude))
      * pow(sin(radians(d.Longitude - r.Longitude) / 2), 2))))"""


def repair_ctes(per_file: bool = False, source_cte: str | None = None) -> str:
    """CTEs valid_rows, recips, cand, nearest, matched, repaired, det_off/literal/strict.

    ``source_cte`` (``name AS (...)``) replaces the landed lines read by the typing CTE.
    """
    typed_cte = TYPED_CTE_SQL
    if source_cte:
        name = source_cte.split()[0]
        typed_cte = typed_cte.replace("FROM hotspots", f"FROM {name}", 1).replace(
            "WITH ", f"WITH {source_cte},", 1)
    same_file = " AND r.source_file = d.source_file" if per_file else ""
    fill = ", ".join(
        f"CASE WHEN r.{m} = -999 THEN m.d_{m} ELSE r.{m} END AS {m}"
        for m in ["DiaSemChuva", "Precipitacao", "RiscoFogo", "FRP"])
    return typed_cte + f""",
valid_rows AS (SELECT * FROM typed_d WHERE valid),
recips AS (SELECT * FROM typed_d WHERE NOT valid),
cand AS (
  SELECT r.row_id AS recipient_row_id, d.row_id AS donor_row_id,
         d.source_file AS d_source_file, d.line_no AS d_line_no,
         d.DiaSemChuva AS d_DiaSemChuva, d.Precipitacao AS d_Precipitacao,
         d.RiscoFogo AS d_RiscoFogo, d.FRP AS d_FRP, {HAVERSINE_SQL} AS km
  FROM recips r JOIN valid_rows d
    ON r.Data = d.Data AND r.Municipio = d.Municipio{same_file}
  WHERE r.Latitude IS NOT NULL AND r.Longitude IS NOT NULL),
nearest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY recipient_row_id
                                 ORDER BY km, d_source_file, d_line_no) AS rn FROM cand)
  WHERE rn = 1),
matched AS (SELECT * FROM nearest WHERE km <= 5),
repaired AS (
  SELECT r.row_id, r.source_file, r.line_no, r.DataHora, r.Data, r.Satelite, r.Pais, r.Estado,
         r.Municipio, r.Bioma, {fill}, r.Latitude, r.Longitude,
         m.donor_row_id, m.km AS distance_km
  FROM recips r JOIN matched m ON r.row_id = m.recipient_row_id),
literal_rep AS (SELECT * FROM repaired WHERE {_COMPLETE}),
strict_rep AS (SELECT * FROM literal_rep WHERE {_VALID}),
det_off AS (SELECT {_COLS} FROM valid_rows),
det_literal AS (SELECT {_COLS} FROM valid_rows UNION ALL SELECT {_COLS} FROM literal_rep),
det_strict AS (SELECT {_COLS} FROM valid_rows UNION ALL SELECT {_COLS} FROM strict_rep)"""


def _exact_sum(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(38, 9))) AS DOUBLE)"


def _exact_mean(x: str) -> str:
    return f"({_exact_sum(x)} / count({x}))"


def rollup_sql(source: str, keys: list[str]) -> str:
    """The daily aggregation rule over a detection CTE, as one SELECT."""
    k = ", ".join(keys)
    notnull = " AND ".join(f"{c} IS NOT NULL" for c in keys + [
        "FRP", "RiscoFogo", "DiaSemChuva", "Precipitacao", "Latitude", "Longitude"])
    return f"""SELECT * FROM (
  SELECT {k}, coalesce({_exact_sum("FRP")}, 0) AS FRP,
         {_exact_mean("CASE WHEN RiscoFogo <> -999 THEN RiscoFogo END")} AS RiscoFogo,
         max(CASE WHEN DiaSemChuva <> -999 THEN DiaSemChuva END) AS DiaSemChuva,
         {_exact_mean("CASE WHEN Precipitacao <> -999 THEN Precipitacao END")} AS Precipitacao,
         {_exact_mean("Latitude")} AS Latitude, {_exact_mean("Longitude")} AS Longitude
  FROM {source} GROUP BY {k}) WHERE {notnull}"""


RISK_SQL = ("CASE WHEN FRP < 100 THEN 'Baixo' WHEN FRP < 500 THEN 'Médio' "
            "WHEN FRP >= 500 THEN 'Alto' END")


def daily_ctes(mode: str = "strict", per_file: bool = False,
               source_cte: str | None = None) -> str:
    """Repair CTEs plus ``daily`` (the daily table of a mode, with Categoria_Risco)."""
    keys = (["source_file"] if per_file else []) + ["Data", "Municipio"]
    return repair_ctes(per_file, source_cte) + f""",
daily_raw AS ({rollup_sql('det_' + mode, keys)}),
daily AS (SELECT *, {RISK_SQL} AS Categoria_Risco FROM daily_raw)"""


def feature_select(per_file: bool = False, lagged: bool = False) -> str:
    """SELECT of the 31 feature columns from the ``daily`` CTE."""
    part = "source_file, Municipio" if per_file else "Municipio"
    scope = "PARTITION BY source_file" if per_file else ""
    lead = "source_file, " if per_file else ""

    def frame(n: int) -> str:
        if lagged:
            return f"(PARTITION BY {part} ORDER BY Data ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
        return f"(PARTITION BY {part} ORDER BY Data ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"

    def norm(c: str) -> str:
        lo, hi = f"min({c}) OVER ({scope})", f"max({c}) OVER ({scope})"
        return f"CASE WHEN {hi} = {lo} THEN NULL ELSE ({c} - {lo}) / ({hi} - {lo}) END"

    return f"""SELECT {lead}Data, Municipio, FRP, RiscoFogo, DiaSemChuva, Precipitacao, Latitude,
  Longitude, Categoria_Risco,
  CAST(year(Data) AS INT) AS Ano, CAST(month(Data) AS INT) AS Mes,
  CAST(day(Data) AS INT) AS Dia, CAST(dayofyear(Data) AS INT) AS DiaAno,
  sin(2 * pi() * month(Data) / 12) AS Mes_sin, cos(2 * pi() * month(Data) / 12) AS Mes_cos,
  sin(2 * pi() * dayofyear(Data) / 365) AS DiaAno_sin,
  cos(2 * pi() * dayofyear(Data) / 365) AS DiaAno_cos,
  RiscoFogo * DiaSemChuva AS RiscoFogo_x_DiaSemChuva,
  RiscoFogo * RiscoFogo AS RiscoFogo_squared, DiaSemChuva * DiaSemChuva AS DiaSemChuva_squared,
  {norm('Latitude')} AS Latitude_norm, {norm('Longitude')} AS Longitude_norm,
  avg(RiscoFogo) OVER {frame(7)} AS RiscoFogo_media_movel_7,
  avg(Precipitacao) OVER {frame(7)} AS Precipitacao_media_movel_7,
  avg(DiaSemChuva) OVER {frame(14)} AS DiaSemChuva_media_movel_14,
  coalesce(stddev_samp(RiscoFogo) OVER {frame(7)}, 0) AS RiscoFogo_volatilidade_7,
  coalesce(stddev_samp(Precipitacao) OVER {frame(7)}, 0) AS Precipitacao_volatilidade_7,
  max(RiscoFogo) OVER {frame(14)} AS RiscoFogo_max_14,
  min(Precipitacao) OVER {frame(7)} AS Precipitacao_min_7,
  sum(Precipitacao) OVER {frame(7)} AS Precipitacao_acumulada_7,
  sum(Precipitacao) OVER {frame(30)} AS Precipitacao_acumulada_30
FROM daily"""
