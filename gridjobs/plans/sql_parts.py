"""DuckDB statements of the core stages, used by the tests as an independent
statement of what the Spark jobs compute. Tables are views named after the
Parquet tables. Each stage is a WITH fragment; ``with_stages`` joins the
fragments a statement needs."""

from __future__ import annotations

# Current facts: latest delivery per raw key, ties to the greatest value.
CURRENT = """
cur AS (
  SELECT run_id, source_tech, zone_id, year, category, value, loaded_at FROM (
    SELECT run_id, source_tech, zone_id, year, category,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_at,
           row_number() OVER (PARTITION BY run_id, source_tech, zone_id, year, category
                              ORDER BY loaded_at DESC,
                                       CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST) AS rn
    FROM run_facts) t
  WHERE rn = 1)"""

MAPPED = """
mapped AS (
  SELECT c.run_id, c.source_tech, c.zone_id, c.year, c.category, c.value, c.loaded_at,
         m.tech, lower(c.category) AS cat, z.region,
         CASE WHEN regexp_full_match(c.year, '[0-9]+') THEN TRY_CAST(c.year AS INTEGER) END AS year_num
  FROM cur c
  JOIN tech_map m ON lower(c.source_tech) = m.source_tech
  LEFT JOIN zone_regions z ON c.zone_id = z.zone_id)"""

SCOPED = """
scoped AS (
  SELECT * FROM mapped
  WHERE tech IN (SELECT tech FROM tech_specs)
    AND region IS NOT NULL AND region <> 'ABROAD' AND year_num >= 2016)"""

REJECTED = """
grid AS (
  SELECT run_id, min(year_num) AS lo, max(year_num) AS hi, list(DISTINCT year_num) AS yrs
  FROM scoped GROUP BY run_id),
rejected AS (
  SELECT DISTINCT run_id, 'unmapped_zone' AS reason, CAST([] AS INTEGER[]) AS bad_years
  FROM mapped WHERE region IS NULL
  UNION ALL
  SELECT run_id, 'year_grid', bad_years FROM (
    SELECT run_id, list_sort(list_concat(
             list_filter(yrs, lambda y: (y - lo) % 2 <> 0),
             list_filter(range(lo, hi + 1, 2), lambda g: NOT list_contains(yrs, g)))) AS bad_years
    FROM grid) g
  WHERE len(bad_years) > 0)"""

SUMS = """
sums AS (
  SELECT run_id, tech, region, year_num AS year, cat AS category, sum(value) AS value
  FROM scoped
  WHERE run_id NOT IN (SELECT run_id FROM rejected)
  GROUP BY run_id, tech, region, year_num, cat)"""

PREPARED = """
prep AS (
  SELECT run_id, tech, region, year,
         sum(CASE WHEN category = 'capacity_new' THEN value END) AS capacity_new,
         sum(CASE WHEN category = 'cost_capital' THEN value END) / 0.796636801524834 AS cost_capital,
         sum(CASE WHEN category = 'capacity_cumulative' THEN value END) AS capacity_cumulative,
         sum(CASE WHEN category = 'cost_om' THEN value END) / 0.796636801524834 AS cost_om,
         sum(CASE WHEN category = 'generation' THEN value END) AS generation,
         sum(CASE WHEN category = 'fuel_use' THEN value END) AS fuel_use,
         sum(CASE WHEN category = 'cost_fuel' THEN value END) / 0.796636801524834 AS cost_fuel,
         sum(CASE WHEN category = 'cost_var_om' THEN value END) / 0.796636801524834 AS cost_var_om
  FROM sums
  WHERE category IN ('capacity_new', 'cost_capital', 'capacity_cumulative', 'cost_om',
                     'generation', 'fuel_use', 'cost_fuel', 'cost_var_om')
  GROUP BY run_id, tech, region, year)"""

OM_ADJUST = """
om_adj AS (
  SELECT s.tech, coalesce(sum(TRY_CAST(trim(c.value) AS DOUBLE) / (s.project_size * 1000)), 0) AS om_adjust
  FROM tech_specs s
  LEFT JOIN (SELECT DISTINCT * FROM model_constants) c ON c.tech = s.tech AND c.om_item
  GROUP BY s.tech)"""

METRICS = """
um AS (
  SELECT p.*, s.project_size, s.construction_vars, s.operation_vars, a.om_adjust,
         CASE WHEN capacity_new IS NOT NULL THEN cost_capital / NULLIF(capacity_new, 0) / 1000 END AS cap_cost,
         CASE WHEN capacity_cumulative IS NOT NULL
              THEN cost_om / NULLIF(capacity_cumulative, 0) / 1000 - a.om_adjust END AS om_cost,
         CASE WHEN capacity_cumulative IS NOT NULL THEN
              CASE WHEN generation IS NOT NULL AND generation <> 0
                   THEN cost_var_om / generation ELSE 0 END END AS var_om_cost,
         CASE WHEN capacity_cumulative IS NOT NULL THEN
              CASE WHEN generation IS NOT NULL AND generation <> 0
                   THEN cost_fuel / NULLIF(fuel_use, 0) ELSE 0 END END AS fuel_cost,
         CASE WHEN capacity_cumulative IS NOT NULL THEN
              CASE WHEN generation IS NOT NULL AND generation <> 0
                   THEN fuel_use / generation * 1000 ELSE 0 END END AS heat_rate,
         CASE WHEN capacity_cumulative IS NOT NULL THEN
              CASE WHEN generation IS NOT NULL AND generation <> 0
                   THEN generation / NULLIF(8760 * capacity_cumulative, 0) ELSE 0 END END AS capacity_factor,
         CASE WHEN capacity_new IS NOT NULL THEN capacity_new / s.project_size END AS projects_built,
         CASE WHEN capacity_cumulative IS NOT NULL THEN capacity_cumulative / s.project_size END AS projects_operating
  FROM prep p JOIN tech_specs s USING (tech) JOIN om_adj a USING (tech))"""

def _any_null(vars_col: str) -> str:
    checks = " OR ".join(f"(v = '{v}' AND {v} IS NULL)" for v in
                         ("cap_cost", "om_cost", "var_om_cost", "fuel_cost", "heat_rate", "capacity_factor"))
    return f"len(list_filter({vars_col}, lambda v: {checks})) = 0"


# One row per prepared row and active phase whose declared variables are all
# non-null, with the dollars of each basis (0 when a needed variable is not
# declared).
PHASES = f"""
phases AS (
  SELECT run_id, tech, region, year, 'construction' AS phase, projects_built AS projects,
         CASE WHEN list_contains(construction_vars, 'cap_cost') THEN cap_cost * (project_size * 1000) ELSE 0 END
           AS d_capital,
         0.0 AS d_fixed_om, 0.0 AS d_variable_om, 0.0 AS d_fuel, 0.0 AS d_transfers
  FROM um
  WHERE projects_built IS NOT NULL AND {_any_null('construction_vars')}
  UNION ALL
  SELECT run_id, tech, region, year, 'operation', projects_operating, 0.0,
         CASE WHEN list_contains(operation_vars, 'om_cost') THEN om_cost * (project_size * 1000) ELSE 0 END,
         CASE WHEN list_contains(operation_vars, 'var_om_cost') AND list_contains(operation_vars, 'capacity_factor')
              THEN var_om_cost * (capacity_factor * 8760 * project_size) ELSE 0 END,
         CASE WHEN list_contains(operation_vars, 'fuel_cost') AND list_contains(operation_vars, 'heat_rate')
                   AND list_contains(operation_vars, 'capacity_factor')
              THEN fuel_cost * heat_rate / 1000 * (capacity_factor * 8760 * project_size) ELSE 0 END,
         om_adjust * (project_size * 1000)
  FROM um
  WHERE projects_operating IS NOT NULL AND {_any_null('operation_vars')})"""

SHARES = """
share_text AS (
  SELECT DISTINCT tech, param, 'low' AS scenario, low AS text_value FROM local_shares
  UNION ALL
  SELECT DISTINCT tech, param, 'high', high FROM local_shares),
sh AS (
  SELECT tech, param, scenario, text_value,
         CASE WHEN regexp_full_match(text_value, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)%')
              THEN TRY_CAST(rtrim(text_value, '%') AS DOUBLE) / 100 END AS share
  FROM share_text)"""


def evaluated(scenarios=("high",), mode: str = "regional_wages") -> str:
    """Item-level model: spending of each item times its multiplier, summed
    per output; outputs without items are 0."""
    names = ", ".join(f"'{s}'" for s in scenarios)
    model_region = "ph.region" if mode == "regional" else "'NATIONAL'"
    wage = "TRUE" if mode == "regional_wages" else "FALSE"
    return f"""
items AS (SELECT DISTINCT * FROM cost_structure),
outs AS (SELECT DISTINCT * FROM tech_outputs),
mults AS (SELECT DISTINCT * FROM impact_multipliers),
wages AS (SELECT DISTINCT * FROM regional_values),
scen AS (SELECT DISTINCT scenario FROM sh WHERE scenario IN ({names})),
contrib AS (
  SELECT ph.run_id, sh.scenario, ph.tech, ph.region, ph.year, ph.phase, o.output,
         sum(CASE it.basis WHEN 'capital' THEN ph.d_capital WHEN 'fixed_om' THEN ph.d_fixed_om
                  WHEN 'variable_om' THEN ph.d_variable_om WHEN 'fuel' THEN ph.d_fuel
                  WHEN 'transfers' THEN ph.d_transfers END
             / 1e6 * it.cost_share * sh.share * mu.multiplier
             * CASE WHEN {wage} AND o.metric = 'jobs' AND o.effect = 'direct' AND it.wage_param IS NOT NULL
                    THEN wn.value / wr.value ELSE 1 END) AS raw
  FROM phases ph
  JOIN items it ON it.tech = ph.tech
   AND (CASE it.basis WHEN 'capital' THEN 'construction' ELSE 'operation' END) = ph.phase
  JOIN sh ON sh.tech = it.tech AND sh.param = it.param AND sh.scenario IN ({names})
  JOIN outs o ON o.tech = ph.tech AND o.phase = ph.phase
  JOIN mults mu ON mu.region = {model_region} AND mu.sector = it.sector
   AND mu.metric = o.metric AND mu.effect = o.effect
  LEFT JOIN wages wr ON wr.tech = ph.tech AND wr.region = ph.region AND wr.param = it.wage_param
  LEFT JOIN wages wn ON wn.tech = ph.tech AND wn.region = 'NATIONAL' AND wn.param = it.wage_param
  GROUP BY ALL),
evaluated AS (
  SELECT ph.run_id, sc.scenario, ph.tech, ph.region, ph.year, ph.phase, o.output, o.metric, o.effect,
         coalesce(c.raw, 0) AS raw_value, ph.projects, o.scale,
         ph.projects * coalesce(c.raw, 0) * o.scale AS value
  FROM phases ph
  JOIN outs o ON o.tech = ph.tech AND o.phase = ph.phase
  JOIN scen sc ON TRUE
  LEFT JOIN contrib c ON c.run_id = ph.run_id AND c.scenario = sc.scenario AND c.tech = ph.tech
   AND c.region = ph.region AND c.year = ph.year AND c.output = o.output)"""


ANNUAL = """
bounds AS (SELECT run_id, min(year) AS first_year, max(year) AS last_year FROM prep GROUP BY run_id),
spread AS (
  SELECT e.run_id, e.scenario, e.tech, e.region, e.phase, e.metric, e.effect,
         e.year + d.dy AS year, sum(e.value * d.w) AS value
  FROM evaluated e
  JOIN (VALUES ('construction', -1, 0.5::DOUBLE), ('construction', 0, 0.5::DOUBLE),
               ('operation', -1, 0.5::DOUBLE), ('operation', 0, 1.0::DOUBLE),
               ('operation', 1, 0.5::DOUBLE)) d(phase, dy, w) ON d.phase = e.phase
  GROUP BY ALL),
annual AS (
  SELECT s.run_id, s.scenario, s.tech, s.region, s.phase, s.metric, s.effect,
         CAST(s.year AS INTEGER) AS year, s.value
  FROM spread s JOIN bounds b USING (run_id)
  WHERE s.year BETWEEN b.first_year AND b.last_year AND s.value IS NOT NULL AND s.value <> 0)"""


def with_stages(*fragments: str) -> str:
    return "WITH " + ",\n".join(f.strip() for f in fragments)


def through_annual(scenarios=("high",), mode: str = "regional_wages") -> str:
    """All stages from raw facts to the annual result."""
    return with_stages(CURRENT, MAPPED, SCOPED, REJECTED, SUMS, PREPARED, OM_ADJUST, METRICS, PHASES,
                       SHARES, evaluated(scenarios, mode), ANNUAL)


def through_prepared() -> str:
    return with_stages(CURRENT, MAPPED, SCOPED, REJECTED, SUMS, PREPARED)


def through_metrics() -> str:
    return with_stages(CURRENT, MAPPED, SCOPED, REJECTED, SUMS, PREPARED, OM_ADJUST, METRICS)
