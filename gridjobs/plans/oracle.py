"""DuckDB statements of what some named queries return, keyed by query name.

They restate the jobs in plain SQL over the Parquet tables registered as
views under their own names, and serve as an independent check of the Spark
plans. They use the default options of each job.
"""

from __future__ import annotations

from .sql_parts import (
    CURRENT,
    MAPPED,
    METRICS,
    OM_ADJUST,
    PHASES,
    PREPARED,
    REJECTED,
    SCOPED,
    SHARES,
    SUMS,
    evaluated,
    through_annual,
    through_metrics,
    through_prepared,
    with_stages,
)

CURRENT_FACTS_SQL = with_stages(CURRENT) + "\nSELECT * FROM cur"

PARSED_YEARS_SQL = (
    with_stages(CURRENT)
    + """
SELECT run_id, source_tech, zone_id, year, category, value,
       CASE WHEN regexp_full_match(year, '[0-9]+') THEN TRY_CAST(year AS INTEGER) END AS year_num
FROM cur"""
)

LOWERCASED_FACTS_SQL = (
    with_stages(CURRENT)
    + """
SELECT run_id, lower(source_tech) AS source_tech, zone_id, year, lower(category) AS category, value, loaded_at
FROM cur"""
)

MAPPED_TECH_FACTS_SQL = (
    with_stages(CURRENT)
    + """
SELECT c.run_id, m.tech, c.zone_id, c.year, lower(c.category) AS category, c.value
FROM cur c JOIN tech_map m ON lower(c.source_tech) = m.source_tech"""
)

REGION_FACTS_SQL = (
    with_stages(CURRENT)
    + """
SELECT c.run_id, c.source_tech, c.zone_id, c.year, c.category, c.value, z.region
FROM cur c LEFT JOIN zone_regions z ON c.zone_id = z.zone_id"""
)

UNMAPPED_ZONE_FACTS_SQL = (
    with_stages(CURRENT, MAPPED)
    + """
SELECT run_id, source_tech, zone_id, year, category, value, tech
FROM mapped WHERE region IS NULL"""
)

REJECTED_RUNS_SQL = with_stages(CURRENT, MAPPED, SCOPED, REJECTED) + "\nSELECT * FROM rejected"

REGION_SUMS_SQL = with_stages(CURRENT, MAPPED, SCOPED, REJECTED, SUMS) + "\nSELECT * FROM sums"

PREPARED_INPUTS_SQL = (
    through_prepared()
    + """
SELECT run_id, 'high' AS scenario, tech, region, CAST(year AS INTEGER) AS year,
       capacity_new, cost_capital, capacity_cumulative, cost_om, generation, fuel_use, cost_fuel, cost_var_om
FROM prep"""
)

YEAR_BOUNDS_SQL = (
    through_prepared()
    + """
SELECT run_id, CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year,
       CAST(count(DISTINCT year) AS INTEGER) AS solve_years
FROM prep GROUP BY run_id"""
)

CAPACITY_WEIGHTED_UNIT_COSTS_SQL = (
    through_metrics()
    + """
SELECT tech, region, CAST(year AS INTEGER) AS year, runs_built, mw_built,
       CASE WHEN mw_built <> 0 THEN cap_w / mw_built END AS cap_cost, runs_installed, mw_installed,
       CASE WHEN mw_installed <> 0 THEN om_w / mw_installed END AS om_cost
FROM (SELECT tech, region, year,
             count(DISTINCT run_id) FILTER (WHERE cap_cost IS NOT NULL) AS runs_built,
             count(DISTINCT run_id) FILTER (WHERE om_cost IS NOT NULL) AS runs_installed,
             sum(capacity_new) FILTER (WHERE cap_cost IS NOT NULL) AS mw_built,
             sum(cap_cost * capacity_new) AS cap_w,
             sum(capacity_cumulative) FILTER (WHERE om_cost IS NOT NULL) AS mw_installed,
             sum(om_cost * capacity_cumulative) AS om_w
      FROM um GROUP BY tech, region, year) g"""
)

UNIT_METRICS_SQL = (
    through_metrics()
    + """
SELECT run_id, tech, region, CAST(year AS INTEGER) AS year, cap_cost, om_cost, var_om_cost, fuel_cost,
       heat_rate, capacity_factor, projects_built, projects_operating
FROM um"""
)

_EVALUATED = with_stages(
    CURRENT, MAPPED, SCOPED, REJECTED, SUMS, PREPARED, OM_ADJUST, METRICS, PHASES, SHARES, evaluated()
)

ONE_PROJECT_IMPACTS_SQL = (
    _EVALUATED
    + """
SELECT run_id, scenario, tech, region, CAST(year AS INTEGER) AS year, phase, output, raw_value
FROM evaluated"""
)

SCALED_IMPACTS_SQL = (
    _EVALUATED
    + """
SELECT run_id, scenario, tech, region, CAST(year AS INTEGER) AS year, output, raw_value, projects, scale, value
FROM evaluated"""
)

SOLVE_YEAR_IMPACTS_SQL = (
    _EVALUATED
    + """
SELECT run_id, scenario, tech, region, CAST(year AS INTEGER) AS year, phase, metric, effect, output, value
FROM evaluated"""
)

ANNUAL_IMPACTS_SQL = through_annual() + "\nSELECT * FROM annual"

_ANNUAL = through_annual()

REGIONAL_AND_NATIONAL_TOTALS_SQL = (
    _ANNUAL
    + """
SELECT run_id, scenario, FALSE AS is_total, region, metric, effect, year, sum(value) AS value
FROM annual GROUP BY run_id, scenario, region, metric, effect, year
UNION ALL
SELECT run_id, scenario, TRUE, NULL, metric, effect, year, sum(value)
FROM annual GROUP BY run_id, scenario, metric, effect, year"""
)

RUN_TOTALS_SQL = (
    _ANNUAL
    + """
SELECT run_id, scenario, tech, phase, metric, effect, sum(value) AS total,
       min(year) AS first_year, max(year) AS last_year, count(DISTINCT region) AS regions
FROM annual GROUP BY run_id, scenario, tech, phase, metric, effect"""
)

PHASE_SPLIT_SQL = (
    _ANNUAL
    + """
SELECT run_id, scenario, tech, region, c AS construction_job_years, o AS operation_job_years,
       t AS job_years, CASE WHEN t <> 0 THEN c / t END AS construction_share,
       CASE WHEN t <> 0 THEN o / t END AS operation_share
FROM (SELECT run_id, scenario, tech, region,
             coalesce(sum(value) FILTER (WHERE phase = 'construction'), 0) AS c,
             coalesce(sum(value) FILTER (WHERE phase = 'operation'), 0) AS o,
             sum(value) AS t
      FROM annual WHERE metric = 'jobs' GROUP BY run_id, scenario, tech, region) s"""
)

TOP_JOB_REGIONS_SQL = (
    _ANNUAL
    + """
SELECT run_id, scenario, CAST(rk AS INTEGER) AS rank, region, job_years FROM (
  SELECT run_id, scenario, region, job_years,
         row_number() OVER (PARTITION BY run_id, scenario ORDER BY job_years DESC, region) AS rk
  FROM (SELECT run_id, scenario, region, sum(value) AS job_years
        FROM annual WHERE metric = 'jobs' GROUP BY run_id, scenario, region) r) t
WHERE rk <= 5"""
)

NATIONAL_CAPACITY_SQL = (
    through_prepared()
    + """
SELECT run_id, tech, CAST(year AS INTEGER) AS year, sum(capacity_new) AS new_mw,
       sum(capacity_cumulative) AS cum_mw, sum(generation) AS generation, count(DISTINCT region) AS regions
FROM prep GROUP BY run_id, tech, year"""
)

_REGIONAL_JOBS = """,
rj AS (
  SELECT run_id, scenario, region, year, sum(value) AS jobs
  FROM annual WHERE metric = 'jobs' GROUP BY run_id, scenario, region, year),
cj AS (
  SELECT run_id, scenario, region, year, jobs,
         sum(jobs) OVER (PARTITION BY run_id, scenario, region ORDER BY year
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
  FROM rj)"""

CUMULATIVE_JOBS_SQL = _ANNUAL + _REGIONAL_JOBS + "\nSELECT * FROM cj"

JOBS_CHANGE_SQL = (
    _ANNUAL
    + _REGIONAL_JOBS
    + """
SELECT c.run_id, c.scenario, c.region, c.year, c.jobs, coalesce(p.jobs, 0) AS prev_jobs,
       c.jobs - coalesce(p.jobs, 0) AS change,
       CASE WHEN coalesce(p.jobs, 0) <> 0 THEN (c.jobs - p.jobs) / p.jobs END AS pct
FROM cj c LEFT JOIN cj p ON p.run_id = c.run_id AND p.scenario = c.scenario AND p.region = c.region
 AND p.year = c.year - 1"""
)

REGIONAL_JOB_SHARES_SQL = (
    _ANNUAL
    + _REGIONAL_JOBS
    + """
SELECT run_id, scenario, year, region, jobs, national,
       CASE WHEN national <> 0 THEN jobs / national END AS share, CAST(rk AS INTEGER) AS rank
FROM (SELECT *, sum(jobs) OVER (PARTITION BY run_id, scenario, year) AS national,
             rank() OVER (PARTITION BY run_id, scenario, year ORDER BY jobs DESC) AS rk
      FROM rj) t"""
)

CONSTRUCTION_JOBS_PER_MW_SQL = (
    _ANNUAL
    + """
SELECT p.run_id, 'high' AS scenario, p.tech, p.mw_built, coalesce(a.job_years, 0) AS job_years,
       CASE WHEN p.mw_built <> 0 THEN coalesce(a.job_years, 0) / p.mw_built END AS jobs_per_mw
FROM (SELECT run_id, tech, sum(capacity_new) AS mw_built FROM prep GROUP BY run_id, tech) p
LEFT JOIN (SELECT run_id, tech, sum(value) AS job_years FROM annual
           WHERE scenario = 'high' AND phase = 'construction' AND metric = 'jobs'
           GROUP BY run_id, tech) a ON a.run_id = p.run_id AND a.tech = p.tech"""
)

PEAK_CONSTRUCTION_SQL = (
    _ANNUAL
    + """
SELECT run_id, scenario, tech, region,
       CAST(arg_max(year, struct_pack(v := value, y := -year)) AS INTEGER) AS peak_year,
       max(value) AS peak_jobs, sum(value) AS total_jobs, count(*) AS years
FROM annual WHERE phase = 'construction' AND metric = 'jobs' AND effect = 'direct'
GROUP BY run_id, scenario, tech, region"""
)

GENERATION_MIX_SQL = (
    through_prepared()
    + """
SELECT run_id, tech, region, CAST(year AS INTEGER) AS year, generation, region_total,
       CASE WHEN region_total <> 0 THEN generation / region_total END AS share
FROM (SELECT *, sum(generation) OVER (PARTITION BY run_id, region, year) AS region_total FROM prep) t
WHERE generation IS NOT NULL"""
)

ZONE_LEADERS_SQL = (
    with_stages(CURRENT, MAPPED, SCOPED, REJECTED)
    + """,
zm AS (
  SELECT run_id, tech, region, year_num AS year, zone_id, sum(value) AS zone_mw
  FROM scoped WHERE cat = 'capacity_cumulative' AND run_id NOT IN (SELECT run_id FROM rejected)
  GROUP BY run_id, tech, region, year_num, zone_id
  HAVING count(value) > 0)
SELECT run_id, tech, region, CAST(year AS INTEGER) AS year,
       arg_min(zone_id, struct_pack(m := -zone_mw, z := zone_id)) AS leader_zone,
       max(zone_mw) AS leader_mw, sum(zone_mw) AS region_mw, count(*) AS zones,
       CASE WHEN sum(zone_mw) <> 0 THEN max(zone_mw) / sum(zone_mw) END AS leader_share
FROM zm GROUP BY run_id, tech, region, year"""
)

EARNINGS_PER_JOB_SQL = (
    _ANNUAL
    + """
SELECT run_id, scenario, tech, region, phase, effect,
       coalesce(sum(value) FILTER (WHERE metric = 'jobs'), 0) AS job_years,
       coalesce(sum(value) FILTER (WHERE metric = 'earnings'), 0) AS earnings,
       CASE WHEN coalesce(sum(value) FILTER (WHERE metric = 'jobs'), 0) <> 0
            THEN coalesce(sum(value) FILTER (WHERE metric = 'earnings'), 0)
                 / sum(value) FILTER (WHERE metric = 'jobs') END AS per_job
FROM annual GROUP BY run_id, scenario, tech, region, phase, effect"""
)

SCENARIO_SPREAD_SQL = (
    through_annual(("low", "high"))
    + """
SELECT run_id, tech, region, phase, metric, effect, year,
       coalesce(sum(value) FILTER (WHERE scenario = 'low'), 0) AS low,
       coalesce(sum(value) FILTER (WHERE scenario = 'high'), 0) AS high,
       coalesce(sum(value) FILTER (WHERE scenario = 'high'), 0)
         - coalesce(sum(value) FILTER (WHERE scenario = 'low'), 0) AS diff
FROM annual GROUP BY run_id, tech, region, phase, metric, effect, year"""
)

EFFECTIVE_MULTIPLIERS_SQL = (
    _EVALUATED
    + """
SELECT run_id, scenario, tech, phase, metric, direct, indirect, induced,
       direct + indirect + induced AS total,
       CASE WHEN direct <> 0 THEN (direct + indirect + induced) / direct END AS ratio
FROM (SELECT run_id, scenario, tech, phase, metric,
             coalesce(sum(value) FILTER (WHERE effect = 'direct'), 0) AS direct,
             coalesce(sum(value) FILTER (WHERE effect = 'indirect'), 0) AS indirect,
             coalesce(sum(value) FILTER (WHERE effect = 'induced'), 0) AS induced
      FROM evaluated GROUP BY run_id, scenario, tech, phase, metric) t"""
)

_REBASED_SUMS = """,
rebased AS (
  SELECT run_id, tech, region, CAST(year AS INTEGER) AS year, category,
         CASE WHEN category IN ('cost_capital', 'cost_om', 'cost_fuel', 'cost_var_om')
              THEN value / 0.796636801524834 ELSE value END AS value
  FROM sums)"""

CATEGORY_COLUMNS_SQL = (
    with_stages(CURRENT, MAPPED, SCOPED, REJECTED, SUMS)
    + _REBASED_SUMS
    + """
SELECT run_id, tech, region, year,
       sum(value) FILTER (WHERE category = 'capacity_new') AS capacity_new,
       sum(value) FILTER (WHERE category = 'cost_capital') AS cost_capital,
       sum(value) FILTER (WHERE category = 'capacity_cumulative') AS capacity_cumulative,
       sum(value) FILTER (WHERE category = 'cost_om') AS cost_om,
       sum(value) FILTER (WHERE category = 'generation') AS generation,
       sum(value) FILTER (WHERE category = 'fuel_use') AS fuel_use,
       sum(value) FILTER (WHERE category = 'cost_fuel') AS cost_fuel,
       sum(value) FILTER (WHERE category = 'cost_var_om') AS cost_var_om
FROM rebased GROUP BY run_id, tech, region, year"""
)

NONEMPTY_VALUES_SQL = (
    with_stages(CURRENT, MAPPED, SCOPED, REJECTED, SUMS)
    + _REBASED_SUMS
    + "\nSELECT * FROM rebased WHERE value IS NOT NULL AND value <> 0"
)

CATEGORY_ROWS_SQL = (
    through_prepared()
    + """
SELECT run_id, 'high' AS scenario, tech, region, CAST(year AS INTEGER) AS year, category, value
FROM prep UNPIVOT INCLUDE NULLS (value FOR category IN
  (capacity_new, cost_capital, capacity_cumulative, cost_om, generation, fuel_use, cost_fuel, cost_var_om))"""
)

ACTIVE_PHASES_SQL = (
    through_prepared()
    + """
SELECT run_id, 'high' AS scenario, tech, region, CAST(year AS INTEGER) AS year, 'construction' AS phase,
       capacity_new AS capacity
FROM prep WHERE capacity_new IS NOT NULL
UNION ALL
SELECT run_id, 'high', tech, region, CAST(year AS INTEGER), 'operation', capacity_cumulative
FROM prep WHERE capacity_cumulative IS NOT NULL"""
)

PROJECT_COUNTS_SQL = (
    through_prepared()
    + """
SELECT p.run_id, p.tech, p.region, CAST(p.year AS INTEGER) AS year, 'construction' AS phase,
       p.capacity_new / s.project_size AS projects
FROM prep p JOIN tech_specs s USING (tech) WHERE p.capacity_new IS NOT NULL
UNION ALL
SELECT p.run_id, p.tech, p.region, CAST(p.year AS INTEGER), 'operation', p.capacity_cumulative / s.project_size
FROM prep p JOIN tech_specs s USING (tech) WHERE p.capacity_cumulative IS NOT NULL"""
)

OUTPUT_CATALOG_SQL = """
SELECT DISTINCT o.tech, o.output, o.phase, o.metric, o.effect, o.scale, s.model_name, s.project_size
FROM tech_outputs o JOIN tech_specs s USING (tech)"""

TYPED_CONSTANTS_SQL = """
SELECT DISTINCT tech, param, om_item, value AS text_value,
       CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)%')
                 THEN TRY_CAST(rtrim(trim(value), '%') AS DOUBLE) / 100
            WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                 THEN TRY_CAST(trim(value) AS DOUBLE) END AS num_value
FROM model_constants"""

SHARE_VALUES_SQL = with_stages(SHARES) + "\nSELECT tech, param, scenario, text_value, share FROM sh"

OM_ADJUSTMENT_SQL = with_stages(OM_ADJUST) + "\nSELECT tech, om_adjust FROM om_adj"

UNIT_CAPITAL_COST_SQL = (
    through_metrics()
    + "\nSELECT run_id, tech, region, CAST(year AS INTEGER) AS year, cap_cost FROM um WHERE capacity_new IS NOT NULL"
)

UNIT_FIXED_OM_SQL = (
    through_metrics()
    + "\nSELECT run_id, tech, region, CAST(year AS INTEGER) AS year, om_cost FROM um"
    + " WHERE capacity_cumulative IS NOT NULL"
)

_RESOLVED = """
WITH req AS (
  SELECT CASE WHEN ends_with(request_path, '/') THEN request_path[:-2] ELSE request_path END AS path,
         requested_at
  FROM run_requests),
hits AS (
  SELECT c.run_id, c.run_path, r.requested_at FROM req r JOIN run_catalog c ON c.run_path = r.path
  UNION ALL
  SELECT c.run_id, c.run_path, r.requested_at FROM req r JOIN run_catalog c ON c.batch_path = r.path
  WHERE NOT EXISTS (SELECT 1 FROM run_catalog x WHERE x.run_path = r.path)),
resolved AS (
  SELECT run_id, run_path, min(requested_at) AS first_requested_at FROM hits GROUP BY run_id, run_path)"""

RESOLVED_RUNS_SQL = _RESOLVED + "\nSELECT * FROM resolved"

PUBLISHED_REQUESTED_SQL = (
    _RESOLVED
    + """
SELECT c.run_id, c.run_path, c.published_at
FROM resolved r JOIN run_catalog c USING (run_id) WHERE c.published_at IS NOT NULL"""
)

PENDING_RUNS_SQL = (
    _RESOLVED
    + """
SELECT f.run_id, count(*) AS fact_rows, max(f.loaded_at) AS last_loaded_at
FROM resolved r JOIN run_catalog c USING (run_id) JOIN run_facts f ON f.run_id = r.run_id
WHERE c.published_at IS NULL
GROUP BY f.run_id"""
)

FACT_HISTORY_SQL = """
WITH delivered AS (
    SELECT run_id, source_tech, zone_id, year, category, loaded_at,
           max(CASE WHEN NOT isnan(value) THEN value END) AS value
    FROM run_facts GROUP BY ALL
), marked AS (
    SELECT *, row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w AS starts
    FROM delivered
    WINDOW w AS (PARTITION BY run_id, source_tech, zone_id, year, category ORDER BY loaded_at)
)
SELECT run_id, source_tech, zone_id, year, category, CAST(row_number() OVER w AS INTEGER) AS version, value,
       loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM marked WHERE starts
WINDOW w AS (PARTITION BY run_id, source_tech, zone_id, year, category ORDER BY loaded_at)
"""

LATE_DELIVERIES_SQL = """
SELECT f.run_id, c.published_at, count(*) AS late_rows,
       count(DISTINCT (f.source_tech, f.zone_id, f.year, f.category)) AS late_keys,
       max(f.loaded_at) AS last_loaded_at
FROM run_facts f JOIN run_catalog c USING (run_id)
WHERE c.published_at IS NOT NULL AND f.loaded_at > c.published_at
GROUP BY f.run_id, c.published_at"""

FACT_QUALITY_SQL = """
WITH per_key AS (
  SELECT run_id, source_tech, zone_id, year, category, count(DISTINCT (value, loaded_at)) AS distinct_rows
  FROM run_facts GROUP BY ALL),
per_run_keys AS (
  SELECT run_id, sum(distinct_rows) AS distinct_rows, count(*) FILTER (WHERE distinct_rows > 1) AS corrected_keys
  FROM per_key GROUP BY run_id)
SELECT f.run_id, count(*) AS rows, count(*) - any_value(k.distinct_rows) AS exact_repeats,
       any_value(k.corrected_keys) AS corrected_keys,
       count(*) FILTER (WHERE f.value IS NULL OR isnan(f.value)) AS missing_values,
       count(*) FILTER (WHERE lower(f.source_tech) NOT IN (SELECT source_tech FROM tech_map)) AS unmapped_tech_rows,
       count(*) FILTER (WHERE f.zone_id NOT IN (SELECT zone_id FROM zone_regions)) AS unmapped_zone_rows,
       count(*) FILTER (WHERE regexp_full_match(f.year, '[0-9]+') AND TRY_CAST(f.year AS INTEGER) < 2016)
         AS early_rows,
       count(*) FILTER (WHERE f.source_tech <> lower(f.source_tech) OR f.category <> lower(f.category))
         AS mixed_case_rows
FROM run_facts f JOIN per_run_keys k USING (run_id)
GROUP BY f.run_id"""

RUN_OVERVIEW_SQL = (
    through_prepared()
    + """
SELECT c.run_id, c.published_at IS NOT NULL AS published,
       coalesce((SELECT count(*) FROM run_facts f WHERE f.run_id = c.run_id), 0) AS raw_rows,
       coalesce((SELECT count(*) FROM cur WHERE cur.run_id = c.run_id), 0) AS current_rows,
       (SELECT CAST(min(year) AS INTEGER) FROM prep WHERE prep.run_id = c.run_id) AS first_year,
       (SELECT CAST(max(year) AS INTEGER) FROM prep WHERE prep.run_id = c.run_id) AS last_year,
       coalesce((SELECT list_sort(list(DISTINCT tech)) FROM prep WHERE prep.run_id = c.run_id), [])
         AS techs,
       coalesce((SELECT list_sort(list(DISTINCT reason)) FROM rejected WHERE rejected.run_id = c.run_id), [])
         AS rejected
FROM run_catalog c"""
)

_BOUNDS = """,
bounds AS (SELECT run_id, CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year
           FROM prep GROUP BY run_id),
series AS (SELECT DISTINCT run_id, tech, region FROM prep),
dense AS (
  SELECT s.run_id, s.tech, s.region, CAST(y.year AS INTEGER) AS year, (y.year - b.first_year) % 2 = 0 AS is_solve
  FROM series s JOIN bounds b USING (run_id),
       LATERAL (SELECT unnest(range(b.first_year, b.last_year + 1)) AS year) y),
solve AS (
  SELECT d.run_id, d.tech, d.region, d.year, coalesce(p.capacity_new, 0) AS v_new,
         coalesce(p.capacity_cumulative, 0) AS v_cum
  FROM dense d LEFT JOIN prep p ON p.run_id = d.run_id AND p.tech = d.tech AND p.region = d.region
   AND p.year = d.year
  WHERE d.is_solve)"""

YEAR_GRID_SQL = (
    through_prepared()
    + _BOUNDS
    + """
SELECT b.run_id, CAST(y.year AS INTEGER) AS year, (y.year - b.first_year) % 2 = 0 AS is_solve
FROM bounds b, LATERAL (SELECT unnest(range(b.first_year, b.last_year + 1)) AS year) y"""
)

ZERO_FILLED_SQL = through_prepared() + _BOUNDS + "\nSELECT run_id, tech, region, year, v_cum AS value FROM solve"

CONSTRUCTION_SPREAD_SQL = (
    through_prepared()
    + _BOUNDS
    + """
SELECT d.run_id, d.tech, d.region, d.year,
       CASE WHEN d.is_solve THEN s0.v_new / 2 ELSE s1.v_new / 2 END AS value
FROM dense d
LEFT JOIN solve s0 ON s0.run_id = d.run_id AND s0.tech = d.tech AND s0.region = d.region AND s0.year = d.year
LEFT JOIN solve s1 ON s1.run_id = d.run_id AND s1.tech = d.tech AND s1.region = d.region AND s1.year = d.year + 1"""
)

OPERATION_INTERPOLATED_SQL = (
    through_prepared()
    + _BOUNDS
    + """
SELECT d.run_id, d.tech, d.region, d.year,
       CASE WHEN d.is_solve THEN s0.v_cum ELSE (sp.v_cum + sn.v_cum) / 2 END AS value
FROM dense d
LEFT JOIN solve s0 ON s0.run_id = d.run_id AND s0.tech = d.tech AND s0.region = d.region AND s0.year = d.year
LEFT JOIN solve sp ON sp.run_id = d.run_id AND sp.tech = d.tech AND sp.region = d.region AND sp.year = d.year - 1
LEFT JOIN solve sn ON sn.run_id = d.run_id AND sn.tech = d.tech AND sn.region = d.region AND sn.year = d.year + 1"""
)

ANNUALISED_SERIES_SQL = (
    through_prepared()
    + _BOUNDS
    + """,
vals AS (
  SELECT run_id, tech, region, 'construction' AS phase, year, capacity_new AS v FROM prep
  WHERE capacity_new IS NOT NULL
  UNION ALL
  SELECT run_id, tech, region, 'operation', year, capacity_cumulative FROM prep
  WHERE capacity_cumulative IS NOT NULL),
spread AS (
  SELECT v.run_id, v.tech, v.region, v.phase, v.year + d.dy AS year, sum(v.v * d.w) AS value
  FROM vals v JOIN (VALUES ('construction', -1, 0.5::DOUBLE), ('construction', 0, 0.5::DOUBLE),
                           ('operation', -1, 0.5::DOUBLE), ('operation', 0, 1.0::DOUBLE),
                           ('operation', 1, 0.5::DOUBLE)) d(phase, dy, w) ON d.phase = v.phase
  GROUP BY ALL)
SELECT s.run_id, s.tech, s.region, s.phase, CAST(s.year AS INTEGER) AS year, s.value
FROM spread s JOIN bounds b USING (run_id)
WHERE s.year BETWEEN b.first_year AND b.last_year AND s.value <> 0"""
)

REGIONS_IN_USE_SQL = (
    through_prepared()
    + """,
pairs AS (SELECT tech, region, count(DISTINCT run_id) AS runs FROM prep GROUP BY tech, region),
needed AS (SELECT DISTINCT tech, wage_param FROM cost_structure WHERE wage_param IS NOT NULL)
SELECT p.tech, p.region, p.runs,
       NOT EXISTS (SELECT 1 FROM needed n WHERE n.tech = p.tech AND NOT EXISTS (
         SELECT 1 FROM regional_values v WHERE v.tech = p.tech AND v.region = p.region
         AND v.param = n.wage_param)) AS has_wages
FROM pairs p"""
)

TECH_SPECS_ATTACHED_SQL = (
    through_prepared()
    + """
SELECT p.run_id, 'high' AS scenario, p.tech, p.region, CAST(p.year AS INTEGER) AS year, s.project_size,
       s.model_name, s.construction_vars, s.operation_vars
FROM prep p JOIN tech_specs s USING (tech)"""
)

CLASSIFIED_OUTPUTS_SQL = (
    _EVALUATED
    + """
SELECT run_id, scenario, tech, region, CAST(year AS INTEGER) AS year, phase, output, metric, effect, raw_value
FROM evaluated"""
)

_BOUND = """,
bound AS (
  SELECT run_id, tech, region, CAST(year AS INTEGER) AS year, 'construction' AS phase, v AS param,
         CASE v WHEN 'cap_cost' THEN cap_cost WHEN 'om_cost' THEN om_cost WHEN 'var_om_cost' THEN var_om_cost
                WHEN 'fuel_cost' THEN fuel_cost WHEN 'heat_rate' THEN heat_rate
                WHEN 'capacity_factor' THEN capacity_factor END AS value
  FROM (SELECT *, unnest(construction_vars) AS v FROM um WHERE projects_built IS NOT NULL) c
  UNION ALL
  SELECT run_id, tech, region, CAST(year AS INTEGER), 'operation', v,
         CASE v WHEN 'cap_cost' THEN cap_cost WHEN 'om_cost' THEN om_cost WHEN 'var_om_cost' THEN var_om_cost
                WHEN 'fuel_cost' THEN fuel_cost WHEN 'heat_rate' THEN heat_rate
                WHEN 'capacity_factor' THEN capacity_factor END
  FROM (SELECT *, unnest(operation_vars) AS v FROM um WHERE projects_operating IS NOT NULL) o)"""

BOUND_VARIABLES_SQL = through_metrics() + _BOUND + "\nSELECT * FROM bound"

INVALID_MODEL_ROWS_SQL = (
    through_metrics()
    + _BOUND
    + """
SELECT run_id, tech, region, year, phase, list_sort(list(param)) AS nulls
FROM bound WHERE value IS NULL GROUP BY run_id, tech, region, year, phase"""
)


def _operating_metric(name: str) -> str:
    return (
        through_metrics()
        + f"\nSELECT run_id, tech, region, CAST(year AS INTEGER) AS year, {name} FROM um"
        + " WHERE capacity_cumulative IS NOT NULL"
    )


UNIT_VARIABLE_OM_SQL = _operating_metric("var_om_cost")
UNIT_FUEL_COST_SQL = _operating_metric("fuel_cost")
HEAT_RATE_SQL = _operating_metric("heat_rate")
CAPACITY_FACTOR_SQL = _operating_metric("capacity_factor")

REBASED_FACTS_SQL = (
    with_stages(CURRENT)
    + """
SELECT run_id, source_tech, zone_id, year, category,
       CASE WHEN lower(category) IN ('cost_capital', 'cost_om', 'cost_fuel', 'cost_var_om')
            THEN value / 0.796636801524834 ELSE value END AS value
FROM cur"""
)

IN_SCOPE_REGION_FACTS_SQL = (
    with_stages(CURRENT)
    + """
SELECT c.run_id, c.source_tech, c.zone_id, c.year, c.category, c.value, z.region
FROM cur c JOIN zone_regions z ON c.zone_id = z.zone_id WHERE z.region <> 'ABROAD'"""
)

FACTS_FROM_YEAR_SQL = (
    with_stages(CURRENT)
    + """
SELECT run_id, source_tech, zone_id, year_num AS year, category, value FROM (
  SELECT *, CASE WHEN regexp_full_match(year, '[0-9]+') THEN TRY_CAST(year AS INTEGER) END AS year_num FROM cur) t
WHERE year_num >= 2016"""
)

MODELLED_FACTS_SQL = (
    with_stages(CURRENT)
    + """
SELECT c.run_id, m.tech, c.zone_id, c.year, lower(c.category) AS category, c.value
FROM cur c JOIN tech_map m ON lower(c.source_tech) = m.source_tech
WHERE m.tech IN (SELECT tech FROM tech_specs)"""
)

SCENARIO_COPIES_SQL = (
    through_prepared()
    + """
SELECT run_id, s.scenario, tech, region, CAST(year AS INTEGER) AS year, capacity_new, cost_capital,
       capacity_cumulative, cost_om, generation, fuel_use, cost_fuel, cost_var_om
FROM prep, (VALUES ('low'), ('high')) s(scenario)"""
)

YEAR_COLUMNS_SQL = (
    through_prepared()
    + """
SELECT run_id, tech, region,
       max(capacity_cumulative) FILTER (WHERE year = 2016) AS y2016,
       max(capacity_cumulative) FILTER (WHERE year = 2018) AS y2018,
       max(capacity_cumulative) FILTER (WHERE year = 2020) AS y2020,
       max(capacity_cumulative) FILTER (WHERE year = 2022) AS y2022,
       max(capacity_cumulative) FILTER (WHERE year = 2024) AS y2024,
       max(capacity_cumulative) FILTER (WHERE year = 2026) AS y2026,
       max(capacity_cumulative) FILTER (WHERE year = 2028) AS y2028,
       max(capacity_cumulative) FILTER (WHERE year = 2030) AS y2030,
       max(capacity_cumulative) FILTER (WHERE year = 2032) AS y2032,
       max(capacity_cumulative) FILTER (WHERE year = 2034) AS y2034,
       max(capacity_cumulative) FILTER (WHERE year = 2036) AS y2036,
       max(capacity_cumulative) FILTER (WHERE year = 2038) AS y2038,
       max(capacity_cumulative) FILTER (WHERE year = 2040) AS y2040,
       max(capacity_cumulative) FILTER (WHERE year = 2042) AS y2042,
       max(capacity_cumulative) FILTER (WHERE year = 2044) AS y2044,
       max(capacity_cumulative) FILTER (WHERE year = 2046) AS y2046,
       max(capacity_cumulative) FILTER (WHERE year = 2048) AS y2048,
       max(capacity_cumulative) FILTER (WHERE year = 2050) AS y2050
FROM prep GROUP BY run_id, tech, region HAVING count(capacity_cumulative) > 0"""
)

YEAR_ROWS_SQL = (
    through_prepared()
    + """
SELECT run_id, tech, region, CAST(year AS INTEGER) AS year, capacity_cumulative AS value
FROM prep WHERE capacity_cumulative IS NOT NULL AND year BETWEEN 2016 AND 2050 AND year % 2 = 0"""
)

REGION_MODE_SQL = (
    through_prepared()
    + """
SELECT run_id, 'high' AS scenario, tech, region, CAST(year AS INTEGER) AS year,
       'NATIONAL' AS model_region, region AS value_region
FROM prep"""
)

REGIONAL_VALUES_ATTACHED_SQL = (
    through_prepared()
    + """
SELECT p.run_id, 'high' AS scenario, p.tech, p.region, CAST(p.year AS INTEGER) AS year, v.param, v.value
FROM prep p JOIN (SELECT DISTINCT * FROM regional_values) v ON v.tech = p.tech AND v.region = p.region"""
)

_ALIGNED = """,
aligned AS (
  SELECT p.run_id, 'high' AS scenario, p.tech, p.region, CAST(p.year AS INTEGER) AS year,
       max(e.value) FILTER (WHERE e.output = 'construction_jobs_direct') AS construction_jobs_direct,
       max(e.value) FILTER (WHERE e.output = 'construction_jobs_indirect') AS construction_jobs_indirect,
       max(e.value) FILTER (WHERE e.output = 'construction_jobs_induced') AS construction_jobs_induced,
       max(e.value) FILTER (WHERE e.output = 'construction_earnings_direct') AS construction_earnings_direct,
       max(e.value) FILTER (WHERE e.output = 'construction_earnings_indirect') AS construction_earnings_indirect,
       max(e.value) FILTER (WHERE e.output = 'construction_earnings_induced') AS construction_earnings_induced,
       max(e.value) FILTER (WHERE e.output = 'construction_output_direct') AS construction_output_direct,
       max(e.value) FILTER (WHERE e.output = 'construction_output_indirect') AS construction_output_indirect,
       max(e.value) FILTER (WHERE e.output = 'construction_output_induced') AS construction_output_induced,
       max(e.value) FILTER (WHERE e.output = 'construction_value_add_direct') AS construction_value_add_direct,
       max(e.value) FILTER (WHERE e.output = 'construction_value_add_indirect') AS construction_value_add_indirect,
       max(e.value) FILTER (WHERE e.output = 'construction_value_add_induced') AS construction_value_add_induced,
       max(e.value) FILTER (WHERE e.output = 'operation_jobs_direct') AS operation_jobs_direct,
       max(e.value) FILTER (WHERE e.output = 'operation_jobs_indirect') AS operation_jobs_indirect,
       max(e.value) FILTER (WHERE e.output = 'operation_jobs_induced') AS operation_jobs_induced,
       max(e.value) FILTER (WHERE e.output = 'operation_earnings_direct') AS operation_earnings_direct,
       max(e.value) FILTER (WHERE e.output = 'operation_earnings_indirect') AS operation_earnings_indirect,
       max(e.value) FILTER (WHERE e.output = 'operation_earnings_induced') AS operation_earnings_induced,
       max(e.value) FILTER (WHERE e.output = 'operation_output_direct') AS operation_output_direct,
       max(e.value) FILTER (WHERE e.output = 'operation_output_indirect') AS operation_output_indirect,
       max(e.value) FILTER (WHERE e.output = 'operation_output_induced') AS operation_output_induced,
       max(e.value) FILTER (WHERE e.output = 'operation_value_add_direct') AS operation_value_add_direct,
       max(e.value) FILTER (WHERE e.output = 'operation_value_add_indirect') AS operation_value_add_indirect,
       max(e.value) FILTER (WHERE e.output = 'operation_value_add_induced') AS operation_value_add_induced
  FROM prep p LEFT JOIN evaluated e ON e.run_id = p.run_id AND e.tech = p.tech AND e.region = p.region
   AND e.year = p.year AND e.scenario = 'high'
  GROUP BY p.run_id, p.tech, p.region, p.year)"""

ALIGNED_OUTPUTS_SQL = _EVALUATED + _ALIGNED + "\nSELECT * FROM aligned"

OUTPUT_ROWS_SQL = (
    _EVALUATED
    + _ALIGNED
    + """
SELECT run_id, scenario, tech, region, year, output, value
FROM aligned UNPIVOT INCLUDE NULLS (value FOR output IN (construction_jobs_direct, construction_jobs_indirect, construction_jobs_induced, construction_earnings_direct, construction_earnings_indirect, construction_earnings_induced, construction_output_direct, construction_output_indirect, construction_output_induced, construction_value_add_direct, construction_value_add_indirect, construction_value_add_induced, operation_jobs_direct, operation_jobs_indirect, operation_jobs_induced, operation_earnings_direct, operation_earnings_indirect, operation_earnings_induced, operation_output_direct, operation_output_indirect, operation_output_induced, operation_value_add_direct, operation_value_add_indirect, operation_value_add_induced))"""
)

IMPACT_AUDIT_SQL = (
    _EVALUATED
    + _ALIGNED
    + """
SELECT a.run_id, a.scenario, a.tech, a.region, a.year, p.capacity_new, p.cost_capital, p.capacity_cumulative, p.cost_om, p.generation, p.fuel_use, p.cost_fuel, p.cost_var_om,
       a.construction_jobs_direct, a.construction_jobs_indirect, a.construction_jobs_induced, a.construction_earnings_direct, a.construction_earnings_indirect, a.construction_earnings_induced, a.construction_output_direct, a.construction_output_indirect, a.construction_output_induced, a.construction_value_add_direct, a.construction_value_add_indirect, a.construction_value_add_induced, a.operation_jobs_direct, a.operation_jobs_indirect, a.operation_jobs_induced, a.operation_earnings_direct, a.operation_earnings_indirect, a.operation_earnings_induced, a.operation_output_direct, a.operation_output_indirect, a.operation_output_induced, a.operation_value_add_direct, a.operation_value_add_indirect, a.operation_value_add_induced
FROM aligned a JOIN prep p ON p.run_id = a.run_id AND p.tech = a.tech AND p.region = a.region
 AND p.year = a.year"""
)

CONSTRUCTION_RECONCILIATION_SQL = (
    _ANNUAL
    + """
SELECT e.run_id, e.scenario, e.metric, e.effect, sum(e.value) AS solve_total,
       sum(e.value) FILTER (WHERE e.year = b.first_year) / 2 AS first_year_half,
       coalesce(any_value(a.annual_total), 0) AS annual_total
FROM evaluated e JOIN bounds b USING (run_id)
LEFT JOIN (SELECT run_id, scenario, metric, effect, sum(value) AS annual_total FROM annual
           WHERE phase = 'construction' GROUP BY ALL) a
  ON a.run_id = e.run_id AND a.scenario = e.scenario AND a.metric = e.metric AND a.effect = e.effect
WHERE e.phase = 'construction'
GROUP BY e.run_id, e.scenario, e.metric, e.effect"""
)

UNIT_COST_OUTLIERS_SQL = (
    through_metrics()
    + """,
cc AS (SELECT run_id, tech, region, CAST(year AS INTEGER) AS year, cap_cost FROM um
       WHERE capacity_new IS NOT NULL AND cap_cost IS NOT NULL),
med AS (SELECT tech, year, median(cap_cost) AS m FROM cc GROUP BY tech, year),
mad AS (SELECT c.tech, c.year, any_value(m.m) AS m, median(abs(c.cap_cost - m.m)) AS mad
        FROM cc c JOIN med m USING (tech, year) GROUP BY c.tech, c.year)
SELECT c.run_id, c.tech, c.region, c.year, c.cap_cost, d.m AS median, d.mad, (c.cap_cost - d.m) / d.mad AS score
FROM cc c JOIN mad d USING (tech, year)
WHERE d.mad > 0 AND abs(c.cap_cost - d.m) > 5 * d.mad"""
)

_SENSITIVITY_PARTS = "\nUNION ALL\n".join(
    f"""SELECT * FROM ({through_annual(("low", "high"), mode)}
SELECT r.run_id, s.scenario, '{mode}' AS mode,
       coalesce((SELECT sum(value) FROM annual a WHERE a.run_id = r.run_id AND a.scenario = s.scenario
                 AND a.metric = 'jobs'), 0) AS total_jobs,
       coalesce((SELECT sum(value) FROM annual a WHERE a.run_id = r.run_id AND a.scenario = s.scenario
                 AND a.metric = 'value_add'), 0) AS total_value_add
FROM (SELECT DISTINCT run_id FROM prep) r, (VALUES ('low'), ('high')) s(scenario)) t{i}"""
    for i, mode in enumerate(("regional", "regional_wages", "national"))
)

IMPACT_SENSITIVITY_SQL = _SENSITIVITY_PARTS

RUN_COMPARISON_SQL = (
    _ANNUAL
    + """,
pair AS (SELECT list(run_id ORDER BY run_id)[1] AS a, list(run_id ORDER BY run_id)[2] AS b
         FROM (SELECT run_id FROM bounds ORDER BY run_id LIMIT 2) t),
ka AS (SELECT x.* FROM annual x, pair WHERE x.run_id = pair.a),
kb AS (SELECT x.* FROM annual x, pair WHERE x.run_id = pair.b)
SELECT coalesce(ka.scenario, kb.scenario) AS scenario, coalesce(ka.tech, kb.tech) AS tech,
       coalesce(ka.region, kb.region) AS region, coalesce(ka.phase, kb.phase) AS phase,
       coalesce(ka.metric, kb.metric) AS metric, coalesce(ka.effect, kb.effect) AS effect,
       coalesce(ka.year, kb.year) AS year, ka.value AS value_a, kb.value AS value_b,
       coalesce(kb.value, 0) - coalesce(ka.value, 0) AS diff
FROM ka FULL OUTER JOIN kb ON ka.scenario = kb.scenario AND ka.tech = kb.tech AND ka.region = kb.region
 AND ka.phase = kb.phase AND ka.metric = kb.metric AND ka.effect = kb.effect AND ka.year = kb.year"""
)

UNMATCHED_REQUESTS_SQL = """
SELECT request_path, requested_at FROM run_requests r
WHERE NOT EXISTS (
  SELECT 1 FROM run_catalog c
  WHERE c.run_path = CASE WHEN ends_with(r.request_path, '/') THEN r.request_path[:-2] ELSE r.request_path END
     OR c.batch_path = CASE WHEN ends_with(r.request_path, '/') THEN r.request_path[:-2] ELSE r.request_path END)"""

PUBLISHED_RESULTS_SQL = (
    through_annual()
    + """,
req AS (
  SELECT CASE WHEN ends_with(request_path, '/') THEN request_path[:-2] ELSE request_path END AS path
  FROM run_requests),
resolved AS (
  SELECT c.run_id FROM req r JOIN run_catalog c ON c.run_path = r.path
  UNION
  SELECT c.run_id FROM req r JOIN run_catalog c ON c.batch_path = r.path
  WHERE NOT EXISTS (SELECT 1 FROM run_catalog x WHERE x.run_path = r.path))
SELECT * FROM annual WHERE run_id IN (SELECT run_id FROM resolved)"""
)

DAILY_DELIVERY_VOLUME_SQL = """
SELECT run_id, CAST(loaded_at AS DATE) AS day, count(*) AS rows,
       count(DISTINCT (source_tech, zone_id, year, category)) AS keys,
       count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS missing
FROM run_facts GROUP BY run_id, CAST(loaded_at AS DATE)"""

ONLY_REGIONS_SQL = PREPARED_INPUTS_SQL + "\nWHERE region IN ('ALVERA')"

REFRESHED_RESULTS_SQL = (
    through_annual()
    + """
SELECT * FROM annual WHERE run_id IN (
  SELECT f.run_id FROM run_facts f JOIN run_catalog c USING (run_id)
  WHERE c.published_at IS NOT NULL AND f.loaded_at > c.published_at)"""
)


_CONSTANT_NUMBER = """CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)%')
                 THEN TRY_CAST(rtrim(trim(value), '%') AS DOUBLE) / 100
            WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                 THEN TRY_CAST(trim(value) AS DOUBLE) END"""

RESOLVED_PARAMETERS_SQL = (
    through_metrics()
    + _BOUND
    + ",\n"
    + SHARES.strip()
    + f""",
row_phases AS (
  SELECT run_id, tech, region, CAST(year AS INTEGER) AS year, 'construction' AS phase
  FROM um WHERE projects_built IS NOT NULL
  UNION ALL
  SELECT run_id, tech, region, CAST(year AS INTEGER), 'operation' FROM um WHERE projects_operating IS NOT NULL),
consts AS (SELECT DISTINCT tech, param, om_item, value FROM model_constants),
layers AS (
  SELECT r.*, c.param, CASE WHEN c.om_item THEN 2 ELSE 1 END AS layer,
         {_CONSTANT_NUMBER} AS num_value, c.value AS text_value
  FROM row_phases r JOIN consts c USING (tech)
  UNION ALL
  SELECT r.*, s.param, 3, s.share, s.text_value
  FROM row_phases r JOIN sh s ON s.tech = r.tech AND s.scenario = 'high'
  UNION ALL
  SELECT r.*, v.param, 4, v.value, NULL
  FROM row_phases r JOIN (SELECT DISTINCT * FROM regional_values) v ON v.tech = r.tech AND v.region = r.region
  UNION ALL
  SELECT run_id, tech, region, year, phase, param, 5, value, NULL FROM bound)
SELECT run_id, 'high' AS scenario, tech, region, year, phase, param,
       max(layer) AS layer,
       arg_max_null(num_value, layer) AS num_value,
       arg_max_null(text_value, layer) AS text_value
FROM layers
GROUP BY run_id, tech, region, year, phase, param"""
)


FACT_COVERAGE_SQL = (
    with_stages(CURRENT, MAPPED, SCOPED, REJECTED, SUMS, PREPARED, OM_ADJUST, METRICS, PHASES)
    + """,
keyed AS (
  SELECT c.run_id, lower(c.category) AS category, m.tech, s.tech AS modelled, z.region, TRY_CAST(c.year AS INTEGER) AS year,
         coalesce(c.value, 0) / CASE WHEN lower(c.category) LIKE 'cost%' THEN 0.796636801524834 ELSE 1 END AS amount,
         list_concat(s.construction_vars, s.operation_vars) AS vars
  FROM cur c LEFT JOIN tech_map m ON lower(c.source_tech) = m.source_tech
  LEFT JOIN tech_specs s ON s.tech = m.tech LEFT JOIN zone_regions z ON z.zone_id = c.zone_id
  WHERE lower(c.category) IN ('capacity_new', 'cost_capital', 'capacity_cumulative', 'cost_om',
                              'generation', 'fuel_use', 'cost_fuel', 'cost_var_om')),
decided AS (
  SELECT k.run_id, k.category, k.amount,
         CASE WHEN k.run_id IN (SELECT run_id FROM rejected) THEN 'rejected_run'
              WHEN k.tech IS NULL THEN 'unmapped_tech'
              WHEN k.region = 'ABROAD' THEN 'excluded_region'
              WHEN k.year < 2016 THEN 'early_year'
              WHEN k.modelled IS NULL THEN 'unmodelled_tech'
              WHEN NOT list_has_any(vars, CASE k.category
                     WHEN 'capacity_new' THEN ['cap_cost'] WHEN 'cost_capital' THEN ['cap_cost']
                     WHEN 'capacity_cumulative' THEN ['om_cost', 'capacity_factor'] WHEN 'cost_om' THEN ['om_cost']
                     WHEN 'generation' THEN ['var_om_cost', 'heat_rate', 'capacity_factor']
                     WHEN 'fuel_use' THEN ['fuel_cost', 'heat_rate'] WHEN 'cost_fuel' THEN ['fuel_cost']
                     ELSE ['var_om_cost'] END) THEN 'unused'
              WHEN p.projects IS NULL OR p.projects = 0 THEN 'not_evaluated'
              WHEN k.category IN ('generation', 'fuel_use', 'cost_fuel', 'cost_var_om') AND coalesce(u.generation, 0) = 0
                   THEN 'not_evaluated'
              ELSE 'evaluated' END AS outcome
  FROM keyed k
  LEFT JOIN um u ON u.run_id = k.run_id AND u.tech = k.tech AND u.region = k.region AND u.year = k.year
  LEFT JOIN phases p ON p.run_id = k.run_id AND p.tech = k.tech AND p.region = k.region AND p.year = k.year
   AND p.phase = CASE WHEN k.category IN ('capacity_new', 'cost_capital') THEN 'construction' ELSE 'operation' END)
SELECT run_id, category, outcome, count(*) AS facts, sum(amount) AS amount,
       sum(amount) / NULLIF(sum(sum(amount)) OVER (PARTITION BY run_id, category), 0) AS share
FROM decided GROUP BY run_id, category, outcome"""
)

CLOSURE_JOB_LOSSES_SQL = (
    _ANNUAL
    + """,
steps AS (
  SELECT p.run_id, p.tech, p.region, p.year + 2 AS year, p.capacity_cumulative AS before,
         least(p.capacity_cumulative,
               p.capacity_cumulative + coalesce(n.capacity_new, 0) - coalesce(n.capacity_cumulative, 0)) AS retired_mw
  FROM prep p JOIN bounds b ON b.run_id = p.run_id AND p.year < b.last_year
  LEFT JOIN prep n ON n.run_id = p.run_id AND n.tech = p.tech AND n.region = p.region AND n.year = p.year + 2),
lost AS (
  SELECT run_id, tech, region, year, sum(value) AS jobs FROM evaluated
  WHERE phase = 'operation' AND metric = 'jobs' GROUP BY ALL)
SELECT s.run_id, 'high' AS scenario, s.tech, s.region, s.year, s.retired_mw, s.retired_mw / s.before * l.jobs AS jobs_lost
FROM steps s LEFT JOIN lost l ON l.run_id = s.run_id AND l.tech = s.tech AND l.region = s.region AND l.year = s.year - 2
WHERE s.retired_mw > 0.0005"""
)

POLICY_EFFECTS_SQL = (
    _ANNUAL
    + """,
cases AS (
  SELECT s.family, s.case_name, s.run_id, b.first_year, b.last_year
  FROM run_scenarios s JOIN run_catalog c USING (run_id) JOIN bounds b USING (run_id)
  WHERE s.run_id IN (SELECT run_id FROM annual)
  QUALIFY row_number() OVER (PARTITION BY s.family, s.case_name ORDER BY c.created_at DESC, s.run_id DESC) = 1),
pairs AS (
  SELECT c.family, c.case_name, c.run_id, r.run_id AS reference_run_id,
         greatest(c.first_year, r.first_year) AS lo, least(c.last_year, r.last_year) AS hi
  FROM cases c JOIN cases r ON r.family = c.family AND r.case_name = 'reference' WHERE c.case_name <> 'reference'),
compared AS (
  SELECT p.family, p.case_name, a.scenario, a.region, a.metric, a.year, p.run_id, p.reference_run_id,
         coalesce(sum(a.value) FILTER (a.run_id = p.run_id), 0) AS value,
         coalesce(sum(a.value) FILTER (a.run_id = p.reference_run_id), 0) AS reference_value
  FROM pairs p JOIN annual a ON a.run_id IN (p.run_id, p.reference_run_id) AND a.year BETWEEN p.lo AND p.hi
  GROUP BY ALL)
SELECT *, value - reference_value AS change FROM compared"""
)


def sql_statements() -> dict[str, str]:
    return {
        "ingest_run_facts": CURRENT_FACTS_SQL,
        "parse_year": PARSED_YEARS_SQL,
        "lowercase_keys": LOWERCASED_FACTS_SQL,
        "map_technologies": MAPPED_TECH_FACTS_SQL,
        "map_regions": REGION_FACTS_SQL,
        "unmapped_zone_facts": UNMAPPED_ZONE_FACTS_SQL,
        "rejected_runs": REJECTED_RUNS_SQL,
        "sum_to_regions": REGION_SUMS_SQL,
        "prepare_inputs": PREPARED_INPUTS_SQL,
        "year_bounds": YEAR_BOUNDS_SQL,
        "unit_metrics": UNIT_METRICS_SQL,
        "capacity_weighted_unit_costs": CAPACITY_WEIGHTED_UNIT_COSTS_SQL,
        "evaluate_impacts": ONE_PROJECT_IMPACTS_SQL,
        "scale_impacts": SCALED_IMPACTS_SQL,
        "solve_year_impacts": SOLVE_YEAR_IMPACTS_SQL,
        "annual_impacts": ANNUAL_IMPACTS_SQL,
        "rollup_impacts": REGIONAL_AND_NATIONAL_TOTALS_SQL,
        "run_impact_totals": RUN_TOTALS_SQL,
        "phase_split": PHASE_SPLIT_SQL,
        "top_regions_by_jobs": TOP_JOB_REGIONS_SQL,
        "capacity_by_year": NATIONAL_CAPACITY_SQL,
        "cumulative_jobs": CUMULATIVE_JOBS_SQL,
        "jobs_change": JOBS_CHANGE_SQL,
        "regional_job_shares": REGIONAL_JOB_SHARES_SQL,
        "construction_jobs_per_mw": CONSTRUCTION_JOBS_PER_MW_SQL,
        "peak_construction_year": PEAK_CONSTRUCTION_SQL,
        "generation_mix": GENERATION_MIX_SQL,
        "zone_capacity_leaders": ZONE_LEADERS_SQL,
        "earnings_per_job": EARNINGS_PER_JOB_SQL,
        "scenario_spread": SCENARIO_SPREAD_SQL,
        "effective_multipliers": EFFECTIVE_MULTIPLIERS_SQL,
        "pivot_categories": CATEGORY_COLUMNS_SQL,
        "drop_empty_values": NONEMPTY_VALUES_SQL,
        "unpivot_categories": CATEGORY_ROWS_SQL,
        "active_phases": ACTIVE_PHASES_SQL,
        "project_equivalents": PROJECT_COUNTS_SQL,
        "output_catalog": OUTPUT_CATALOG_SQL,
        "typed_parameters": TYPED_CONSTANTS_SQL,
        "local_share_values": SHARE_VALUES_SQL,
        "om_adjustment": OM_ADJUSTMENT_SQL,
        "unit_capital_cost": UNIT_CAPITAL_COST_SQL,
        "unit_fixed_om": UNIT_FIXED_OM_SQL,
        "fact_history": FACT_HISTORY_SQL,
        "fact_quality_profile": FACT_QUALITY_SQL,
        "fact_coverage": FACT_COVERAGE_SQL,
        "closure_job_losses": CLOSURE_JOB_LOSSES_SQL,
        "policy_effects": POLICY_EFFECTS_SQL,
        "run_overview": RUN_OVERVIEW_SQL,
        "year_grid": YEAR_GRID_SQL,
        "zero_fill": ZERO_FILLED_SQL,
        "spread_construction": CONSTRUCTION_SPREAD_SQL,
        "interpolate_operation": OPERATION_INTERPOLATED_SQL,
        "annualise_series": ANNUALISED_SERIES_SQL,
        "regions_in_use": REGIONS_IN_USE_SQL,
        "attach_tech_specs": TECH_SPECS_ATTACHED_SQL,
        "classify_outputs": CLASSIFIED_OUTPUTS_SQL,
        "bind_variables": BOUND_VARIABLES_SQL,
        "resolve_parameters": RESOLVED_PARAMETERS_SQL,
        "invalid_model_rows": INVALID_MODEL_ROWS_SQL,
        "unit_variable_om": UNIT_VARIABLE_OM_SQL,
        "unit_fuel_cost": UNIT_FUEL_COST_SQL,
        "heat_rate": HEAT_RATE_SQL,
        "capacity_factor": CAPACITY_FACTOR_SQL,
        "rebase_currency": REBASED_FACTS_SQL,
        "exclude_regions": IN_SCOPE_REGION_FACTS_SQL,
        "from_year": FACTS_FROM_YEAR_SQL,
        "keep_technologies": MODELLED_FACTS_SQL,
        "expand_scenarios": SCENARIO_COPIES_SQL,
        "pivot_years": YEAR_COLUMNS_SQL,
        "unpivot_years": YEAR_ROWS_SQL,
        "apply_region_mode": REGION_MODE_SQL,
        "attach_regional_values": REGIONAL_VALUES_ATTACHED_SQL,
        "align_outputs": ALIGNED_OUTPUTS_SQL,
        "unpivot_outputs": OUTPUT_ROWS_SQL,
        "impact_audit": IMPACT_AUDIT_SQL,
        "construction_reconciliation": CONSTRUCTION_RECONCILIATION_SQL,
        "unit_cost_outliers": UNIT_COST_OUTLIERS_SQL,
        "impact_sensitivity": IMPACT_SENSITIVITY_SQL,
        "run_comparison": RUN_COMPARISON_SQL,
        "stream_fact_upserts": CURRENT_FACTS_SQL,
        "stream_rejected_runs": REJECTED_RUNS_SQL,
        "stream_annual_impacts": ANNUAL_IMPACTS_SQL,
        "stream_late_deliveries": LATE_DELIVERIES_SQL,
        "stream_delivery_volume": DAILY_DELIVERY_VOLUME_SQL,
        "only_regions": ONLY_REGIONS_SQL,
    }
