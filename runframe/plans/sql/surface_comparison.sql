with cells as (
  select flux_band, surface, coalesce(joint, 'all') as joint,
    count(*) as n_runs,
    count(distinct trial_id) as n_trials,
    avg(dt) as mean_dt,
    stddev_samp(dt) as sd_dt,
    sum(dt / (dt_err * dt_err)) / sum(1 / (dt_err * dt_err)) as weighted_dt
  from (select *, (10 * floor(q_s / 10))::int as flux_band from _good_results where q_s >= 0)
  group by flux_band, surface, rollup (joint)
)
select cells.*, cells.mean_dt / nullif(control.mean_dt, 0) as ratio_to_control
from cells
left join (select * from cells where surface = 'control') as control using (flux_band, joint)
