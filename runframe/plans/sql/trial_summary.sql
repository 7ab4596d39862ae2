with runs as (
  select trial_id, run_start, null as reason, t_s from run_results
  union all
  select trial_id, run_start, reason, null from rejected_runs
),
outcomes as (
  select trial_id,
    count(*) - count(reason) as n_results,
    count(reason) as n_rejected,
    n_results - count(t_s) as n_failed,
    min(run_start) as first_run,
    max(run_start) as last_run,
    first(reason order by run_start) as first_reason
  from runs
  group by trial_id
),
earliest as (
  select trial_id, surface, rod, coupon, specimen, joint, avg(t_w) over trial as t_w
  from run_results
  window trial as (partition by trial_id)
  qualify run_start = min(run_start) over trial
),
peaks as (
  select trial_id, run_start as peak_run, q_s as peak_q_s, dt as peak_dt
  from run_results
  where q_s is not null
  qualify row_number() over (partition by trial_id order by q_s desc, run_start) = 1
)
select trial_id, surface, rod, coupon, specimen, joint, n_results, n_rejected, n_failed,
  first_run, last_run, first_reason, t_w, peak_run, peak_q_s, peak_dt
from outcomes left join earliest using (trial_id) left join peaks using (trial_id)
