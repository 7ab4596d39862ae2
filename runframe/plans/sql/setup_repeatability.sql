with below as (
  select distinct on (trial_id) trial_id, q_s, dt from _good_results
  where q_s <= 10
  order by q_s desc, run_start
),
above as (
  select distinct on (trial_id) trial_id, q_s, dt from _good_results
  where q_s > 10
  order by q_s, run_start
),
uses as (
  select trial_id,
    below.dt + (above.dt - below.dt) * (10 - below.q_s) / (above.q_s - below.q_s) as dt_at_10
  from below join above using (trial_id)
)
select trial_id, surface, rod, coupon, joint, trial_date,
  row_number() over in_turn as use_no,
  dt_at_10,
  lag(dt_at_10) over in_turn as previous_dt,
  (trial_date - lag(trial_date) over in_turn)::int as days_since,
  median(dt_at_10) over setup as setup_median
from uses join load_trials using (trial_id)
window setup as (partition by surface, rod, coupon, joint),
  in_turn as (partition by surface, rod, coupon, joint order by trial_date, trial_id)
