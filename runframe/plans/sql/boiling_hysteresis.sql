with neighbours as (
  select down.trial_id, down.run_start, down.q_s, down.dt,
    max({q_s: up.q_s, run_start: up.run_start, dt: up.dt}) filter (up.q_s <= down.q_s) as below,
    min({q_s: up.q_s, run_start: up.run_start, dt: up.dt}) filter (up.q_s > down.q_s) as above
  from boiling_curves down join boiling_curves up using (trial_id)
  where down.branch = 'falling' and up.branch = 'rising'
  group by all
)
select trial_id, run_start, q_s, dt,
  below.dt + (above.dt - below.dt) * (q_s - below.q_s) / (above.q_s - below.q_s) as rising_dt,
  dt - rising_dt as hysteresis
from neighbours
