select trial_id, run_start, good,
  row_number() over in_turn as point_no,
  q_s,
  dt,
  if(q_s > 0 and dt > 0, 10000 * q_s / dt, null) as htc,
  if(run_start <= first_value(run_start) over by_flux, 'rising', 'falling') as branch,
  ((q_s - lag(q_s) over in_turn) * (dt - lag(dt) over in_turn) < 0) is true as reversal
from run_results
where t_s is not null
window in_turn as (partition by trial_id order by run_start),
  by_flux as (partition by trial_id order by q_s desc, run_start)
