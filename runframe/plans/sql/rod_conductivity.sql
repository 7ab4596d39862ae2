select trial_id, run_start,
  count(k) as n_values,
  coalesce(arg_min(k, line_no), 400) as k_first,
  coalesce(avg(k), 400) as k_mean
from _conductivities
where from_end <= 9
group by trial_id, run_start
