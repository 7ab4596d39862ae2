select trial_id, quantity,
  count(amount) as n_values,
  avg(amount) as mean_value,
  stddev_samp(amount) as sd,
  min(amount) as min_value,
  quantile_cont(amount, 0.25) as q25,
  quantile_cont(amount, 0.5) as q50,
  quantile_cont(amount, 0.75) as q75,
  max(amount) as max_value,
  list(amount order by run_start, line_no)[10] as tenth_value
from _readings
group by trial_id, quantity
