select trial_id, run_start, quantity,
  count(amount) as n_values,
  avg(amount) as mean_value,
  stddev_samp(amount) / sqrt(n_values) as sem,
  sem * 2.262157162798204 as half_width,
  case when quantity = 't_5' then 1.0 when quantity in ('t_1', 't_2', 't_3', 't_4') then 2.2 end
    * 2.262157162798204::double / 3 as instrument_half_width
from _readings semi join run_tails using (trial_id, run_start, line_no)
group by trial_id, run_start, quantity
