select trial_id, run_start, quantity as sensor,
  count(amount) as n_values,
  case when count(distinct logged_at) filter (amount is not null) >= 3
    then regr_slope(amount, (epoch_us(logged_at) - epoch_us(run_start)) / 6e7)
  end as drift,
  max(amount) - min(amount) as swing,
  abs(drift) <= 0.2 as steady
from _readings semi join run_tails using (trial_id, run_start, line_no)
where regexp_full_match(quantity, 't_[0-5]')
group by trial_id, run_start, quantity
