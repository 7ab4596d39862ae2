select trial_id,
  case
    when logged_at is null then 'no_time'
    when n_readings = 0 then 'no_reading'
    when t_0 + t_1 + t_2 + t_3 + t_4 + t_5 + t_w1 + t_w2 + t_w3 + pressure is null then 'incomplete'
    when least(t_w1, t_w2, t_w3) < 95 or greatest(t_w1, t_w2, t_w3) > 101
      or pressure not between 12 and 15 then 'out_of_range'
    else 'accepted'
  end as outcome,
  count(*) as n_rows,
  count(distinct run_start) as n_runs,
  max(received_at) as last_received
from (select distinct * from _uploads)
group by all
