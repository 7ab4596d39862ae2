with bath as (select * from repair_tails)
select trial_id, run_start,
  count(*) as n_records,
  count(*) filter (t_0 + t_1 + t_2 + t_3 + t_4 + t_5 + t_w1 + t_w2 + t_w3 + pressure is null)
    as n_incomplete,
  avg(volts) as volts,
  avg(amps) as amps,
  avg(t_0) as t_0,
  avg(t_1) as t_1,
  avg(t_2) as t_2,
  avg(t_3) as t_3,
  avg(t_4) as t_4,
  avg(t_5) as t_5,
  avg(t_w1) as t_w1,
  avg(t_w2) as t_w2,
  avg(t_w3) as t_w3,
  avg(pressure) as pressure,
  avg(t_w) as t_w,
  avg(t_w_diff) as t_w_diff
from ({_with_water})
group by trial_id, run_start
