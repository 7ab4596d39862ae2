select trial_id, run_start,
  count(*) as n_records,
  min(line_no) as first_line,
  max(line_no) as last_line,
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
  avg(pressure) as pressure
from run_tails
group by trial_id, run_start
