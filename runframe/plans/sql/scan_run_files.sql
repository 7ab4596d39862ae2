with files as (select * from _filed_runs)
select trial_id, run_start, line_no, logged_at,
  volts, amps, t_0, t_1, t_2, t_3, t_4, t_5, t_w1, t_w2, t_w3, pressure
from ({_file_records})
