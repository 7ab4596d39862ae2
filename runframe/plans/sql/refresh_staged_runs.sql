with files as (select * from _changed_runs semi join trials using (trial_id))
select trial_id, run_start, line_no, logged_at,
  volts, amps, t_0, t_1, t_2, t_3, t_4, t_5, t_w1, t_w2, t_w3, pressure, change_id
from ({_file_records})
qualify row_number() over (partition by trial_id, run_start order by line_no desc) <= 9
