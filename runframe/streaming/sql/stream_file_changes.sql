with files as (select * from _changed_runs)
select trial_id, run_start, change_id,
  count(*) as n_records,
  list_avg(list(t_0 order by line_no desc)[:9]) as t_0,
  list_avg(list(t_1 order by line_no desc)[:9]) as t_1,
  list_avg(list(t_2 order by line_no desc)[:9]) as t_2,
  list_avg(list(t_3 order by line_no desc)[:9]) as t_3,
  list_avg(list(t_4 order by line_no desc)[:9]) as t_4,
  list_avg(list(t_5 order by line_no desc)[:9]) as t_5
from ({_file_records})
group by trial_id, run_start, change_id
