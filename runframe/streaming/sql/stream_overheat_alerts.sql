with rises as (
  select *,
    t_5 - lag(t_5, 1) over run as third,
    lag(t_5, 1) over run - lag(t_5, 2) over run as middle,
    lag(t_5, 2) over run - lag(t_5, 3) over run as earliest
  from _records
  where t_5 is not null
  window run as (partition by trial_id, run_start order by line_no)
)
select trial_id, run_start,
  min(line_no) as first_line,
  arg_min(logged_at, line_no) as first_at,
  count(*) as n_alarms,
  max(t_5) as peak_t_5
from rises
where 1 < earliest and earliest < middle and middle < third
group by trial_id, run_start
