with levels as (
  select trial_id, run_start,
    count(*) as n_records,
    list_avg(list(t_0 order by line_no)[:10]) as start_level,
    list_avg(list(t_0 order by line_no)[-10:]) as end_level
  from _records
  group by trial_id, run_start
  having count(*) >= 20
),
scaled as (
  select *,
    if(abs(end_level - start_level) >= 0.5, (t_0 - start_level) / (end_level - start_level), null)
      as progress
  from _records join levels using (trial_id, run_start)
)
select trial_id, run_start, n_records, start_level, end_level,
  arg_min(logged_at, line_no) filter (progress > 0.1) as time_10,
  arg_min(logged_at, line_no) filter (progress > 0.9) as time_90,
  (epoch_us(time_90) - epoch_us(time_10)) / 1e6 as rise_seconds
from scaled
group by trial_id, run_start, n_records, start_level, end_level
