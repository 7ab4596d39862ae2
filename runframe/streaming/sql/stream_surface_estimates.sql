with estimates as (
  select trial_id, run_start, line_no,
    (sum(w * temperature) * sum(w * x * x) - sum(w * x) * sum(w * x * temperature))
      / (sum(w) * sum(w * x * x) - pow(sum(w * x), 2)) as t_s
  from (select *, 1 / (sigma * sigma) as w from sensor_readings_long)
  group by trial_id, run_start, line_no
  having count(*) >= 2
)
select trial_id, run_start,
  count(*) as n_estimates,
  max(line_no) as latest_line,
  arg_max(t_s, line_no) as latest_t_s,
  max(t_s) as peak_t_s
from estimates
group by trial_id, run_start
