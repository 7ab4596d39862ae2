select trial_id, run_start, slice_no,
  count(*) as n_values,
  min(line_no) as first_line,
  max(line_no) as last_line,
  first(line_no order by t_5, line_no) as low_line,
  min(t_5) as low_value,
  first(line_no order by t_5 desc, line_no) as high_line,
  max(t_5) as high_value
from (
  select *,
    (16 * (row_number() over (run order by line_no) - 1) // count(*) over run)::int as slice_no
  from _records
  where t_5 is not null
  window run as (partition by trial_id, run_start)
)
group by trial_id, run_start, slice_no
