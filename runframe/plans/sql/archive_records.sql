with raw as (
  select date_trunc('month', received_at)::date as month_start,
    count(*) as n_raw,
    count(distinct (trial_id, run_start, line_no)) as n_lines
  from run_records
  group by month_start
),
archived as (
  select date_trunc('month', received_at)::date as month_start,
    count(*) as n,
    count(distinct (trial_id, run_start)) as n_runs,
    sum(n_readings)::bigint as n_values,
    min(logged_at) as first_logged,
    max(logged_at) as last_logged
  from _records
  group by month_start
)
select month_start, n_raw,
  n_raw - n_lines as n_repeats,
  n_lines - coalesce(n, 0) as n_quarantined,
  coalesce(n, 0) as n_records,
  coalesce(n_runs, 0) as n_runs,
  coalesce(n_values, 0) as n_values,
  first_logged,
  last_logged
from raw left join archived using (month_start)
