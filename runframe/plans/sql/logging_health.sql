with raw as (
  select trial_id, run_start, count(*) as n_raw, count(*) - count(distinct line_no) as n_repeats
  from run_records
  group by trial_id, run_start
),
steps as (
  select *, (epoch_us(logged_at) - epoch_us(lag(logged_at) over run)) / 1e6 as step
  from _records
  window run as (partition by trial_id, run_start order by line_no)
)
select trial_id, run_start, n_raw, n_repeats,
  count(line_no) as n_records,
  count(*) filter (received_at > logged_at + interval 1 hour) as n_late,
  count(*) filter (step = 0) as n_stuck,
  count(*) filter (step < 0) as n_backward,
  median(step) as median_step,
  max(step) as max_step
from raw left join steps using (trial_id, run_start)
group by trial_id, run_start, n_raw, n_repeats
