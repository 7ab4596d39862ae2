with marked as (
  select *, (logged_at - lag(logged_at) over in_turn > interval 10 minute) is not false as opens
  from _records
  window in_turn as (partition by trial_id order by logged_at)
),
numbered as (
  select *, sum(opens::int) over (partition by trial_id order by logged_at) as period_no from marked
)
select trial_id,
  min(logged_at) as began_at,
  max(logged_at) as ended_at,
  count(*) as n_records,
  count(distinct run_start) as n_runs
from numbered
group by trial_id, period_no
