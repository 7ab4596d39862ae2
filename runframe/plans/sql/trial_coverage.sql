with runs as (
  select distinct trial_id, run_start, 'logged' as kind from _records
  union all select trial_id, run_start, 'filed' from _filed_runs
),
listed as (
  select trial_id, arg_min(trial_date, entry_id) as trial_date, count(*) as n
  from trials
  group by trial_id
)
select trial_id,
  case when n is null then 'unknown' when count(kind) = 0 then 'no_runs' else 'ok' end as status,
  trial_date,
  coalesce(n, 0) as n_entries,
  count(*) filter (kind = 'logged') as n_logged_runs,
  count(*) filter (kind = 'filed') as n_filed_runs,
  if(n is null, null, count(*) filter (run_start::date != trial_date)) as n_off_date
from listed full join runs using (trial_id)
group by trial_id, trial_date, n
