with ordered as (
  select trial_id, list(run_start order by run_start) as starts, count(*) as n
  from run_results
  where plot
  group by trial_id
),
slots as (
  select trial_id, unnest([0, 1, 2]) as slot,
    unnest([starts[1], starts[greatest(n // 2, 1)], starts[n]]) as run_start
  from ordered
)
select *, h_a as h from slots join run_results using (trial_id, run_start)
