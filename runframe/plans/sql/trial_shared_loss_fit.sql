with points as (
  select trial_id as problem, run_start as part, x, avg(y) as y, sum(w) as w, k
  from _fitted_points
  group by all
)
select problem as trial_id, part as run_start,
  count(*) over (partition by problem) as n_runs,
  t_s, q_s, h_a
from ({_fin_search})
