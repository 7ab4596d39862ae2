with remaining as (
  select *
  from (
    select *, unnest(['t_1', 't_2', 't_3', 't_4', 't_5']) as left_out
    from _tail_points join _point_counts using (trial_id, run_start)
  )
  where n_sensors = 5 and sensor != left_out
),
runs as (select trial_id, run_start, left_out, count(*) as n_points from remaining group by all),
points as (
  select (trial_id, run_start, left_out) as problem, 0 as part, x, avg(y) as y, sum(w) as w, k
  from remaining
  group by all
)
select runs.*, t_s, q_s
from runs left join ({_fin_search}) on problem = (trial_id, run_start, left_out) and h_a < 200
