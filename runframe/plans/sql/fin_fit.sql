with points as (
  select (trial_id, run_start) as problem, 0 as part, x, avg(y) as y, sum(w) as w, k
  from _tail_points join _point_counts using (trial_id, run_start)
  where n_sensors >= 3
  group by all
)
select trial_id, run_start, n_points, n_sensors, t_s, q_s, h_a
from _point_counts left join ({_fin_search}) on problem = (trial_id, run_start) and h_a < 200
